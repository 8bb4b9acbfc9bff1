"""Slopes over elapsed time against numpy, with uneven steps, gaps in the values and split histories."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wearline.operators.rolling import add_slopes


def _slope(points):
    t, v = np.array([p for p in points if p[1] is not None and np.isfinite(p[1])], float).reshape(-1, 2).T
    return None if len(t) < 2 else float(np.sum((t - t.mean()) * (v - v.mean())) / np.sum((t - t.mean()) ** 2))


@pytest.mark.parametrize("limit", [None, 40])
def test_slopes_equal_numpy_on_uneven_steps(spark, limit):
    rng = random.Random(1)
    histories = {}
    for asset, n in ((1, 1), (2, 2), (3, 30), (4, 400)):
        t = 0.0
        histories[asset] = []
        for _ in range(n):
            t += rng.choice([0.1, 1.0, 25.0])
            histories[asset].append((t, rng.choice([None, float("nan"), float("inf"), *(t * 3 + rng.gauss(0, 1) for _ in range(6))])))
    rows = [(a, t, v) for a, h in histories.items() for t, v in h]
    frame = spark.createDataFrame(rows + rows[:50], "Asset_ID long, time double, x double")
    got = {(r.Asset_ID, r.time): r.x_slope for r in add_slopes(frame, ["x"], 5, order_cols=["x"], max_group_rows=limit).collect()}
    want = {(a, h[i][0]): _slope(h[max(0, i - 4) : i + 1]) for a, h in histories.items() for i in range(len(h))}
    assert got.keys() == want.keys()
    for key, slope in want.items():
        assert got[key] == (slope if slope is None else pytest.approx(slope, abs=1e-6)), key


def test_two_values_give_their_difference_over_the_time_between(spark):
    frame = spark.createDataFrame([(1, 0.0, 2.0), (1, 4.0, 10.0)], "Asset_ID long, time double, x double")
    assert [r.x_slope for r in add_slopes(frame, ["x"]).orderBy("time").collect()] == [None, 2.0]
