"""Missing days of drive histories: filling them, and measuring them."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.conftest import table_dir
from wearline.jobs import drives
from wearline.operators.calendar import fill_missing_days, longest_gaps
from wearline.profiles import SMART_COLS

NAN = float("nan")


def _day(n):
    return date(2024, 2, 27) + timedelta(days=n)


def test_gaps_take_the_last_observed_value_and_leading_ones_the_fallback(spark):
    rows = [("a", _day(0), None, 1.0), ("a", _day(1), 5.0, NAN), ("a", _day(4), None, 3.0), ("b", _day(2), NAN, None)]
    panel = spark.createDataFrame(rows, "Asset_ID string, time date, x double, y double")
    got = {(r.Asset_ID, r.time): (r.reported, r.x, r.y) for r in fill_missing_days(panel, ["x", "y"], {"x": 9.0, "y": None}).collect()}
    assert got == {("a", _day(0)): (True, 9.0, 1.0), ("a", _day(1)): (True, 5.0, 1.0), ("a", _day(2)): (False, 5.0, 1.0),
                   ("a", _day(3)): (False, 5.0, 1.0), ("a", _day(4)): (True, 5.0, 3.0), ("b", _day(2)): (True, 9.0, None)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_filled_histories_equal_a_plain_loop(spark, data_root, tables):
    folder, smart = table_dir(data_root, tables), list(SMART_COLS)
    panel = drives.drive_panel(spark, folder).toPandas()
    means = panel[panel.split == "train"][smart].mean()
    want = {}
    for asset, rows in panel.groupby("Asset_ID"):
        known, last = {r["time"]: r for r in rows.to_dict("records")}, dict(means)
        day = min(known)
        while day <= max(known):
            for c in smart if day in known else ():
                last[c] = last[c] if pd.isna(known[day][c]) else known[day][c]
            want[asset, day] = (day in known, *(last[c] for c in smart))
            day += timedelta(days=1)
    got = drives.drive_forward_fill(spark, folder).toPandas()
    assert len(got) == len(want) > len(panel)
    expected = np.array([want[key] for key in zip(got.Asset_ID, got.time)], float)
    np.testing.assert_allclose(got[["reported", *smart]].astype(float).to_numpy(), expected, rtol=1e-9)


def test_longest_gap_takes_the_latest_of_equal_ones(spark):
    days = {"gaps": [0, 3, 4, 7, 8, 9, 10], "none": [0, 1, 2], "single": [5, 5], "far": [0, 1, 40, 41, 42, 43, 44, 45]}
    rows = [(asset, _day(d)) for asset, ds in days.items() for d in ds]
    got = {r.Asset_ID: tuple(r)[1:] for r in longest_gaps(spark.createDataFrame(rows, "Asset_ID string, time date"), 5).collect()}
    assert got == {"gaps": (2, _day(5), _day(6), 9), "none": (0, None, None, 3), "single": (0, None, None, 1), "far": (38, _day(2), _day(39), 43)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_gap_report_equals_a_plain_loop(spark, data_root, tables):
    folder = table_dir(data_root, tables)
    days = defaultdict(set)
    for r in drives.drive_panel(spark, folder).select("Asset_ID", "time").collect():
        days[r.Asset_ID].add(r.time)
    want = {}
    for asset, found in days.items():
        d = sorted(found)
        gaps = [((b - a).days - 1, b - timedelta(days=1)) for a, b in zip(d, d[1:]) if (b - a).days > 1]
        n, end = max(gaps, default=(0, None))
        want[asset] = (n, end and end - timedelta(days=n - 1), end, max((d[i] - d[max(0, i - 4)]).days + 1 for i in range(len(d))))
    assert {r.Asset_ID: tuple(r)[1:] for r in drives.drive_gap_report(spark, folder).collect()} == want
