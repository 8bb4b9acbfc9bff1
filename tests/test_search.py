"""Settings chosen on held-out assets, and preprocessing under other settings than the default."""

from __future__ import annotations

import random

import numpy as np
import pytest
from wearline.operators.quantiles import quantiles_after_fill

NAN = float("nan")


def _numpy_fill(values, strategy):
    known = np.array([v for v in values if v is not None and v == v])
    if strategy == "most_frequent":
        found, n = np.unique(known, return_counts=True)
        return found[n.argmax()]
    return np.median(known) if strategy == "median" else known.mean()


@pytest.mark.parametrize("window_rows", [5, 20_000])
def test_quantiles_after_fill_equal_numpy(spark, window_rows):
    rng = random.Random(2)
    columns = {"gaps": [rng.choice([None, NAN, 1.5, rng.gauss(0, 5)]) for _ in range(301)], "one": [None] * 300 + [4.0],
               "ties": [float(rng.randrange(4)) for _ in range(301)], "none": [None] * 301}
    frame = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    strategies, probs = ("median", "mean", "most_frequent"), [0.1, 0.5, 0.75]
    got = quantiles_after_fill(frame, list(columns), strategies, probs, window_rows=window_rows)
    assert set(got) == {(s, c) for s in strategies for c in ("gaps", "one", "ties")}
    for (strategy, column), (fill, found) in got.items():
        want = _numpy_fill(columns[column], strategy)
        filled = [want if v is None or v != v else v for v in columns[column]]
        assert fill == pytest.approx(want) and found == pytest.approx(np.quantile(filled, probs).tolist())
