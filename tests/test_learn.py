"""Fitted preprocessing stages against numpy on hand-built columns."""

from __future__ import annotations

import numpy as np
import pytest
from wearline.learn.stages import CenteredRobustScaler, MedianImputer, ModeImputer

NAN = float("nan")


def test_median_imputer_uses_the_middle_value_and_skips_nan(spark):
    df = spark.createDataFrame([(1.0, None), (4.0, 2.0), (NAN, None), (3.0, None), (10.0, None)],
                               "a double, b double")
    model = MedianImputer(inputCols=["a", "b"]).fit(df)
    assert model.medians() == {"a": 3.5, "b": 2.0}
    filled = model.transform(df).collect()
    assert [r.a for r in filled] == [1.0, 4.0, 3.5, 3.0, 10.0]
    assert all(r.b == 2.0 for r in filled)


def test_all_null_column_is_dropped_by_the_imputer(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    assert MedianImputer(inputCols=["a", "b"]).fit(df).getInputCols() == ["a"]


def test_robust_scaler_matches_numpy_linear_quantiles(spark):
    values = [0.5, 1.0, 2.0, 2.0, 7.0, 9.5, 11.0]
    df = spark.createDataFrame([(v, 1.0) for v in values], "a double, c double")
    stats = CenteredRobustScaler(inputCols=["a", "c"]).fit(df).statistics()
    q25, med, q75 = np.quantile(values, [0.25, 0.5, 0.75])
    assert stats["a"] == pytest.approx((med, q25, q75, q75 - q25))
    assert stats["c"][3] == 1.0


def test_mode_imputer_breaks_ties_by_smallest_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("B",), (None,)], "s string")
    model = ModeImputer(inputCols=["s"]).fit(df)
    assert model.modes() == {"s": "a"}
    assert [r.s for r in model.transform(df).collect()][-1] == "a"


def test_exact_quantiles_narrow_large_columns_to_the_exact_value(spark):
    from wearline.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(3)
    a = rng.normal(size=30_000)
    b = rng.integers(0, 4, size=30_000).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    got = exact_quantiles(df, ["a", "b"], probs, window_rows=500)
    assert got["a"] == pytest.approx(list(np.quantile(a, probs)), abs=0, rel=1e-12)
    assert got["b"] == pytest.approx(list(np.quantile(b, probs)), abs=0, rel=1e-12)


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark, data_root):
    from tests.conftest import table_dir
    from wearline.jobs import trucks
    folder = table_dir(data_root, "sf0.01")
    got = {r.column_name: r for r in trucks.approx_readout_quantiles(spark, folder).collect()}
    panel = trucks.truck_panel(spark, folder).toPandas()
    assert got
    for c, r in got.items():
        x = np.sort(panel[c].dropna().to_numpy(dtype=float))
        assert r.n == len(x) and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in set(x)
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            target = q * len(x)
            assert lo - 0.01 * len(x) <= target <= hi + 0.01 * len(x)


def test_ranges_shrink_below_their_limit_beside_a_long_run_of_equal_values(spark):
    from wearline.operators.quantiles import RankSearch, exact_quantiles, narrowed_searches
    values = np.concatenate([np.zeros(30_000), np.random.default_rng(5).exponential(size=10_000)])
    df = spark.createDataFrame([(float(x),) for x in values], "v double")
    wanted = [20_000, 29_999, 30_000, 30_001, 39_999]
    searches = [RankSearch("v", r, r, len(values)) for r in wanted]
    narrowed_searches(df.selectExpr("'v' as column_name", "v"), searches, 100)
    assert all(s.value is not None or s.rows <= 100 for s in searches) and searches[0].value == 0.0
    probs = [0.5, 0.75, 0.7501, 0.9]
    assert exact_quantiles(df, ["v"], probs, window_rows=100)["v"] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_one_search_serves_fill_and_scaling(spark):
    from wearline.learn.stages import MedianFillAndScale
    columns = {"a": [1.0, 2.0, 3.0, 10.0, None], "b": [5.0, 5.0, 5.0, 9.0, 5.0], "c": [None] * 5, "d": [NAN, 7.0, None, None, 8.0]}
    df = spark.createDataFrame(list(zip(*columns.values())), "a double, b double, c double, d double")
    both = MedianFillAndScale(inputCols=list(columns)).fit(df)
    filled = MedianImputer(inputCols=list(columns)).fit(df)
    assert both.stages[0].medians() == filled.medians() == {"a": 2.5, "b": 5.0, "d": 7.5}
    assert both.stages[1].statistics() == CenteredRobustScaler(inputCols=["a", "b", "d"]).fit(filled.transform(df)).statistics()
    rows = both.transform(df).collect()
    assert [r.a for r in rows] == [-1.5, -0.5, 0.5, 7.5, 0.0] and [r.b for r in rows] == [0.0, 0.0, 0.0, 4.0, 0.0]
