"""Rolling trends: brute force, hot-asset splitting and the latest-row shortcut."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from wearline.jobs.tables import load
from wearline.operators.keys import ASSET, TIME
from wearline.operators.panel import build_panel, canonical_rows, value_order
from wearline.operators.rolling import add_trends, hot_asset_splits, latest_with_trends
from wearline.profiles import TRUCKS

COLS = list(TRUCKS.trend_cols)


def _brute(panel: pd.DataFrame, cols: list[str], window: int) -> pd.DataFrame:
    out = {ASSET: [], TIME: []}
    for c in cols:
        for s in ("rolling_mean", "rolling_std", "diff"):
            out[f"{c}_{s}"] = []
    for _, g in panel.sort_values([ASSET, TIME]).groupby(ASSET, sort=False):
        res = {ASSET: list(g[ASSET]), TIME: list(g[TIME])}
        for c in cols:
            v = g[c].to_numpy(dtype=float)
            means, stds = [], []
            for i in range(len(v)):
                x = v[max(0, i - window + 1): i + 1]
                x = x[np.isfinite(x)]
                means.append(x.mean() if len(x) else None)
                stds.append(x.std(ddof=1) if len(x) > 1 else None)
            res[f"{c}_rolling_mean"] = means
            res[f"{c}_rolling_std"] = stds
            prev = np.concatenate([[np.nan], v[:-1]])
            res[f"{c}_diff"] = [None if (np.isnan(a) or np.isnan(b)) else a - b for a, b in zip(v, prev)]
        for k, vals in res.items():
            out[k].extend(vals)
    return pd.DataFrame(out)


def test_rolling_matches_brute_force(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    panel = build_panel(load(spark, folder, "truck_readouts"), TRUCKS)
    got = add_trends(panel, COLS, window=5).select(ASSET, TIME, *[f"{c}_{s}" for c in COLS
                                                                  for s in ("rolling_mean", "rolling_std", "diff")])
    want = _brute(panel.select(ASSET, TIME, *COLS).toPandas(), COLS, 5)
    assert_same_rows(got, want, [ASSET, TIME], rel=1e-7)


def test_hot_assets_split_into_buckets_give_the_same_result(spark, data_root):
    folder = table_dir(data_root, "odd")
    rows = canonical_rows(load(spark, folder, "truck_readouts"), TRUCKS)
    order = value_order(rows, TRUCKS)
    splits = hot_asset_splits(rows, 5, max_group_rows=40)
    assert splits is not None and splits.count() > 0
    assert splits.select(F.max(F.size("_splits"))).first()[0] > 1
    split = add_trends(rows, COLS, window=5, order_cols=order, max_group_rows=40)
    whole = add_trends(rows, COLS, window=5, order_cols=order, split_hot=False)
    assert_same_rows(split, whole, [ASSET, TIME], rel=1e-9)


def test_latest_row_shortcut_equals_full_history(spark, data_root):
    folder = table_dir(data_root, "odd")
    rows = canonical_rows(load(spark, folder, "truck_readouts"), TRUCKS)
    order = value_order(rows, TRUCKS)
    full = add_trends(rows, COLS, window=5, order_cols=order, split_hot=False)
    last = full.join(full.groupBy(ASSET).agg(F.max(TIME).alias(TIME)), [ASSET, TIME])
    quick = latest_with_trends(rows, COLS, window=5, order_cols=order).select(*last.columns)
    assert_same_rows(quick, last, [ASSET], rel=1e-9)


def test_assets_never_mix(spark):
    df = spark.createDataFrame([(1, float(t), float(t)) for t in range(6)] + [(2, 0.5, 100.0)],
                               "Asset_ID bigint, time double, sensor_171_0 double")
    out = {(r.Asset_ID, r.time): r for r in add_trends(df, ["sensor_171_0"], window=5).collect()}
    assert out[(2, 0.5)].sensor_171_0_rolling_mean == 100.0
    assert out[(2, 0.5)].sensor_171_0_rolling_std is None
    assert out[(2, 0.5)].sensor_171_0_diff is None
    assert out[(1, 5.0)].sensor_171_0_rolling_mean == 3.0


def test_forward_fill_carries_values_across_hot_asset_buckets(spark, data_root):
    from wearline.operators.fill import forward_fill
    folder = table_dir(data_root, "odd")
    rows = canonical_rows(load(spark, folder, "truck_readouts"), TRUCKS)
    order = value_order(rows, TRUCKS)
    cols = ["sensor_171_0", "sensor_666_0", "sensor_427_0", "sensor_837_0"]
    # thin the sensors so that many gaps begin a bucket
    sparse = rows.withColumns({c: F.when(F.xxhash64(ASSET, TIME, F.lit(c)) % 3 == 0, F.col(c)) for c in cols})
    fallback = {c: -1.0 for c in cols}
    split = forward_fill(sparse, cols, fallback, order_cols=order, max_group_rows=40).select(ASSET, TIME, *cols)
    whole = forward_fill(sparse, cols, fallback, order_cols=order, max_group_rows=10**9).select(ASSET, TIME, *cols)
    assert_same_rows(split, whole, [ASSET, TIME])
