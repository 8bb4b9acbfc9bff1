"""Row-counted rolling trends over each asset's history, safe against hot assets.

A rolling frame of ``window`` rows needs rows in time order per asset.  The
plain Spark plan (``Window.partitionBy(asset)``) sends a whole asset to one
task; a test rig or a chatty device holding a large share of all readings
then stalls the job.  Here assets whose row count exceeds a limit are split
into time buckets:

1. count rows per asset (map-side combined; one row per asset);
2. for the hot assets only, sample times by a hash of (asset, time) and take
   every ``s``-th sampled time as a bucket split, so each bucket holds about
   ``limit`` rows and at least ``s - 1 >= window - 1`` distinct times;
3. give every row its bucket (a binary search over its asset's splits,
   broadcast: fewer than total/limit assets can be hot);
4. copy the last ``window - 1`` distinct times of every bucket into the next
   bucket as "halo" rows (a per-bucket top-k that Spark trims before the
   shuffle);
5. one shuffle on (asset, bucket) then de-duplicates readings and computes
   all frames; halo rows only feed the frames and are dropped.

The result equals the unsplit computation exactly.  Assets below the limit
have one bucket, and when no asset is hot the pre-passes add two cheap
column-pruned aggregations and no extra shuffle of the panel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.cleaning import finite_or_null, greatest_first, nan_to_null
from wearline.operators.keys import ASSET, TIME

BUCKET = "_bucket"
HALO = "_halo"
SPLITS = "_splits"

# Sampled distinct times per bucket; also the minimum bucket size in times.
SAMPLES_PER_BUCKET = 64
# Smallest row count that is ever treated as a hot asset.
MIN_GROUP_ROWS = 200_000


def group_row_limit(spark: SparkSession, total_rows: int) -> int:
    """Rows one asset may hold before it is split: one shuffle partition's share."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_GROUP_ROWS, -(-total_rows // max(parts, 1)))


def _unit_hash(*cols: str) -> Column:
    """A deterministic value in [0, 1) per key, equal for repeated readings."""
    h = F.xxhash64(*cols)
    return (F.abs(h % F.lit(1 << 30)).cast("double")) / float(1 << 30)


def hot_asset_splits(rows: DataFrame, window: int, max_group_rows: int | None = None) -> DataFrame | None:
    """Bucket split times of assets with more than the row limit, or None.

    The result has one row per hot asset with a sorted array of split times.
    Its size is bounded: fewer than total/limit assets exceed the limit, and
    they hold about total/limit splits together.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(ASSET).agg(F.count(F.lit(1)).alias("_n"))
    stats = counts.agg(F.sum("_n").alias("total"), F.max("_n").alias("top")).first()
    if stats is None or stats["total"] is None:
        return None
    limit = max_group_rows if max_group_rows is not None else group_row_limit(spark, stats["total"])
    if stats["top"] <= limit:
        return None
    step = max(SAMPLES_PER_BUCKET, window)
    rate = min(1.0, step / limit)
    hot = counts.where(F.col("_n") > limit).select(ASSET)
    sampled = (rows.select(ASSET, TIME).where(F.col(TIME).isNotNull())
               .join(F.broadcast(hot), ASSET)
               .where(_unit_hash(ASSET, TIME) < rate)
               .distinct())
    ranked = sampled.withColumn("_k", F.row_number().over(Window.partitionBy(ASSET).orderBy(TIME)))
    splits = (ranked.where(F.col("_k") % step == 0)
              .groupBy(ASSET).agg(F.sort_array(F.collect_list(TIME)).alias(SPLITS)))
    # the history is read again for each use of the splits unless they are written once
    return splits.checkpoint() if spark.sparkContext.getCheckpointDir() else splits


def _bucket_of(time: Column, splits: Column, steps: int) -> Column:
    """Number of splits <= time, by binary search (``steps`` halvings)."""
    init = F.struct(F.lit(0).alias("lo"), F.size(splits).alias("hi"))

    def halve(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.shiftright(lo + hi, 1)
        right = (lo < hi) & (F.try_element_at(splits, mid + 1) <= time)
        left = (lo < hi) & ~right
        return F.struct(F.when(right, mid + 1).otherwise(lo).alias("lo"),
                        F.when(left, mid).otherwise(hi).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, halve)["lo"]


def assign_buckets(rows: DataFrame, splits: DataFrame | None) -> DataFrame:
    """Add the bucket column (0 for every row of an asset that is not hot)."""
    if splits is None:
        return rows.withColumn(BUCKET, F.lit(0)).withColumn("_nb", F.lit(0))
    longest = splits.agg(F.max(F.size(SPLITS))).first()[0] or 0
    steps = max(1, math.ceil(math.log2(longest + 1)) + 1)
    joined = rows.join(F.broadcast(splits), ASSET, "left")
    bucket = (F.when(F.col(SPLITS).isNull(), F.lit(0))
              .when(F.col(TIME).isNull(), F.size(SPLITS))
              .otherwise(_bucket_of(F.col(TIME), F.col(SPLITS), steps)))
    return (joined.withColumn(BUCKET, bucket.cast("int"))
            .withColumn("_nb", F.coalesce(F.size(SPLITS), F.lit(0)))
            .drop(SPLITS))


def _time_order() -> Column:
    return F.col(TIME).asc_nulls_last()


def _drop_repeats(df: DataFrame, part: list[str], order_cols: Sequence[str] | None) -> DataFrame:
    """Keep the greatest row per (part, time) without a new shuffle.

    Rows are ordered by time, then greatest first; a row whose predecessor has
    the same time is a losing duplicate.
    """
    keys = greatest_first(df.schema, list(order_cols or []))
    w = Window.partitionBy(*part).orderBy(_time_order(), *keys)
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    same_time = F.lag(F.col(TIME)).over(w).eqNullSafe(F.col(TIME))
    return df.withColumn("_dup", prev_exists & same_time).where(~F.col("_dup")).drop("_dup")


def bucketed_history(rows: DataFrame, window: int, *, order_cols: Sequence[str] | None = None,
                     max_group_rows: int | None = None, split_hot: bool = True) -> DataFrame:
    """Rows with bucket and halo flags, ready for frames over (asset, bucket).

    Halo rows are already de-duplicated; main rows still hold repeats, which
    the caller drops inside the same shuffle with ``_drop_repeats``.
    """
    splits = hot_asset_splits(rows, window, max_group_rows) if split_hot else None
    b = assign_buckets(rows, splits).withColumn(HALO, F.lit(False))
    if splits is None or window <= 1:
        return b
    hot = b.where(F.col("_nb") > 0)
    last_times = Window.partitionBy(ASSET, BUCKET).orderBy(F.col(TIME).desc_nulls_first())
    tails = (hot.withColumn("_r", F.dense_rank().over(last_times))
             .where(F.col("_r") <= window - 1).drop("_r"))
    tails = _drop_repeats(tails, [ASSET, BUCKET], order_cols)
    halo = (tails.where(F.col(BUCKET) < F.col("_nb"))
            .withColumn(BUCKET, F.col(BUCKET) + 1).withColumn(HALO, F.lit(True)))
    return b.unionByName(halo)


def _trend_columns(df: DataFrame, stats_cols: Sequence[str], diff_cols: Sequence[str],
                   window: int, part: list[str]) -> dict[str, Column]:
    w = Window.partitionBy(*part).orderBy(_time_order())
    frame = w.rowsBetween(1 - window, 0)
    out: dict[str, Column] = {}
    for c in stats_cols:
        x = finite_or_null(c)
        out[f"{c}_rolling_mean"] = F.avg(x).over(frame)
        out[f"{c}_rolling_std"] = F.stddev_samp(x).over(frame)
        if c in diff_cols:
            v = nan_to_null(F.col(c).cast("double"))
            out[f"{c}_diff"] = v - F.lag(v).over(w)
    for c in diff_cols:
        if c not in stats_cols:
            v = nan_to_null(F.col(c).cast("double"))
            out[f"{c}_diff"] = v - F.lag(v).over(w)
    return out


def add_trends(rows: DataFrame, stats_cols: Sequence[str], diff_cols: Sequence[str] | None = None,
               window: int = 5, *, order_cols: Sequence[str] | None = None,
               max_group_rows: int | None = None, split_hot: bool = True) -> DataFrame:
    """Rolling mean, sample std and first difference for every row of the history.

    ``rows`` are canonical rows (``Asset_ID``, ``time``, values); when
    ``order_cols`` is given, rows sharing (asset, time) are first reduced to
    the greatest by those columns, in the same shuffle as the frames.  The
    frame counts rows, not elapsed time: the current row and the previous
    ``window - 1`` rows of the same asset.  Missing and non-finite values take
    a slot but are left out of the statistics; the mean needs one value, the
    std two.  Columns that are absent are skipped.
    """
    if ASSET not in rows.columns:
        raise ValueError(f"add_trends needs an {ASSET} column")
    if TIME not in rows.columns:
        raise ValueError(f"add_trends needs a {TIME} column")
    stats = [c for c in stats_cols if c in rows.columns]
    diffs = [c for c in (stats_cols if diff_cols is None else diff_cols) if c in rows.columns]
    hist = bucketed_history(rows, window, order_cols=order_cols,
                            max_group_rows=max_group_rows, split_hot=split_hot)
    part = [ASSET, BUCKET]
    if order_cols is not None:
        hist = _drop_repeats(hist, part, order_cols)
    feats = _trend_columns(hist, stats, diffs, window, part)
    return (hist.withColumns(feats).where(~F.col(HALO))
            .drop(BUCKET, HALO, "_nb"))


def add_slopes(rows: DataFrame, columns: Sequence[str], window: int = 5, *, order_cols: Sequence[str] | None = None,
               max_group_rows: int | None = None) -> DataFrame:
    """Asset, time and `<column>_slope`: how fast each column rises per unit of time over the last ``window`` rows.

    The slope is that of the least-squares line through the frame's finite values, so uneven gaps between readouts
    count for what they are; it is NULL with fewer than two values.  Rows and repeats are treated as in ``add_trends``.
    """
    hist = bucketed_history(rows, window, order_cols=order_cols, max_group_rows=max_group_rows)
    part = [ASSET, BUCKET]
    if order_cols is not None:
        hist = _drop_repeats(hist, part, order_cols)
    frame = Window.partitionBy(*part).orderBy(_time_order()).rowsBetween(1 - window, 0)
    slopes = {f"{c}_slope": F.regr_slope(finite_or_null(c), F.col(TIME).cast("double")).over(frame) for c in columns}
    return hist.withColumns(slopes).where(~F.col(HALO)).select(ASSET, TIME, *slopes)


def latest_with_trends(rows: DataFrame, stats_cols: Sequence[str], diff_cols: Sequence[str] | None = None,
                       window: int = 5, *, order_cols: Sequence[str] | None = None) -> DataFrame:
    """Each asset's latest row with the trend features of the full history.

    The frame of the latest row spans its last ``window`` rows, so only the
    last ``window`` distinct times of each asset are needed: Spark keeps them
    per task before the shuffle, which makes the snapshot cheap and immune
    to hot assets, and the values equal ``add_trends`` at the latest row.
    A NULL time sorts last and so counts as the latest.
    """
    if ASSET not in rows.columns:
        raise ValueError(f"latest_with_trends needs an {ASSET} column")
    stats = [c for c in stats_cols if c in rows.columns]
    diffs = [c for c in (stats_cols if diff_cols is None else diff_cols) if c in rows.columns]
    newest = Window.partitionBy(ASSET).orderBy(F.col(TIME).desc_nulls_first())
    recent = (rows.withColumn("_r", F.dense_rank().over(newest))
              .where(F.col("_r") <= window).drop("_r"))
    if order_cols is not None:
        recent = _drop_repeats(recent, [ASSET], order_cols)
    feats = _trend_columns(recent, stats, diffs, window, [ASSET])
    is_last = F.lead(F.lit(1)).over(Window.partitionBy(ASSET).orderBy(_time_order())).isNull()
    return (recent.withColumns(feats).withColumn("_last", is_last)
            .where(F.col("_last")).drop("_last"))
