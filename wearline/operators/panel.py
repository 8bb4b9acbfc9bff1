"""The panel: one row per asset and time, built from raw readouts.

Raw files repeat rows and re-send readings with different values.  The panel
keeps one row per (asset, time): exact repeats collapse, and among differing
rows the greatest one wins, compared column by column in the profile's value
order with NULL (and NaN) lowest.  For trucks NaN is read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.cleaning import greatest_first, is_floating, nan_to_null
from wearline.operators.keys import ASSET, TIME, to_canonical
from wearline.profiles import FleetProfile


def value_order(df: DataFrame, profile: FleetProfile) -> list[str]:
    """Columns that decide between differing rows, in comparison order."""
    keys = {ASSET, TIME, profile.asset_col, profile.time_col}
    ordered = [c for c in profile.value_cols if c in df.columns]
    extra = [c for c in df.columns if c not in keys and c not in ordered]
    return ordered + extra


def canonical_rows(raw: DataFrame, profile: FleetProfile) -> DataFrame:
    """Raw rows with canonical keys; NaN becomes NULL where the profile says so."""
    df = to_canonical(raw, profile)
    if profile.nan_as_null:
        df = df.select(*[nan_to_null(c).alias(c) if is_floating(df.schema, c) else F.col(c)
                         for c in df.columns])
    return df


def keep_greatest(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_cols`` (NULL lowest).

    Dealt out by all key columns, so one asset's many readings spread over many
    tasks.  Rows are dealt before they are sorted: a task then sorts its share of
    a shuffle, not a whole part of a file, which may unpack to many times its size.
    """
    dealt = df.withColumn("_share", F.xxhash64(*keys)).repartition("_share")
    w = Window.partitionBy("_share", *keys).orderBy(*greatest_first(df.schema, order_cols))
    return dealt.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick", "_share")


def build_panel(raw: DataFrame, profile: FleetProfile, splits: tuple[str, ...] | None = None) -> DataFrame:
    """Canonical panel of ``raw``, optionally limited to some source splits.

    Rows sharing (asset, time) always share a split in the fleet files, so the
    split filter runs before the de-duplication shuffle and shrinks it.
    """
    rows = canonical_rows(raw, profile)
    if splits is not None:
        rows = rows.where(F.col("split").isin(*splits))
    return keep_greatest(rows, [ASSET, TIME], value_order(rows, profile))
