"""Equi-joins of the panel with the static per-asset tables.

Static tables grow with the fleet, so no side is forced into a broadcast:
adaptive execution broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join,
with skew splitting, beyond it.  Repeated rows count once, and NULL keys never
match (SQL semantics).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.keys import ASSET


def _check_clash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    clash = (set(left.columns) & set(right.columns)) - set(on)
    if clash:
        raise ValueError(f"join would duplicate columns {sorted(clash)}; select or rename first")


def inner_join_static(df: DataFrame, static: DataFrame, cols: Sequence[str], *,
                      static_key: str = "vehicle_id", key: str = ASSET, how: str = "inner") -> DataFrame:
    """Attach ``cols`` of a per-asset table (exact repeats once) on ``key``."""
    right = static.select(F.col(static_key).alias(key), *[F.col(c) for c in cols]).distinct()
    _check_clash(df, right, [key])
    return df.join(right, key, how)


def join_specifications(df: DataFrame, specs: DataFrame, spec_cols: Sequence[str] | None = None,
                        **kw) -> DataFrame:
    cols = list(spec_cols) if spec_cols is not None else [c for c in specs.columns if c.startswith("spec_")]
    return inner_join_static(df, specs, cols, **kw)


def join_time_to_event(df: DataFrame, tte: DataFrame, **kw) -> DataFrame:
    return inner_join_static(df, tte, ["length_of_study_time_step", "in_study_repair"], **kw)


def label_column(labels: DataFrame, key: str = "vehicle_id") -> str:
    """``class_label`` if present, else the last non-key column."""
    if "class_label" in labels.columns:
        return "class_label"
    others = [c for c in labels.columns if c != key]
    if not others:
        raise ValueError("label table has no label column")
    return others[-1]


def resolve_labels(labels: DataFrame, key: str = "vehicle_id", out: str = "y") -> DataFrame:
    """One row per key with its label as an integer class (exact repeats once)."""
    c = label_column(labels, key)
    return labels.select(F.col(key), F.col(c).cast("int").alias(out)).distinct()


def failed_assets_only(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """The whole history of every asset present in ``anchors``."""
    return rows.join(anchors.select(ASSET), ASSET, "left_semi")


def join_coverage(left_keys: DataFrame, right_keys: DataFrame, left_name: str, right_name: str,
                  key: str) -> DataFrame:
    """Distinct left keys, how many the right side holds, and how many it lacks."""
    lk = left_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    rk = right_keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    m = lk.join(rk.withColumn("_hit", F.lit(1)), "_k", "left")
    return (m.agg(F.count(F.lit(1)).alias("keys"), F.count("_hit").alias("matched"))
            .select(F.lit(left_name).alias("left"), F.lit(right_name).alias("right"),
                    F.col("keys"), F.col("matched"), (F.col("keys") - F.col("matched")).alias("unmatched")))
