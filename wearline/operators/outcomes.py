"""Outcome anchors and labels: failure dates, days to failure, censored life."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wearline.functions.classes import censored_life, life_class
from wearline.operators.keys import ASSET, TIME
from wearline.operators.panel import keep_greatest
from wearline.profiles import FleetProfile


def failure_events(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """(asset, time) of every panel row whose failure flag is 1.

    Only keys where some raw row reports a failure are de-duplicated: the
    candidate keys are found map-side and semi-joined back, so the panel rule
    decides the rare conflicting rows without a shuffle of the whole table.
    """
    deciding = list(order_cols)[: list(order_cols).index("failure") + 1]  # later columns can't change the flag
    rows = rows.select(ASSET, TIME, *deciding)
    candidates = rows.where(F.col("failure") == 1).select(ASSET, TIME).distinct()
    at_keys = rows.join(candidates, [ASSET, TIME], "left_semi")
    winners = keep_greatest(at_keys, [ASSET, TIME], deciding)
    return winners.where(F.col("failure") == 1).select(ASSET, TIME)


def last_failure(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """One row per asset that failed: latest failure date and distinct failure days."""
    return (failure_events(rows, order_cols).groupBy(ASSET)
            .agg(F.max(TIME).alias("failure_date"), F.count(F.lit(1)).alias("failures")))


def days_between(later: Column, earlier: Column, time_type) -> Column:
    """Whole days from ``earlier`` to ``later``: calendar days for dates, floored
    elapsed days for timestamps."""
    if isinstance(time_type, DateType):
        return F.datediff(later, earlier)
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def attach_failure_date(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Left-attach each asset's latest failure date and the days until it.

    Days are negative after the failure and NULL for assets that never failed.
    """
    t = rows.schema[TIME].dataType
    joined = rows.join(anchors.select(ASSET, "failure_date"), ASSET, "left")
    return joined.withColumn("days_to_failure", days_between(F.col("failure_date"), F.col(TIME), t))


def horizon_filter(rows: DataFrame, horizon_days: int, col: str = "days_to_failure") -> DataFrame:
    """Keep 0 <= days_to_failure <= horizon: drops rows after the failure and censored rows."""
    return rows.where(F.col(col).between(0, horizon_days))


def add_life_class(rows: DataFrame, profile: FleetProfile, life_col: str) -> DataFrame:
    return rows.withColumn("label", life_class(life_col, profile.class_bounds, profile.default_class))


def add_censored_life(rows: DataFrame, time_col: str = TIME) -> DataFrame:
    """rul from the joined study outcome: NULL unless the study ended in a repair."""
    return rows.withColumn("rul", censored_life("length_of_study_time_step", time_col, "in_study_repair"))


def binned_labels(rows: DataFrame, profile: FleetProfile, *, rul_col: str | None = None,
                  time_col: str = TIME) -> DataFrame:
    """Label rows with the profile's classes.

    Uses ``rul_col`` when that column exists.  Otherwise derives the life:
    censored remaining life for numeric time steps (needs the study columns),
    days to failure for calendar fleets.  A named ``rul_col`` that is absent
    falls back to the derived life.
    """
    if rul_col is not None and rul_col in rows.columns:
        return add_life_class(rows, profile, rul_col)
    if profile.time_kind == "numeric":
        need = ["length_of_study_time_step", "in_study_repair", time_col]
        missing = [c for c in need if c not in rows.columns]
        if missing:
            raise ValueError(f"cannot derive remaining life; missing {missing}")
        return add_life_class(add_censored_life(rows, time_col), profile, "rul")
    if "days_to_failure" not in rows.columns:
        raise ValueError("cannot derive remaining life; missing days_to_failure")
    return add_life_class(rows, profile, "days_to_failure")
