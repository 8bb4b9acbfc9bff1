"""Histories with one record a day: the days that are missing, and values carried over them.

An asset has at most one row per calendar day here, so its history is small however often readings were re-sent, and
one window per asset is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearline.functions.cleaning import nan_to_null
from wearline.operators.keys import ASSET, TIME


def _history() -> WindowSpec:
    return Window.partitionBy(ASSET).orderBy(TIME)


def fill_missing_days(panel: DataFrame, columns: Sequence[str], fallback: dict[str, float | None]) -> DataFrame:
    """One row per asset and day from its first to its last: keys, `reported`, and `columns` without gaps.

    `panel` has one row per asset and day.  A day without a record, and a NULL or NaN on a day with one, take the latest
    value observed before, else `fallback[column]`.  Observed values never change.
    """
    upto = _history().rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.coalesce(F.last(nan_to_null(c), ignorenulls=True).over(upto), F.lit(fallback.get(c)).cast("double")) for c in columns}
    until = F.coalesce(F.date_sub(F.lead(TIME).over(_history()), 1), F.col(TIME))
    days = panel.select(ASSET, F.col(TIME).alias("_day"), *[known[c].alias(c) for c in columns], F.sequence(TIME, until).alias("_days"))
    return days.select(ASSET, F.explode("_days").alias(TIME), "_day", *columns) \
        .select(ASSET, TIME, (F.col(TIME) == F.col("_day")).alias("reported"), *columns)


def _days_from(first: Column) -> Column:
    return F.datediff(F.col(TIME), first)


def longest_gaps(days: DataFrame, window: int) -> DataFrame:
    """Per asset its longest run of missing days, and the most calendar days that `window` records in a row cover.

    `days` has asset and day; repeats are ignored.  Columns: longest_gap (0 without one), gap_start and gap_end (first
    and last missing day of the latest such run, else NULL), widest_window (both ends counted, 1 for a single record).
    """
    steps = days.select(ASSET, TIME).distinct().select(
        ASSET, TIME, (_days_from(F.lag(TIME).over(_history())) - 1).alias("missing"),
        (_days_from(F.first(TIME).over(_history().rowsBetween(1 - window, 0))) + 1).alias("covered"))
    gap = F.when(F.col("missing") > 0, F.struct("missing", F.date_sub(F.col(TIME), 1).alias("end")))
    return steps.groupBy(ASSET).agg(F.max(gap).alias("gap"), F.max("covered").alias("widest_window")).select(
        ASSET, F.coalesce("gap.missing", F.lit(0)).alias("longest_gap"), F.date_sub("gap.end", F.col("gap.missing") - 1).alias("gap_start"),
        F.col("gap.end").alias("gap_end"), "widest_window")
