"""Ordered output: a globally sorted panel and its first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.keys import ASSET, TIME


def sort_panel(panel: DataFrame) -> DataFrame:
    """Asset ascending, then time ascending with NULL last.

    A range-partitioned sort: Spark samples the keys, so even one very long
    history is spread over several tasks in order.  By asset alone when the
    table has no time column.
    """
    keys = [F.col(ASSET).asc()] + ([F.col(TIME).asc_nulls_last()] if TIME in panel.columns else [])
    return panel.orderBy(*keys)


def head_rows(panel: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in panel order (a per-task top-n, then a final merge)."""
    return sort_panel(panel).limit(n)
