"""Latest whole row per asset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.cleaning import greatest_first
from wearline.operators.keys import ASSET, TIME


def last_readout(rows: DataFrame, order_cols: Sequence[str] = (), *,
                 partition: Sequence[str] = (ASSET,)) -> DataFrame:
    """One row per asset: the row with the greatest time, every column as it is.

    Values are never filled from earlier rows.  A NULL time sorts last and so
    wins; among rows sharing the latest time the greatest by ``order_cols``
    wins (the panel rule), so the input needs no prior de-duplication.  The
    filter on ``row_number() == 1`` lets Spark keep one row per asset in each
    task before the shuffle, so a hot asset costs no more than any other.
    """
    if ASSET not in rows.columns:
        raise ValueError(f"last_readout needs an {ASSET} column")
    if TIME not in rows.columns:
        raise ValueError(f"last_readout needs a {TIME} column")
    w = Window.partitionBy(*partition).orderBy(F.col(TIME).desc_nulls_first(),
                                               *greatest_first(rows.schema, list(order_cols)))
    return rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
