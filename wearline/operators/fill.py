"""Forward fill over each asset's history, carried across hot-asset buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.keys import ASSET, TIME
from wearline.operators.rolling import BUCKET, HALO, _drop_repeats, _time_order, bucketed_history


def forward_fill(rows: DataFrame, columns: Sequence[str], fallback: dict[str, float | None], *,
                 order_cols: Sequence[str] | None = None, max_group_rows: int | None = None) -> DataFrame:
    """A NULL takes the asset's latest earlier observed value, else ``fallback[c]``.

    Observed values never change.  Hot assets are split into time buckets as
    in ``add_trends``; each bucket's last observed values form a small table
    (one row per bucket of a hot asset) that carries values into the buckets
    after it, so the result equals one unbroken fill per asset.
    """
    cols = [c for c in columns if c in rows.columns]
    hist = bucketed_history(rows, 1, order_cols=order_cols, max_group_rows=max_group_rows)
    part = [ASSET, BUCKET]
    if order_cols is not None:
        hist = _drop_repeats(hist, part, order_cols)
    hist = hist.where(~F.col(HALO))
    upto = Window.partitionBy(*part).orderBy(_time_order()).rowsBetween(Window.unboundedPreceding, 0)
    local = hist.withColumns({f"_ff_{c}": F.last(F.col(c), ignorenulls=True).over(upto) for c in cols})
    hot = local.where(F.col("_nb") > 0)
    ends = hot.groupBy(ASSET, BUCKET).agg(
        *[F.max_by(F.col(f"_ff_{c}"), F.col(TIME)).alias(f"_end_{c}") for c in cols])
    before = Window.partitionBy(ASSET).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(ASSET, BUCKET, *[F.last(F.col(f"_end_{c}"), ignorenulls=True).over(before)
                                         .alias(f"_in_{c}") for c in cols])
    # carry holds one row per bucket of a hot asset: fewer than total/limit rows.
    filled = local.join(F.broadcast(carry), [ASSET, BUCKET], "left")
    out = {c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_in_{c}"),
                         F.lit(fallback.get(c)).cast("double")) for c in cols}
    return (filled.withColumns(out)
            .drop(BUCKET, HALO, "_nb", *[f"_ff_{c}" for c in cols], *[f"_in_{c}" for c in cols]))
