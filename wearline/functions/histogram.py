"""Centre of mass of a histogram stored as sibling bin columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.functions.cleaning import nan_to_null


def histogram_center(bins: Sequence[str], positions: Sequence[float] | None = None) -> Column:
    """sum(i * v_i) / sum(v_i) over the given bin columns.

    Missing bins count as 0 and the result is NULL unless the total mass is
    positive.  Positions default to the rank of each bin among the columns
    given (0, 1, 2, ...), so a table holding only some bins uses their ranks.
    """
    if not bins:
        raise ValueError("histogram_center needs at least one bin column")
    pos = list(positions) if positions is not None else list(range(len(bins)))
    if len(pos) != len(bins):
        raise ValueError("positions and bins differ in length")
    vals = [F.coalesce(nan_to_null(b), F.lit(0.0)) for b in bins]
    total = vals[0]
    for v in vals[1:]:
        total = total + v
    moment = vals[0] * F.lit(float(pos[0]))
    for v, p in zip(vals[1:], pos[1:]):
        moment = moment + v * F.lit(float(p))
    return F.when(total > 0, moment / total)
