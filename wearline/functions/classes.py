"""Remaining-useful-life expressions and their ordinal urgency classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.functions.cleaning import finite_or_null, nan_to_null


def censored_life(study_end: str | Column, time: str | Column, repaired: str | Column) -> Column:
    """max(study_end - time, 0) when the study ended in a repair, else NULL.

    A censored or unknown study end stays NULL; it never becomes 0, which would
    mark the asset as most urgent.
    """
    end = F.col(study_end) if isinstance(study_end, str) else study_end
    t = F.col(time) if isinstance(time, str) else time
    rep = F.col(repaired) if isinstance(repaired, str) else repaired
    gap = nan_to_null(end - t)
    return F.when((rep == 1) & gap.isNotNull(), F.greatest(gap, F.lit(0.0)))


def life_class(life: str | Column, bounds: tuple[tuple[float, int], ...], default: int = 0) -> Column:
    """Map a remaining life to its class: the first bound it does not exceed.

    Bounds are inclusive.  NULL, NaN and infinite lives fall to ``default``.
    """
    x = finite_or_null(life)
    expr = None
    for bound, label in bounds:
        cond = x <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")
