"""Missing-value handling and the ordering that resolves conflicting rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

_FLOATING = (DoubleType, FloatType)


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; other values pass through (NaN means missing here)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def finite_or_null(col: str | Column) -> Column:
    """Keep only finite numbers; NaN and +/-infinity become NULL.

    ``x + (x - x)`` is ``x`` when finite and NaN otherwise, which ``nanvl``
    turns into NULL.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.nanvl(c + (c - c), F.lit(None).cast("double"))


def is_floating(schema: StructType, name: str) -> bool:
    return isinstance(schema[name].dataType, _FLOATING)


def greatest_first(schema: StructType, cols: list[str] | tuple[str, ...]) -> list[Column]:
    """Sort keys that put the greatest row first, column by column in ``cols`` order.

    NULL and NaN rank lowest; text compares by code point (Spark's binary
    string order).  Trailing NaN flags only break ties between NaN and NULL so
    the choice is deterministic.
    """
    keys: list[Column] = []
    nan_flags: list[Column] = []
    for c in cols:
        if c not in schema.names:
            continue
        if is_floating(schema, c):
            keys.append(nan_to_null(c).desc_nulls_last())
            nan_flags.append(F.isnan(F.col(c)).desc_nulls_last())
        else:
            keys.append(F.col(c).desc_nulls_last())
    return keys + nan_flags
