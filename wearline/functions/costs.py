"""Cost of a prediction under an asymmetric cost matrix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cost_matrix_literal(matrix: tuple[tuple[int, ...], ...]) -> Column:
    return F.array(*[F.array(*[F.lit(int(v)).cast("long") for v in row]) for row in matrix])


def cost_of(true: str | Column, pred: str | Column, matrix: tuple[tuple[int, ...], ...]) -> Column:
    """matrix[true][pred] as a long.

    A class outside the matrix raises at run time (ANSI array indexing with a
    checked bound) rather than being skipped or given a default cost.
    """
    t = F.col(true) if isinstance(true, str) else true
    p = F.col(pred) if isinstance(pred, str) else pred
    k = len(matrix)
    in_range = t.isNotNull() & p.isNotNull() & (t >= 0) & (t < k) & (p >= 0) & (p < k)
    looked_up = F.element_at(F.element_at(cost_matrix_literal(matrix), t + 1), p + 1)
    return F.when(
        in_range, looked_up
    ).otherwise(
        F.raise_error(F.concat(F.lit("class outside the cost matrix: "),
                               F.coalesce(t.cast("string"), F.lit("NULL")), F.lit(", "),
                               F.coalesce(p.cast("string"), F.lit("NULL"))))
    ).cast("long")


def expected_costs(probabilities: Column, matrix: tuple[tuple[int, ...], ...]) -> Column:
    """For each class, the cost to expect from predicting it, given the probability of every true class."""
    classes = range(len(matrix))
    return F.array(*[sum((probabilities[t] * float(matrix[t][k]) for t in classes), F.lit(0.0)) for k in classes])


def position_of(values: Column, extreme: Column) -> Column:
    """The first position, from 0, at which an array holds its extreme value."""
    return (F.array_position(values, extreme) - 1).cast("int")
