"""Choosing classes from a model's probabilities: the likeliest one, or the one that costs least on average."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.costs import expected_costs, position_of


def add_decisions(scored: DataFrame, matrix: tuple[tuple[int, ...], ...], probability: str = "probability") -> DataFrame:
    """Add `probabilities`, `likeliest`, `cheapest` and `expected_cost` to rows that a classifier scored.

    `probabilities` has one entry per class of the cost matrix; classes above those seen in training get 0.  The
    cheapest class has the lowest expected cost, where each true class weighs in with its probability: if missing a
    failure costs much more than a false alarm, an unlikely failure is enough for an alarm.  Ties go to the lower class.
    """
    missing = F.array_repeat(F.lit(0.0), len(matrix))
    given = F.slice(F.concat(vector_to_array(F.col(probability)), missing), 1, len(matrix))
    rows = scored.withColumn("probabilities", given)
    rows = rows.withColumn("_costs", expected_costs(F.col("probabilities"), matrix))
    return rows.withColumns({
        "likeliest": position_of(F.col("probabilities"), F.array_max("probabilities")),
        "cheapest": position_of(F.col("_costs"), F.array_min("_costs")),
        "expected_cost": F.array_min("_costs")}).drop("_costs")
