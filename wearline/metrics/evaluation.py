"""Pairs of (true, predicted) classes and the metrics built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.costs import cost_of

TRUE = "true_label"
PRED = "predicted"


def prediction_pairs(predictions: DataFrame, labels: DataFrame, *, label_key: str = "id",
                     true_col: str = "label", pred_key: str = "id", pred_col: str = "label",
                     run_col: str = "run") -> DataFrame:
    """(run, id, true_label, predicted): predictions inner-joined to given labels.

    Exact repeated rows in either table count once.  NULL classes are
    rejected so that no sum can silently skip them.
    """
    p = predictions.select(F.col(run_col).alias("run"), F.col(pred_key).alias("id"),
                           F.col(pred_col).cast("int").alias(PRED)).distinct()
    t = labels.select(F.col(label_key).alias("id"), F.col(true_col).cast("int").alias(TRUE)).distinct()
    pairs = p.join(t, "id")
    check = F.when(F.col(TRUE).isNull() | F.col(PRED).isNull(),
                   F.raise_error(F.lit("NULL class in prediction pairs")))
    return pairs.select("run", "id", F.coalesce(check, F.col(TRUE)).cast("int").alias(TRUE), PRED)


def constant_predictions(rows: DataFrame, label_col: str, value: int = 0, *,
                         run: str = "all_zero", id_col: str | None = None) -> DataFrame:
    """Pairs for a baseline that predicts ``value`` for every row."""
    ident = F.col(id_col) if id_col else F.monotonically_increasing_id()
    return rows.select(F.lit(run).alias("run"), ident.alias("id"),
                       F.col(label_col).cast("int").alias(TRUE), F.lit(value).cast("int").alias(PRED))


def pair_costs(pairs: DataFrame, matrix: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Each pair with cost = matrix[true][predicted]; a class outside it fails the job."""
    return pairs.withColumn("cost", cost_of(TRUE, PRED, matrix))


def _counts(pairs: DataFrame, by: Sequence[str], matrix) -> DataFrame:
    """Confusion counts per group with their cost (validates every class)."""
    cost = cost_of(TRUE, PRED, matrix)
    return (pairs.groupBy(*by, TRUE, PRED).agg(F.count(F.lit(1)).alias("count"))
            .withColumn("cost", F.col("count") * cost))


def _class_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """tp, support and predicted count per group and class present as truth or prediction."""
    as_true = F.struct(F.col(TRUE).alias("k"), F.col("count").alias("support"),
                       F.when(F.col(TRUE) == F.col(PRED), F.col("count")).otherwise(0).alias("tp"),
                       F.lit(0).cast("long").alias("predicted"))
    as_pred = F.struct(F.col(PRED).alias("k"), F.lit(0).cast("long").alias("support"),
                       F.lit(0).cast("long").alias("tp"), F.col("count").alias("predicted"))
    return (counts.select(*by, F.explode(F.array(as_true, as_pred)).alias("s"))
            .groupBy(*by, F.col("s.k").alias("k"))
            .agg(F.sum("s.tp").alias("tp"), F.sum("s.support").alias("support"),
                 F.sum("s.predicted").alias("predicted")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def run_summary(pairs: DataFrame, matrix: tuple[tuple[int, ...], ...], by: Sequence[str] = ("run",)) -> DataFrame:
    """Per group: pairs, correct, accuracy, classes, macro_f1, weighted_f1, total_cost."""
    by = list(by)
    counts = _counts(pairs, by, matrix)
    totals = counts.groupBy(*by).agg(
        F.sum("count").alias("pairs"),
        F.sum(F.when(F.col(TRUE) == F.col(PRED), F.col("count")).otherwise(0)).alias("correct"),
        F.sum("cost").alias("total_cost"))
    stats = _class_stats(counts, by).withColumn(
        "f1", _ratio(2.0 * F.col("tp"), F.col("support") + F.col("predicted")))
    f1 = stats.groupBy(*by).agg(F.count(F.lit(1)).alias("classes"), F.avg("f1").alias("macro_f1"),
                                F.sum(F.col("support") * F.col("f1")).alias("_wf1"))
    return (totals.join(f1, by)
            .select(*by, F.col("pairs").cast("long").alias("pairs"), F.col("correct").cast("long").alias("correct"),
                    (F.col("correct") / F.col("pairs")).alias("accuracy"),
                    F.col("classes").cast("long").alias("classes"), "macro_f1",
                    (F.col("_wf1") / F.col("pairs")).alias("weighted_f1"),
                    F.col("total_cost").cast("long").alias("total_cost")))


def confusion_matrix(pairs: DataFrame, matrix: tuple[tuple[int, ...], ...], by: Sequence[str] = ("run",)) -> DataFrame:
    """Counts for every (true, predicted) pair of classes in each group's class union.

    The grid per group is at most K x K for the K classes of the cost matrix;
    cells never seen get count 0 and cost 0.
    """
    by = list(by)
    counts = _counts(pairs, by, matrix)
    classes = _class_stats(counts, by).select(*by, "k")
    grid = (classes.withColumnRenamed("k", TRUE)
            .join(classes.withColumnRenamed("k", PRED), by))
    cells = grid.join(counts, [*by, TRUE, PRED], "left")
    return cells.select(*by, F.col(TRUE).cast("int").alias(TRUE), F.col(PRED).cast("int").alias(PRED),
                        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                        F.coalesce(F.col("cost"), F.lit(0)).cast("long").alias("cost"))


def classification_report(pairs: DataFrame, matrix: tuple[tuple[int, ...], ...],
                          by: Sequence[str] = ("run",)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages.

    Each ratio is 0 when its denominator is 0.  The averages' support is the
    number of pairs.
    """
    by = list(by)
    stats = _class_stats(_counts(pairs, by, matrix), by)
    p = _ratio(F.col("tp").cast("double"), F.col("predicted"))
    r = _ratio(F.col("tp").cast("double"), F.col("support"))
    per = stats.select(*by, F.col("k"), p.alias("precision"), r.alias("recall"), F.col("support"))
    per = per.withColumn("f1", _ratio(2.0 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))
    classes = per.select(*by, F.col("k").cast("string").alias("entry"), "precision", "recall", "f1",
                         F.col("support").cast("long").alias("support"))
    avgs = per.groupBy(*by).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"),
        F.sum("support").alias("n"))
    macro = avgs.select(*by, F.lit("macro avg").alias("entry"), F.col("m_p").alias("precision"),
                        F.col("m_r").alias("recall"), F.col("m_f").alias("f1"),
                        F.col("n").cast("long").alias("support"))
    weighted = avgs.select(*by, F.lit("weighted avg").alias("entry"), (F.col("w_p") / F.col("n")).alias("precision"),
                           (F.col("w_r") / F.col("n")).alias("recall"), (F.col("w_f") / F.col("n")).alias("f1"),
                           F.col("n").cast("long").alias("support"))
    return classes.unionByName(macro).unionByName(weighted)
