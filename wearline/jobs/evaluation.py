"""Scoring jobs: prediction costs, per-run metrics, reports and baselines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.jobs.drives import eval_split
from wearline.jobs.tables import load
from wearline.jobs.trucks import snapshot_splits
from wearline.metrics.evaluation import (
    PRED, TRUE, classification_report, confusion_matrix, pair_costs, prediction_pairs, run_summary,
)
from wearline.operators.joins import join_coverage
from wearline.operators.quality import key_uniqueness
from wearline.profiles import DRIVES, TRUCKS
from wearline.sources.writers import output_dir, write_predictions


def truck_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_pairs(load(spark, data_dir, "truck_predictions"), load(spark, data_dir, "truck_labels"),
                            label_key="vehicle_id", true_col="class_label")


def drive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_pairs(load(spark, data_dir, "drive_predictions"), load(spark, data_dir, "drive_labels"))


def prediction_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_costs(truck_pairs(spark, data_dir), TRUCKS.cost_matrix)


def drive_prediction_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_costs(drive_pairs(spark, data_dir), DRIVES.cost_matrix)


def _summary(pairs: DataFrame, matrix) -> DataFrame:
    return run_summary(pairs, matrix)


def truck_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _summary(truck_pairs(spark, data_dir), TRUCKS.cost_matrix)
    return s.select("run", "pairs", "accuracy", "macro_f1", "weighted_f1", "total_cost")


def drive_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _summary(drive_pairs(spark, data_dir), DRIVES.cost_matrix)
    return s.select("run", "pairs", "accuracy", "macro_f1", "weighted_f1", "total_cost")


def total_cost_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(truck_pairs(spark, data_dir), TRUCKS.cost_matrix).select("run", "total_cost")


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(truck_pairs(spark, data_dir), TRUCKS.cost_matrix).select("run", "pairs", "correct", "accuracy")


def macro_f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(truck_pairs(spark, data_dir), TRUCKS.cost_matrix).select("run", "classes", "macro_f1")


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(truck_pairs(spark, data_dir), TRUCKS.cost_matrix)


def drive_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(drive_pairs(spark, data_dir), DRIVES.cost_matrix)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(truck_pairs(spark, data_dir), TRUCKS.cost_matrix).drop("cost")


def drive_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(drive_pairs(spark, data_dir), DRIVES.cost_matrix)


def _validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_splits(spark, data_dir).where(F.col("split") == "validation")


def zero_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-zero prediction scored on the validation snapshot table."""
    val = _validation_table(spark, data_dir)
    pairs = val.select(F.lit("all_zero").alias("run"), F.col("vehicle_id").alias("id"),
                       F.col("label").cast("int").alias(TRUE), F.lit(0).alias(PRED))
    s = _summary(pairs, TRUCKS.cost_matrix)
    return s.select(F.col("pairs").alias("trucks"), "accuracy", "macro_f1", "total_cost")


def baseline_prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-zero predictions for the test trucks, written as an id,label CSV."""
    test = snapshot_splits(spark, data_dir).where(F.col("split") == "test")
    preds = test.select(F.col("vehicle_id").alias("id"), F.lit(0).cast("int").alias("label"))
    return write_predictions(preds, os.path.join(output_dir(spark, "baseline_predictions"), "csv"))


def eval_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares of the truck validation and both drive evaluation tables."""
    trucks = _validation_table(spark, data_dir).select(F.lit("truck_validation").alias("table"), "label")
    drives = eval_split(spark, data_dir).select(F.concat(F.lit("drive_"), F.col("split")).alias("table"), "label")
    both = trucks.unionByName(drives)
    counts = both.groupBy("table", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("table").agg(F.sum("rows").alias("_n"))
    return (counts.join(totals, "table")
            .select("table", F.col("label").cast("int").alias("label"), "rows",
                    (F.col("rows") / F.col("_n")).alias("share")))


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = [("truck_specs", "vehicle_id"), ("truck_tte", "vehicle_id"), ("truck_labels", "vehicle_id"),
              ("drive_ids", "serial_number"), ("drive_ids", "id"), ("drive_labels", "id")]
    out = None
    for table, column in checks:
        part = key_uniqueness(load(spark, data_dir, table), table, column)
        out = part if out is None else out.unionByName(part)
    return out


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys kept and lost by each inner join of the training and evaluation flows."""
    readouts = load(spark, data_dir, "truck_readouts")
    train = readouts.where(F.col("split") == "train")
    val = readouts.where(F.col("split") == "validation")
    days = load(spark, data_dir, "drive_days").where(F.col("split").isin("val", "test"))
    ids = load(spark, data_dir, "drive_ids")
    parts = [
        join_coverage(train, load(spark, data_dir, "truck_specs"), "train_trucks", "truck_specs", "vehicle_id"),
        join_coverage(train, load(spark, data_dir, "truck_tte"), "train_trucks", "truck_tte", "vehicle_id"),
        join_coverage(val, load(spark, data_dir, "truck_labels"), "validation_trucks", "truck_labels", "vehicle_id"),
        join_coverage(days, ids, "eval_drives", "drive_ids", "serial_number"),
        join_coverage(ids, load(spark, data_dir, "drive_labels"), "drive_ids", "drive_labels", "id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
