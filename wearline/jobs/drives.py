"""Drive jobs: panel, failure anchors, features, labels and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.cleaning import nan_to_null
from wearline.jobs.tables import load
from wearline.operators.calendar import fill_missing_days, longest_gaps
from wearline.operators.joins import failed_assets_only
from wearline.operators.keys import ASSET, TIME
from wearline.operators.outcomes import add_life_class, attach_failure_date, failure_events, last_failure
from wearline.operators.panel import build_panel, canonical_rows, value_order
from wearline.operators.quality import auto_rolling_columns, empty_columns_frame, label_distribution
from wearline.operators.rolling import add_trends
from wearline.operators.snapshot import last_readout
from wearline.plans.drives import (
    KEYS_AND_OUTCOMES, drive_eval_split, drive_eval_trend_table, drive_training_table,
    horizon_training_set,
)
from wearline.profiles import DRIVES, SMART_COLS
from wearline.sources.writers import output_dir, write_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_rows(load(spark, data_dir, "drive_days"), DRIVES)


def drive_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = build_panel(load(spark, data_dir, "drive_days"), DRIVES)
    first = [ASSET, TIME]
    return panel.select(*first, *[c for c in panel.columns if c not in first])


def load_drive_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical drive panel, written once as a table."""
    return write_table(drive_panel(spark, data_dir), os.path.join(output_dir(spark, "drive_panel"), "panel"))


def drive_last_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    snap = last_readout(rows, value_order(rows, DRIVES))
    return snap.select(ASSET, TIME, *[c for c in snap.columns if c not in (ASSET, TIME)])


def drive_last_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return last_failure(rows, value_order(rows, DRIVES))


def drive_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return failure_events(rows, value_order(rows, DRIVES))


def failed_drive_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    anchors = last_failure(rows, value_order(rows, DRIVES))
    return drive_panel_of(failed_assets_only(rows, anchors))


def drive_panel_of(rows: DataFrame) -> DataFrame:
    from wearline.operators.panel import keep_greatest
    panel = keep_greatest(rows, [ASSET, TIME], value_order(rows, DRIVES))
    return panel.select(ASSET, TIME, *[c for c in panel.columns if c not in (ASSET, TIME)])


def drive_days_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    anchors = last_failure(rows, value_order(rows, DRIVES))
    keys = rows.select(ASSET, TIME).distinct()
    return attach_failure_date(keys, anchors).select(ASSET, TIME, "failure_date", "days_to_failure")


def drive_rul_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    days = drive_days_to_failure(spark, data_dir)
    return add_life_class(days, DRIVES, "days_to_failure").select(ASSET, TIME, "days_to_failure", "label")


def _rolling(spark: SparkSession, data_dir: str, cols: list[str] | None, window: int) -> DataFrame:
    rows = _rows(spark, data_dir)
    picked = cols if cols is not None else auto_rolling_columns(rows, KEYS_AND_OUTCOMES + ("split",))
    out = add_trends(rows, picked, window=window, order_cols=value_order(rows, DRIVES))
    feats = [f"{c}_{s}" for c in picked for s in ("rolling_mean", "rolling_std", "diff")]
    return out.select(ASSET, TIME, *feats)


def drive_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, None, DRIVES.window)


def drive_rolling_window7(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, ["smart_1_raw", "smart_5_raw"], 7)


def drive_sequence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting days per drive, first and last date, and days missing in between."""
    return (_rows(spark, data_dir).select(ASSET, TIME).distinct().groupBy(ASSET)
            .agg(F.count(F.lit(1)).alias("days"), F.min(TIME).alias("first_date"), F.max(TIME).alias("last_date"))
            .withColumn("gaps", (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long")))


def drive_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drive its longest silence, and the most days that one trend window spans because of such silences."""
    return longest_gaps(_rows(spark, data_dir), DRIVES.window)


def drive_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SMART record for every drive and day: gaps take the last observed value, leading gaps the training mean."""
    panel, smart = drive_panel(spark, data_dir), list(SMART_COLS)
    train = panel.where(F.col("split") == "train")
    means = train.agg(*[F.avg(nan_to_null(c)).alias(c) for c in smart]).first().asDict()
    return fill_missing_days(panel, smart, means)


def auto_rolling_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    picked = auto_rolling_columns(rows, KEYS_AND_OUTCOMES)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(picked)], "rank int, column_name string")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return drive_training_table(load(spark, data_dir, "drive_days"))


def drive_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(output_dir(spark, "drive_training_table"), "table")
    return write_table(training_table(spark, data_dir), path)


def horizon_set(spark: SparkSession, data_dir: str, horizon_days: int = 60) -> DataFrame:
    return horizon_training_set(load(spark, data_dir, "drive_days"), horizon_days)


def horizon_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(output_dir(spark, "horizon_training_set"), "table")
    return write_table(horizon_set(spark, data_dir), path)


def drive_horizon_25(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_set(spark, data_dir, 25).select("serial_number", "date", "days_to_failure", "label")


def eval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return drive_eval_split(load(spark, data_dir, "drive_days"), load(spark, data_dir, "drive_ids"),
                            load(spark, data_dir, "drive_labels"))


def drive_eval_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(output_dir(spark, "drive_eval_split"), "tables")
    return write_table(eval_split(spark, data_dir), path, partition_by=["split"])


def eval_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return drive_eval_trend_table(load(spark, data_dir, "drive_days"), load(spark, data_dir, "drive_ids"),
                                  load(spark, data_dir, "drive_labels"))


def drive_horizon_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_distribution(horizon_set(spark, data_dir))


FEATURES = ("model", "capacity_bytes") + tuple(f for f in DRIVES.value_cols if f.startswith("smart_"))


def empty_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_columns_frame(horizon_set(spark, data_dir), FEATURES)
