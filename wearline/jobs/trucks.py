"""Truck jobs: panel, features, outcomes, snapshots and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.histogram import histogram_center
from wearline.jobs.tables import load
from wearline.operators.fill import forward_fill
from wearline.operators.joins import join_specifications, join_time_to_event, resolve_labels
from wearline.operators.keys import ASSET, TIME, from_canonical
from wearline.operators.ordering import head_rows, sort_panel
from wearline.operators.outcomes import add_censored_life, add_life_class
from wearline.operators.panel import build_panel, canonical_rows, keep_greatest, value_order
from wearline.operators.quality import column_roles, empty_columns_frame, sequence_lengths, table_profile
from wearline.operators.rolling import add_slopes, add_trends
from wearline.operators.snapshot import last_readout
from wearline.operators.survival import product_limit
from wearline.plans.trucks import (
    HIST_COM, truck_snapshot_splits, truck_training_table, truck_trend_scoring_table,
)
from wearline.profiles import TRUCKS
from wearline.sources.writers import output_dir, write_table

OUTCOMES = ("length_of_study_time_step", "in_study_repair", "rul", "label")


def truck_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(load(spark, data_dir, "truck_readouts"), TRUCKS)


def load_truck_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical truck panel, written once as a table every truck job can read."""
    return write_table(truck_panel(spark, data_dir), os.path.join(output_dir(spark, "truck_panel"), "panel"))


def restore_profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical panel rows with the raw key names back, for export."""
    return from_canonical(truck_panel(spark, data_dir), TRUCKS)


def truck_last_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = canonical_rows(load(spark, data_dir, "truck_readouts"), TRUCKS)
    return last_readout(rows, value_order(rows, TRUCKS))


def truck_histogram_center(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = truck_panel(spark, data_dir)
    bins = [c for c in TRUCKS.histogram_cols if c in panel.columns]
    return panel.select(ASSET, TIME, histogram_center(bins).alias(HIST_COM))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_rows(load(spark, data_dir, "truck_readouts"), TRUCKS)


def truck_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    out = add_trends(rows, TRUCKS.trend_cols, window=TRUCKS.window, order_cols=value_order(rows, TRUCKS))
    feats = [f"{c}_{s}" for c in TRUCKS.trend_cols if c in rows.columns
             for s in ("rolling_mean", "rolling_std", "diff")]
    return out.select(ASSET, TIME, *feats)


def histogram_center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change of the histogram centre between readouts.

    The centres are written first: next to the bins they come from, Spark's planner derives ever more filters from
    them once a truck's history is split.
    """
    centers = write_table(truck_histogram_center(spark, data_dir), os.path.join(output_dir(spark, "histogram_center_drift"), "centers"))
    out = add_trends(centers, [], [HIST_COM], window=2)
    return out.select(ASSET, TIME, HIST_COM, F.col(f"{HIST_COM}_diff"))


def truck_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps take the truck's last observed value; leading gaps the training mean."""
    cols = ["sensor_171_0", "sensor_666_0", "sensor_427_0", "sensor_837_0"]
    rows = _rows(spark, data_dir)
    order = value_order(rows, TRUCKS)
    train = build_panel(load(spark, data_dir, "truck_readouts"), TRUCKS, splits=("train",))
    means = train.agg(*[F.avg(c).alias(c) for c in cols if c in train.columns]).first().asDict()
    filled = forward_fill(rows, cols, means, order_cols=order)
    return filled.select(ASSET, TIME, *[c for c in cols if c in rows.columns])


def truck_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each trend sensor rises per unit of operating time, over the last five readouts."""
    rows = _rows(spark, data_dir)
    return add_slopes(rows, [c for c in TRUCKS.trend_cols if c in rows.columns], TRUCKS.window, order_cols=value_order(rows, TRUCKS))


def truck_survival_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trucks still unrepaired over operating time, for every category of every specification."""
    studies = load(spark, data_dir, "truck_tte").select(
        F.col("vehicle_id").alias(ASSET), "length_of_study_time_step", (F.col("in_study_repair") == 1).alias("repaired")).distinct()
    trucks = join_specifications(studies, load(spark, data_dir, "truck_specs"), TRUCKS.spec_cols)
    specs = F.inline(F.array(*[F.struct(F.lit(c).alias("spec"), F.col(c).alias("category")) for c in TRUCKS.spec_cols]))
    found = product_limit(trucks.select("length_of_study_time_step", "repaired", specs), ["spec", "category"],
                          time="length_of_study_time_step", event="repaired")
    return found.withColumnRenamed("events", "repairs")


def _panel_keys(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Keys of the panel, and columns that all rows of a key share; repeats fall away before the shuffle."""
    return _rows(spark, data_dir).select(ASSET, TIME, *more).distinct()


def _with_tte(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_time_to_event(_panel_keys(spark, data_dir), load(spark, data_dir, "truck_tte"))


def truck_censored_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_censored_life(_with_tte(spark, data_dir)).select(ASSET, TIME, "rul")


def truck_rul_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = add_life_class(add_censored_life(_with_tte(spark, data_dir)), TRUCKS, "rul")
    return t.select(ASSET, TIME, "rul", "label")


def truck_readouts_with_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel_keys(spark, data_dir, "split")
    return join_specifications(panel, load(spark, data_dir, "truck_specs"), TRUCKS.spec_cols)


def truck_readouts_with_tte(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_tte(spark, data_dir).select(ASSET, TIME, "length_of_study_time_step", "in_study_repair")


def truck_sequence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_lengths(_panel_keys(spark, data_dir))


def truck_panel_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel in (truck, time) order, written as an ordered table."""
    path = os.path.join(output_dir(spark, "truck_panel_sorted"), "panel")
    sort_panel(truck_panel(spark, data_dir)).write.parquet(path)
    return sort_panel(spark.read.parquet(path))


def truck_panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of the panel: the smallest keys are found first, and only their rows compared."""
    first = head_rows(_panel_keys(spark, data_dir), 5)
    rows = _rows(spark, data_dir).join(first, [ASSET, TIME], "left_semi")
    return head_rows(keep_greatest(rows, [ASSET, TIME], value_order(rows, TRUCKS)), 5)


def readout_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(load(spark, data_dir, "truck_readouts"))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return truck_training_table(load(spark, data_dir, "truck_readouts"), load(spark, data_dir, "truck_specs"),
                                load(spark, data_dir, "truck_tte"))


def truck_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truck training table, written as a table."""
    path = os.path.join(output_dir(spark, "truck_training_table"), "table")
    return write_table(training_table(spark, data_dir), path)


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return truck_trend_scoring_table(load(spark, data_dir, "truck_readouts"),
                                     load(spark, data_dir, "truck_specs"), load(spark, data_dir, "truck_labels"))


def snapshot_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return truck_snapshot_splits(load(spark, data_dir, "truck_readouts"), load(spark, data_dir, "truck_specs"),
                                 load(spark, data_dir, "truck_tte"), load(spark, data_dir, "truck_labels"))


def truck_snapshot_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-only train, validation and test tables, one folder per split."""
    path = os.path.join(output_dir(spark, "truck_snapshot_splits"), "tables")
    return write_table(snapshot_splits(spark, data_dir), path, partition_by=["split"])


def truck_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_table(spark, data_dir)
    return t.groupBy("label").agg(F.count(F.lit(1)).alias("trucks")).orderBy("label")


def feature_names(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in (ASSET, TIME) + OUTCOMES]


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns of the training table with their role, from its schema."""
    table = training_table(spark, data_dir)
    feats = feature_names(table)
    _, cat = column_roles(table.select(*feats))
    rows = [(i + 1, c, "categorical" if c in cat else "numeric") for i, c in enumerate(feats)]
    return spark.createDataFrame(rows, "position int, column_name string, role string")


def truck_training_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    table = training_table(spark, data_dir)
    return empty_columns_frame(table, feature_names(table))


def approx_readout_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate quartiles of every sensor and histogram bin over the whole panel.

    One pass with a mergeable quantile sketch per column (rank error at most
    ``n / accuracy``, a tenth of the 1% allowed by default): each task
    sketches its rows and only the small sketches are shuffled, so the cost
    does not depend on how values are spread.
    """
    panel = truck_panel(spark, data_dir)
    cols = [c for c in TRUCKS.value_cols if c in panel.columns and c != "split"]
    probs = [0.25, 0.5, 0.75]
    one_row = panel.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(c, probs, accuracy).alias("q"))
                          .alias(c) for c in cols])
    per_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in cols]))
    return (one_row.select(per_column.alias("p"))
            .where(F.col("p.s.n") > 0)
            .select(F.col("p.column_name").alias("column_name"), F.col("p.s.n").alias("n"),
                    *[F.col("p.s.q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))]))


def truck_validation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_labels(load(spark, data_dir, "truck_labels"))


__all__ = ["HIST_COM", "feature_columns"]
