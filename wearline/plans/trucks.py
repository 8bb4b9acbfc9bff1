"""Truck flows: trend snapshots, training table, snapshot splits, scoring table.

Trends are computed on each truck's full history before the snapshot (the
latest row's frame spans its last five readouts, which is what
``latest_with_trends`` keeps), then the one-row-per-truck snapshot meets the
static tables, so joins see one row per truck rather than every readout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.histogram import histogram_center
from wearline.operators.joins import join_specifications, join_time_to_event, resolve_labels
from wearline.operators.keys import ASSET, TIME
from wearline.operators.outcomes import add_censored_life, add_life_class
from wearline.operators.panel import canonical_rows, value_order
from wearline.operators.rolling import latest_with_trends
from wearline.operators.snapshot import last_readout
from wearline.profiles import TRUCKS, FleetProfile

HIST_COM = "sensor_167_hist_com"


def truck_rows(readouts: DataFrame, splits: tuple[str, ...] | None = None,
               profile: FleetProfile = TRUCKS) -> DataFrame:
    """Canonical readouts (NaN as NULL), limited to the given source splits."""
    rows = canonical_rows(readouts, profile)
    return rows.where(F.col("split").isin(*splits)) if splits is not None else rows


def trend_names(profile: FleetProfile, present: list[str]) -> list[str]:
    cols = [c for c in (profile.trend_cols or ()) if c in present]
    return [f"{c}_{s}" for c in cols for s in ("rolling_mean", "rolling_std", "diff")]


def truck_trend_snapshot(readouts: DataFrame, splits: tuple[str, ...],
                         profile: FleetProfile = TRUCKS) -> DataFrame:
    """Latest readout per truck with its trend features and histogram centre."""
    rows = truck_rows(readouts, splits, profile)
    snap = latest_with_trends(rows, profile.trend_cols or (), window=profile.window,
                              order_cols=value_order(rows, profile))
    bins = [c for c in profile.histogram_cols if c in rows.columns]
    if bins:
        snap = snap.withColumn(HIST_COM, histogram_center(bins))
    return snap


def _feature_columns(rows: DataFrame, profile: FleetProfile) -> list[str]:
    base = [c for c in profile.value_cols if c in rows.columns and c != "split"]
    return base + trend_names(profile, rows.columns) + ([HIST_COM] if HIST_COM in rows.columns else [])


def truck_training_table(readouts: DataFrame, specs: DataFrame, tte: DataFrame,
                         profile: FleetProfile = TRUCKS) -> DataFrame:
    """One row per training truck: latest readout, trends, histogram centre,
    specifications, study outcome, censored remaining life and risk class."""
    snap = truck_trend_snapshot(readouts, ("train",), profile).drop("split")
    table = join_time_to_event(join_specifications(snap, specs, profile.spec_cols), tte)
    table = add_life_class(add_censored_life(table), profile, "rul")
    spec = [c for c in profile.spec_cols if c in table.columns]
    return table.select(ASSET, TIME, *_feature_columns(snap, profile), *spec,
                        "length_of_study_time_step", "in_study_repair", "rul", "label")


def truck_trend_scoring_table(readouts: DataFrame, specs: DataFrame, labels: DataFrame,
                              profile: FleetProfile = TRUCKS) -> DataFrame:
    """The training table's features for validation and test trucks.

    Validation trucks also need a given label; test trucks keep label NULL.
    """
    snap = truck_trend_snapshot(readouts, ("validation", "test"), profile)
    table = join_specifications(snap, specs, profile.spec_cols)
    given = resolve_labels(labels, out="_given").withColumnRenamed("vehicle_id", ASSET)
    table = (table.join(given, ASSET, "left")
             .where((F.col("split") == "test") | F.col("_given").isNotNull())
             .withColumn("label", F.when(F.col("split") == "validation", F.col("_given")).cast("int")))
    spec = [c for c in profile.spec_cols if c in table.columns]
    return table.select("split", ASSET, TIME, *_feature_columns(snap, profile), *spec, "label")


def truck_snapshot_splits(readouts: DataFrame, specs: DataFrame, tte: DataFrame, labels: DataFrame,
                          profile: FleetProfile = TRUCKS) -> DataFrame:
    """Snapshot-only train, validation and test tables in one pass.

    The latest readout per (split, truck) comes from one window, then one
    join with the specifications.  Train rows need a study outcome and get a
    derived label; validation rows need a given label; test rows carry none.
    """
    rows = truck_rows(readouts, ("train", "validation", "test"), profile)
    snap = last_readout(rows, value_order(rows, profile), partition=("split", ASSET))
    table = join_specifications(snap, specs, profile.spec_cols)
    outcome = tte.select(F.col("vehicle_id").alias(ASSET), "length_of_study_time_step",
                         "in_study_repair").distinct().withColumn("_has_tte", F.lit(True))
    given = resolve_labels(labels, out="_given").withColumnRenamed("vehicle_id", ASSET)
    table = table.join(outcome, ASSET, "left").join(given, ASSET, "left")
    is_train = F.col("split") == "train"
    is_val = F.col("split") == "validation"
    keep = (is_train & F.col("_has_tte").isNotNull()) | (is_val & F.col("_given").isNotNull()) | \
        (F.col("split") == "test")
    table = table.where(keep).withColumns({
        "length_of_study_time_step": F.when(is_train, F.col("length_of_study_time_step")),
        "in_study_repair": F.when(is_train, F.col("in_study_repair")),
    })
    table = add_censored_life(table)
    table = add_life_class(table, profile, "rul").withColumn(
        "label", F.when(is_train, F.col("label")).when(is_val, F.col("_given")).cast("int"))
    base = [c for c in profile.value_cols if c in rows.columns and c != "split"]
    spec = [c for c in profile.spec_cols if c in table.columns]
    return table.select("split", F.col(ASSET).alias(profile.asset_col), F.col(TIME).alias(profile.time_col),
                        *base, *spec, "length_of_study_time_step", "in_study_repair", "rul", "label")
