"""Drive flows: training table, 60-day run-up set, evaluation snapshots.

The failure anchor is taken from each drive's whole history, before any
snapshot or horizon filter, so a snapshot after the failure still knows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.keys import ASSET, TIME
from wearline.operators.outcomes import add_life_class, attach_failure_date, horizon_filter, last_failure
from wearline.operators.panel import canonical_rows, keep_greatest, value_order
from wearline.operators.quality import auto_rolling_columns
from wearline.operators.rolling import latest_with_trends
from wearline.operators.snapshot import last_readout
from wearline.profiles import DRIVES, FleetProfile

KEYS_AND_OUTCOMES = (ASSET, TIME, "failure", "failure_date", "days_to_failure")


def drive_rows(days: DataFrame, splits: tuple[str, ...] | None = None,
               profile: FleetProfile = DRIVES) -> DataFrame:
    rows = canonical_rows(days, profile)
    return rows.where(F.col("split").isin(*splits)) if splits is not None else rows


def value_columns(rows: DataFrame, profile: FleetProfile) -> list[str]:
    """Model, capacity and SMART columns in table order (no keys, failure or split)."""
    return [c for c in value_order(rows, profile) if c not in ("failure", "split")]


def trend_columns(rows: DataFrame, profile: FleetProfile) -> list[str]:
    if profile.trend_cols is not None:
        return [c for c in profile.trend_cols if c in rows.columns]
    return auto_rolling_columns(rows, KEYS_AND_OUTCOMES + ("split",))


def drive_training_table(days: DataFrame, profile: FleetProfile = DRIVES) -> DataFrame:
    """One row per training drive: latest record, trends, failure anchor, class.

    A snapshot taken at or after the failure gets class 2, as days to failure
    are then zero or negative.
    """
    rows = drive_rows(days, ("train",), profile)
    order = value_order(rows, profile)
    trends = trend_columns(rows, profile)
    snap = latest_with_trends(rows, trends, window=profile.window, order_cols=order).drop("split")
    table = attach_failure_date(snap, last_failure(rows, order))
    table = add_life_class(table, profile, "days_to_failure")
    values = [c for c in order if c != "split"]
    feats = [f"{c}_{s}" for c in trends for s in ("rolling_mean", "rolling_std", "diff")]
    return table.select(ASSET, TIME, *values, "failure_date", "days_to_failure", *feats, "label")


def horizon_training_set(days: DataFrame, horizon_days: int = 60,
                         profile: FleetProfile = DRIVES) -> DataFrame:
    """Labelled daily records of failed training drives in the run-up to failure.

    The horizon filter depends only on (drive, day), so it runs before the
    de-duplication shuffle and leaves only the run-up days to shuffle.
    """
    rows = drive_rows(days, ("train",), profile)
    order = value_order(rows, profile)
    near = horizon_filter(attach_failure_date(rows, last_failure(rows, order)), horizon_days)
    kept = keep_greatest(near, [ASSET, TIME], order)
    labelled = add_life_class(kept, profile, "days_to_failure")
    return labelled.select(F.col(ASSET).alias(profile.asset_col), F.col(TIME).alias(profile.time_col),
                           *value_columns(rows, profile), "days_to_failure", "label")


def drive_eval_split(days: DataFrame, ids: DataFrame, labels: DataFrame,
                     profile: FleetProfile = DRIVES) -> DataFrame:
    """Latest record of each validation and test drive with its id and given label."""
    rows = drive_rows(days, ("val", "test"), profile)
    snap = last_readout(rows, value_order(rows, profile), partition=("split", ASSET))
    id_map = ids.select(F.col("serial_number").alias(ASSET), F.col("id")).distinct()
    given = labels.select("id", F.col("label").cast("int").alias("label")).distinct()
    table = snap.join(id_map, ASSET).join(given, "id")
    return table.select("split", "id", F.col(ASSET).alias(profile.asset_col),
                        F.col(TIME).alias(profile.time_col), *value_columns(rows, profile), "label")


def drive_eval_trend_table(days: DataFrame, ids: DataFrame, labels: DataFrame,
                           profile: FleetProfile = DRIVES) -> DataFrame:
    """Trend snapshots of evaluation drives with their id; label where one is given."""
    rows = drive_rows(days, ("val", "test"), profile)
    order = value_order(rows, profile)
    trends = trend_columns(rows, profile)
    snap = latest_with_trends(rows, trends, window=profile.window, order_cols=order)
    id_map = ids.select(F.col("serial_number").alias(ASSET), F.col("id")).distinct()
    given = labels.select("id", F.col("label").cast("int").alias("label")).distinct()
    table = snap.join(id_map, ASSET).join(given, "id", "left")
    feats = [f"{c}_{s}" for c in trends for s in ("rolling_mean", "rolling_std", "diff")]
    return table.select("split", "id", ASSET, TIME, *value_columns(rows, profile), *feats, "label")
