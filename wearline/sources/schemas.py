"""Explicit schemas of the raw fleet tables, as their files arrive."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from wearline.profiles import SMART_COLS, TRUCK_HISTOGRAM, TRUCK_SENSORS


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TRUCK_READOUTS = _s(
    ("vehicle_id", LongType()), ("time_step", DoubleType()),
    *[(c, DoubleType()) for c in TRUCK_SENSORS + TRUCK_HISTOGRAM],
    ("split", StringType()),
)
TRUCK_SPECS = _s(("vehicle_id", LongType()), ("split", StringType()),
                 *[(f"spec_{i}", StringType()) for i in range(8)])
TRUCK_TTE = _s(("vehicle_id", LongType()), ("length_of_study_time_step", DoubleType()),
               ("in_study_repair", IntegerType()))
TRUCK_LABELS = _s(("vehicle_id", LongType()), ("class_label", IntegerType()))
TRUCK_PREDICTIONS = _s(("run", StringType()), ("id", LongType()), ("label", IntegerType()))
DRIVE_DAYS = _s(
    ("date", DateType()), ("serial_number", StringType()), ("model", StringType()),
    ("capacity_bytes", LongType()), ("failure", IntegerType()),
    *[(c, DoubleType()) for c in SMART_COLS],
    ("split", StringType()),
)
DRIVE_IDS = _s(("serial_number", StringType()), ("id", LongType()))
DRIVE_LABELS = _s(("id", LongType()), ("label", IntegerType()))
DRIVE_PREDICTIONS = _s(("run", StringType()), ("id", LongType()), ("label", IntegerType()))

SCHEMAS: dict[str, StructType] = {
    "truck_readouts": TRUCK_READOUTS,
    "truck_specs": TRUCK_SPECS,
    "truck_tte": TRUCK_TTE,
    "truck_labels": TRUCK_LABELS,
    "truck_predictions": TRUCK_PREDICTIONS,
    "drive_days": DRIVE_DAYS,
    "drive_ids": DRIVE_IDS,
    "drive_labels": DRIVE_LABELS,
    "drive_predictions": DRIVE_PREDICTIONS,
}

# Columns without which a table cannot be used at all.
REQUIRED: dict[str, tuple[str, ...]] = {
    "truck_readouts": ("vehicle_id", "time_step"),
    "truck_specs": ("vehicle_id",),
    "truck_tte": ("vehicle_id", "length_of_study_time_step", "in_study_repair"),
    "truck_labels": ("vehicle_id",),
    "truck_predictions": ("run", "id", "label"),
    "drive_days": ("serial_number", "date"),
    "drive_ids": ("serial_number", "id"),
    "drive_labels": ("id", "label"),
    "drive_predictions": ("run", "id", "label"),
}
