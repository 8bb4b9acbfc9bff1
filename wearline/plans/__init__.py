"""Composite flows: raw fleet tables to training, evaluation and scoring tables."""

from wearline.plans.drives import (
    drive_eval_split, drive_eval_trend_table, drive_rows, drive_training_table, horizon_training_set,
)
from wearline.plans.trucks import (
    truck_rows, truck_snapshot_splits, truck_training_table, truck_trend_scoring_table,
    truck_trend_snapshot,
)

__all__ = [
    "drive_eval_split", "drive_eval_trend_table", "drive_rows", "drive_training_table",
    "horizon_training_set", "truck_rows", "truck_snapshot_splits", "truck_training_table",
    "truck_trend_scoring_table", "truck_trend_snapshot",
]
