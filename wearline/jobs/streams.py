"""Streaming jobs over the fleet files of one folder.

Each job drains the files present (``availableNow``) and returns the
snapshot table it maintains; run with an interval, the same queries keep the
tables current as new files land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.keys import ASSET, TIME
from wearline.profiles import DRIVES, TRUCKS
from wearline.sources.readers import table_path
from wearline.sources.schemas import DRIVE_DAYS, TRUCK_READOUTS
from wearline.sources.writers import output_dir
from wearline.streaming.snapshots import (
    anchors_of, failure_anchor_stream, file_stream, latest_record_stream, trend_snapshot_stream,
)
from wearline.streaming.tables import VersionedTable


def _drain(spark: SparkSession, name: str, start) -> VersionedTable:
    base = output_dir(spark, name)
    table = VersionedTable(spark, os.path.join(base, "table"))
    start(table, os.path.join(base, "checkpoint")).awaitTermination()
    return table


def _keys_first(df: DataFrame) -> DataFrame:
    return df.select(ASSET, TIME, *[c for c in df.columns if c not in (ASSET, TIME)])


def streaming_drive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = file_stream(spark, table_path(data_dir, "drive_days"), DRIVE_DAYS)
    table = _drain(spark, "drive_snapshot_stream", lambda t, ck: latest_record_stream(raw, DRIVES, t, ck))
    return _keys_first(table.read())


def streaming_failure_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = file_stream(spark, table_path(data_dir, "drive_days"), DRIVE_DAYS)
    table = _drain(spark, "failure_anchor_stream", lambda t, ck: failure_anchor_stream(raw, DRIVES, t, ck))
    return anchors_of(table.read())


def streaming_truck_trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = file_stream(spark, table_path(data_dir, "truck_readouts"), TRUCK_READOUTS)
    table = _drain(spark, "truck_trend_stream", lambda t, ck: trend_snapshot_stream(raw, TRUCKS, t, ck))
    return table.read()
