"""Streaming snapshots equal the batch snapshots over the same files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from wearline.jobs import drives, streams, trucks
from wearline.jobs.tables import load
from wearline.sources.readers import table_path
from wearline.streaming.snapshots import file_stream
from wearline.streaming.tables import VersionedTable


def test_drive_snapshot_stream_equals_batch(spark, data_root):
    folder = table_dir(data_root, "odd")
    assert_same_rows(streams.streaming_drive_snapshot(spark, folder), drives.drive_last_readout(spark, folder),
                     ["Asset_ID"])


def test_failure_anchor_stream_equals_batch(spark, data_root):
    folder = table_dir(data_root, "odd")
    assert_same_rows(streams.streaming_failure_anchor(spark, folder), drives.drive_last_failure(spark, folder),
                     ["Asset_ID"])


def test_truck_trend_stream_equals_latest_batch_features(spark, data_root):
    folder = table_dir(data_root, "odd")
    got = streams.streaming_truck_trend_snapshot(spark, folder)
    feats = trucks.truck_rolling_features(spark, folder).join(trucks.truck_histogram_center(spark, folder),
                                                              ["Asset_ID", "time"])
    latest = feats.groupBy("Asset_ID").agg(F.max("time").alias("time"))
    want = feats.join(latest, ["Asset_ID", "time"]).select(*got.columns)
    assert_same_rows(got, want, ["Asset_ID"], rel=1e-9)


def test_drive_snapshot_stream_resumes_after_a_stop(spark, data_root, tmp_path):
    from wearline.operators.keys import ASSET
    from wearline.profiles import DRIVES
    from wearline.sources.schemas import DRIVE_DAYS
    from wearline.streaming.snapshots import latest_record_stream

    folder = table_dir(data_root, "odd")
    days = load(spark, folder, "drive_days")
    drop = os.path.join(str(tmp_path), "drop")
    early = days.where(F.col("date") < F.lit("2024-07-01").cast("date"))
    late = days.where(~(F.col("date") < F.lit("2024-07-01").cast("date")))
    # the later file also re-sends some early rows, as repeats
    late = late.unionByName(early.limit(20))
    table = VersionedTable(spark, os.path.join(str(tmp_path), "table"))
    ck = os.path.join(str(tmp_path), "checkpoint")
    early.write.mode("append").parquet(drop)
    latest_record_stream(file_stream(spark, drop, DRIVE_DAYS), DRIVES, table, ck).awaitTermination()
    first = table.latest_version()
    late.write.mode("append").parquet(drop)
    latest_record_stream(file_stream(spark, drop, DRIVE_DAYS), DRIVES, table, ck).awaitTermination()
    assert table.latest_version() > first
    got = table.read()
    want = drives.drive_last_readout(spark, folder)
    assert_same_rows(got.select(*want.columns), want, [ASSET])


def test_failure_anchor_stream_with_a_lateness_bound_matches_batch(spark, data_root, tmp_path):
    from wearline.profiles import DRIVES
    from wearline.sources.schemas import DRIVE_DAYS
    from wearline.streaming.snapshots import anchors_of, failure_anchor_stream

    folder = table_dir(data_root, "odd")
    table = VersionedTable(spark, os.path.join(str(tmp_path), "table"))
    raw = file_stream(spark, table_path(folder, "drive_days"), DRIVE_DAYS)
    failure_anchor_stream(raw, DRIVES, table, os.path.join(str(tmp_path), "ck"),
                          max_lateness="3650 days").awaitTermination()
    assert_same_rows(anchors_of(table.read()), drives.drive_last_failure(spark, folder), ["Asset_ID"])


def _streams(spark):
    from wearline.profiles import DRIVES, TRUCKS
    from wearline.sources.schemas import DRIVE_DAYS, TRUCK_READOUTS
    from wearline.streaming.snapshots import failure_anchor_stream, latest_record_stream, trend_snapshot_stream

    return [("drive_days", DRIVE_DAYS, DRIVES, latest_record_stream), ("drive_days", DRIVE_DAYS, DRIVES, failure_anchor_stream),
            ("truck_readouts", TRUCK_READOUTS, TRUCKS, trend_snapshot_stream)]


@pytest.mark.parametrize("which", range(3))
def test_streams_read_folders_and_survive_a_crash_before_the_batch_is_logged(spark, data_root, tmp_path, which):
    """A table in several part files; then the commit log of the last batch is lost, and later the whole checkpoint."""
    name, schema, profile, start = _streams(spark)[which]
    folder = os.path.join(str(tmp_path), name)
    load(spark, table_dir(data_root, "sf0.001"), name).repartition(4).write.parquet(folder)
    table, checkpoint = VersionedTable(spark, os.path.join(str(tmp_path), "table")), os.path.join(str(tmp_path), "checkpoint")

    def run(at):
        start(file_stream(spark, folder, schema), profile, table, at).awaitTermination()
        return table.read()

    first = run(checkpoint)
    assert first.count() > 0
    for log in ("0", ".0.crc"):
        os.rename(os.path.join(checkpoint, "commits", log), os.path.join(str(tmp_path), f"lost{log}"))
    assert_same_rows(run(checkpoint), first, first.columns[:2])
    assert_same_rows(run(os.path.join(str(tmp_path), "new checkpoint")), first, first.columns[:2])
