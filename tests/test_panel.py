"""The panel rule on hand-built readouts with repeats, conflicts, NULL and NaN."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from wearline.operators.panel import build_panel, keep_greatest, value_order
from wearline.operators.snapshot import last_readout
from wearline.profiles import DRIVES, TRUCKS
from wearline.sources.readers import read_fleet_table

NAN = float("nan")


def _trucks(spark, rows):
    return spark.createDataFrame(rows, "vehicle_id bigint, time_step double, sensor_171_0 double, "
                                       "sensor_666_0 double, split string")


def test_exact_repeats_count_once_and_greatest_row_wins(spark):
    # made-up readouts for this test
    rows = [
        (1, 1.0, 5.0, 1.0, "train"), (1, 1.0, 5.0, 1.0, "train"),   # exact repeat
        (1, 2.0, None, 9.0, "train"), (1, 2.0, 3.0, 0.0, "train"),  # NULL is lowest in the first column
        (1, 3.0, NAN, 9.0, "train"), (1, 3.0, 2.0, 1.0, "train"),   # NaN reads as NULL for trucks
        (1, 4.0, 7.0, None, "train"), (1, 4.0, 7.0, 2.0, "train"),  # tie on the first column, second decides
        (2, 1.0, None, None, "test"),
    ]
    panel = build_panel(_trucks(spark, rows), TRUCKS)
    got = {(r.Asset_ID, r.time): (r.sensor_171_0, r.sensor_666_0) for r in panel.collect()}
    assert got == {(1, 1.0): (5.0, 1.0), (1, 2.0): (3.0, 0.0), (1, 3.0): (2.0, 1.0),
                   (1, 4.0): (7.0, 2.0), (2, 1.0): (None, None)}
    assert panel.columns[:2] == ["Asset_ID", "time"]


def test_nan_becomes_null_in_truck_panel(spark):
    panel = build_panel(_trucks(spark, [(3, 1.0, NAN, 1.0, "train")]), TRUCKS)
    assert panel.first().sensor_171_0 is None


def test_drive_text_compares_by_code_point_and_keeps_case(spark):
    # made-up drive records for this test
    df = spark.createDataFrame(
        [("S1", "2020-01-01", "a", 1, 0), ("S1", "2020-01-01", "B", 1, 0), ("s1", "2020-01-01", "a", 1, 1)],
        "serial_number string, date string, model string, capacity_bytes bigint, failure int",
    ).withColumn("date", F.to_date("date"))
    panel = build_panel(df, DRIVES)
    got = sorted((r.Asset_ID, r.model, r.failure) for r in panel.collect())
    assert got == [("S1", "a", 0), ("s1", "a", 1)]


def test_latest_readout_keeps_nulls_and_prefers_null_time(spark):
    rows = _trucks(spark, [(1, 1.0, 4.0, 4.0, "train"), (1, 2.0, None, 5.0, "train"),
                           (2, 1.0, 1.0, 1.0, "train"), (2, None, 0.0, 0.0, "train")])
    canon = build_panel(rows, TRUCKS)
    snap = {r.Asset_ID: r for r in last_readout(canon, value_order(canon, TRUCKS)).collect()}
    assert snap[1].time == 2.0 and snap[1].sensor_171_0 is None and snap[1].sensor_666_0 == 5.0
    assert snap[2].time is None


def test_missing_key_column_fails_before_any_job(spark, tmp_path):
    path = os.path.join(str(tmp_path), "t.parquet")
    spark.createDataFrame([(1.0, 2.0)], "time_step double, sensor_171_0 double").write.parquet(path)
    with pytest.raises(ValueError, match="vehicle_id"):
        read_fleet_table(spark, path, "truck_readouts")


def test_absent_sensor_stays_absent(spark, tmp_path):
    path = os.path.join(str(tmp_path), "t.parquet")
    spark.createDataFrame([(1, 2.0, "train")], "vehicle_id bigint, time_step double, split string").write.parquet(path)
    df = read_fleet_table(spark, path, "truck_readouts")
    assert df.columns == ["vehicle_id", "time_step", "split"]
    assert not math.isnan(build_panel(df, TRUCKS).first().time)


def test_rows_are_dealt_out_before_they_are_sorted(spark):
    """A sort of file parts as they are read needs memory for all that a part unpacks to."""
    rows = spark.createDataFrame([(1, 0.0, 1.0), (1, -0.0, 2.0), (1, None, 3.0), (1, None, None)], "Asset_ID long, time double, x double")
    best = keep_greatest(rows, ["Asset_ID", "time"], ["x"])
    above, below = best._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Sort" in above and "Sort" not in below
    assert sorted(r.x for r in best.collect()) == [2.0, 3.0]
