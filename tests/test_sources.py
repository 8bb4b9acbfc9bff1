"""CSV scans, dataset loading and prediction export as exact round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.conftest import assert_same_rows, table_dir
from wearline.jobs.tables import load
from wearline.sources.readers import load_dataset, read_csv_table
from wearline.sources.schemas import SCHEMAS
from wearline.sources.writers import write_predictions


def _csv(df, path):
    df.write.option("header", True).csv(path)
    return path


def test_csv_with_schema_round_trips_drive_days(spark, data_root, tmp_path):
    folder = table_dir(data_root, "odd")
    days = load(spark, folder, "drive_days")
    path = _csv(days.withColumn("date", F.date_format("date", "yyyy-MM-dd")), os.path.join(str(tmp_path), "d"))
    schema = SCHEMAS["drive_days"]
    back = read_csv_table(spark, path, schema=schema)
    want = days.select(*[c for c in schema.names if c in days.columns])
    got = back.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_inference_reads_missing_tokens_and_dates(spark, tmp_path):
    path = os.path.join(str(tmp_path), "raw.csv")
    # a made-up raw export with missing-value tokens
    with open(path, "w") as f:
        f.write("serial_number,date,failure,smart_5_raw,smart_255_raw,model\n")
        f.write("S1,2021-03-01,0,NA,,m1\n")
        f.write("S1,2021-03-02,1,4.5,NaN,NULL\n")
    df = read_csv_table(spark, path, date_cols=("date",))
    types = dict(df.dtypes)
    assert types == {"serial_number": "string", "date": "date", "failure": "bigint", "smart_5_raw": "double",
                     "smart_255_raw": "double", "model": "string"}
    rows = sorted(df.collect(), key=lambda r: r.date)
    assert rows[0].smart_5_raw is None and rows[1].smart_5_raw == 4.5 and rows[1].model is None
    assert all(r.smart_255_raw is None for r in rows)


def test_large_csv_files_without_line_breaks_are_read_by_several_tasks(spark, tmp_path):
    path = os.path.join(str(tmp_path), "raw.csv")
    # a made-up raw export with missing-value tokens
    with open(path, "w") as f:
        f.write("serial_number,date,failure,capacity_bytes\n")
        f.writelines(f'"S, {i}",2021-03-01,0,{"NA" if i % 2 else i}\n' for i in range(20_000))
    schema = StructType.fromDDL("serial_number string, date date, failure int, capacity_bytes double")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, shared = (read_csv_table(spark, path, schema=schema, line_breaks=b) for b in (True, False))
        assert whole.select(F.spark_partition_id()).distinct().count() == 1 < shared.select(F.spark_partition_id()).distinct().count()
        rows = {r.serial_number: r.capacity_bytes for r in shared.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == {f"S, {i}": None if i % 2 else float(i) for i in range(20_000)}


def test_load_dataset_renames_only_the_asset_column(spark, data_root, tmp_path):
    folder = table_dir(data_root, "sf0.001")
    trucks = load_dataset(spark, os.path.join(folder, "truck_readouts.parquet"), "scania")
    assert trucks.columns[:2] == ["Asset_ID", "time_step"]
    path = _csv(load(spark, folder, "drive_days"), os.path.join(str(tmp_path), "days.csv"))
    drives = load_dataset(spark, path, "backblaze")
    assert "Asset_ID" in drives.columns and dict(drives.dtypes)["date"] == "date"
    with pytest.raises(ValueError):
        load_dataset(spark, path, "no_such_fleet")


def test_prediction_csv_has_a_header_and_every_row(spark, tmp_path):
    preds = spark.createDataFrame([(i, i % 5) for i in range(50)], "id long, label int")
    path = os.path.join(str(tmp_path), "preds")
    back = write_predictions(preds, path, single_file=True)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as f:
        assert f.readline().strip() == "id,label"
    assert_same_rows(back, preds, ["id"])
