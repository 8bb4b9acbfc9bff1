"""Loading the raw fleet tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.sources.readers import read_fleet_table, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its explicit schema."""
    return read_fleet_table(spark, table_path(data_dir, name), name)
