"""Tables that a job writes once and reads again, under the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under spark.checkpoint.dir, the storage that every executor reaches."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to storage that all executors share")
    return f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """The frame written as Parquet and read back: later steps neither recompute it nor depend on lost executors."""
    path = shared_folder(frame.sparkSession)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
