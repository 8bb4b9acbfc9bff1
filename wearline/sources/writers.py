"""Sinks: tables and submission CSVs in the cluster's shared folder.

Output locations default to a fresh folder under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage that every
executor can reach.  Each call gets its own folder, so nothing earlier is
overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's outputs under the shared folder."""
    return os.path.join(shared_dir(spark), "wearline", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back.

    Reading back cuts the lineage: later jobs start from the stored files, and
    a lost executor costs a re-read rather than a recomputation.  Partition
    columns come back in their original place.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_predictions(df: DataFrame, path: str, *, id_col: str = "id", label_col: str = "label",
                      single_file: bool = False) -> DataFrame:
    """Write an ``id,label`` CSV with a header; one file only on request."""
    out = df.select(df[id_col].cast("long").alias("id"), df[label_col].cast("int").alias("label"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return (df.sparkSession.read.option("header", True).schema("id long, label int").csv(path))
