"""Versioned snapshot tables on plain Parquet storage.

A table is a folder of versions, ``v<version>-<token>``; each version is a
complete Parquet copy of the table, committed when Spark's ``_SUCCESS``
marker lands.  Readers take the newest committed version.  Every upsert writes
the next version.  Upserts give the same table when repeated, so a stream that
stopped between writing a version and logging its batch runs that batch again,
and records are neither lost nor applied twice.  Nothing is ever deleted; with a
table format that supports MERGE the same upserts apply in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, the path in its terms, and the JVM."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    """A folder of committed table versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[tuple[int, str]]:
        fs, root, jvm = hadoop_path(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("v") and "-" in name):
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(name[1:].split("-", 1)[0]), status.getPath().toString()))
        return sorted(found)

    def latest_version(self) -> int | None:
        versions = self._committed()
        return versions[-1][0] if versions else None

    def read(self) -> DataFrame | None:
        versions = self._committed()
        return self.spark.read.parquet(versions[-1][1]) if versions else None

    def commit(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        df.write.parquet(f"{self.path}/v{version:012d}-{uuid.uuid4().hex[:8]}")
