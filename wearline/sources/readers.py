"""Readers that check the schema before any job starts.

Parquet files are read with an explicit schema built from the expected
layout, restricted to the columns the files actually hold: a required column
that is missing raises ``ValueError`` at once, optional columns that are
absent stay absent (instead of appearing as NULL), and unknown extra columns
are kept with their stored type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from wearline.profiles import FleetProfile, get_profile
from wearline.sources.schemas import REQUIRED, SCHEMAS

# Fields that mean "missing" in raw CSV files, compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null", "None")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _check_required(name: str, present: list[str], required: tuple[str, ...]) -> None:
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{name}: required column(s) {missing} absent; found {present}")


def read_fleet_table(spark: SparkSession, path: str, table: str,
                     required: tuple[str, ...] | None = None) -> DataFrame:
    """Read one raw fleet table stored as Parquet, with its explicit schema."""
    expected = SCHEMAS[table]
    stored = spark.read.parquet(path).schema  # footer only, no job over the data
    present = stored.names
    _check_required(table, present, REQUIRED[table] if required is None else required)
    fields = [f for f in expected.fields if f.name in present]
    known = {f.name for f in fields}
    fields += [f for f in stored.fields if f.name not in known]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None,
                   date_cols: tuple[str, ...] = (), required: tuple[str, ...] = (),
                   line_breaks: bool = True) -> DataFrame:
    """Read headed CSV files.

    Quoted fields may hold line breaks, so each file is read by one task.  With
    ``line_breaks=False`` there must be none, and several tasks share a large file.

    Every field is read as text, missing-value tokens become NULL, and the rest is
    cast.  With a schema, its columns are found by name, so a reordered file still
    lands in the right columns, and a value that doesn't fit its type ends the read.
    Without one, types are inferred; a column with no value becomes double, and
    ``date_cols`` are parsed as dates.  ``required`` columns must be in the header.
    """
    raw = spark.read.options(header=True, mode="FAILFAST", multiLine=line_breaks,escape='"', inferSchema=False).csv(path)
    _check_required(path, raw.columns, required)
    text = raw.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is None:
        return _infer_types(text, date_cols)
    _check_required(path, raw.columns, tuple(schema.names))
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _infer_types(df: DataFrame, date_cols: tuple[str, ...]) -> DataFrame:
    """Pick each column's type from its values: long, double, date or string."""
    checks = []
    for c in df.columns:
        v = F.col(c)
        checks += [
            F.count(v).alias(f"{c}__n"),
            F.count(F.when(v.try_cast("long").isNull() & v.isNotNull(), 1)).alias(f"{c}__notlong"),
            F.count(F.when(v.try_cast("double").isNull() & v.isNotNull(), 1)).alias(f"{c}__notdouble"),
        ]
    stats = df.agg(*checks).first().asDict()
    out = []
    for c in df.columns:
        if c in date_cols:
            out.append(F.to_date(F.col(c)).alias(c))
        elif stats[f"{c}__n"] == 0:
            out.append(F.col(c).cast(DoubleType()).alias(c))
        elif stats[f"{c}__notlong"] == 0:
            out.append(F.col(c).cast("long").alias(c))
        elif stats[f"{c}__notdouble"] == 0:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def load_dataset(spark: SparkSession, path: str, profile: FleetProfile | str,
                 table: str | None = None) -> DataFrame:
    """Load a profile's training table and rename only its asset column.

    ``path`` may point at a Parquet file or directory, or at a CSV file.
    """
    prof = get_profile(profile) if isinstance(profile, str) else profile
    table = table or ("truck_readouts" if prof.time_kind == "numeric" else "drive_days")
    if path.endswith(".csv"):
        df = read_csv_table(spark, path, date_cols=(prof.time_col,) if prof.time_kind == "date" else ())
        _check_required(table, df.columns, REQUIRED[table])
    else:
        df = read_fleet_table(spark, path, table)
    return df.withColumnRenamed(prof.asset_col, "Asset_ID")


__all__ = ["load_dataset", "read_csv_table", "read_fleet_table", "table_path"]
