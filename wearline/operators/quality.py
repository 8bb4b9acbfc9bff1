"""Table checks and reports: profiles, key uniqueness, lengths, label balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
)

from wearline.functions.cleaning import is_floating
from wearline.operators.keys import ASSET, TIME

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def observed(df: DataFrame, c: str):
    """1 where the value is neither NULL nor NaN."""
    col = F.col(c)
    if is_floating(df.schema, c):
        return F.when(col.isNotNull() & ~F.isnan(col), 1)
    return F.when(col.isNotNull(), 1)


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark SQL type, rows and observed values.

    One aggregate pass computes every count; the wide result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(observed(df, c)).alias(f"_nn{i}")
                                                  for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"_nn{i}").alias("non_null"))
             for i, f in enumerate(df.schema.fields)]
    return (wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*stack)).alias("c"))
            .select(F.col("c.position").cast("int").alias("position"), "c.column_name", "c.data_type",
                    "rows", F.col("c.non_null").alias("non_null")))


def empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns of ``columns`` with no observed value in ``df`` (one pass, small result)."""
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return []
    counts = df.agg(*[F.count(observed(df, c)).alias(c) for c in cols]).first()
    return [c for c in cols if counts is None or counts[c] == 0]


def empty_columns_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same check as a DataFrame of ``column_name`` rows."""
    cols = [c for c in columns if c in df.columns]
    aggs = [F.count(observed(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n")) for i, c in enumerate(cols)]
    return (df.agg(*aggs).select(F.explode(F.array(*pairs)).alias("p"))
            .where(F.col("p.n") == 0).select("p.column_name"))


def drop_empty_columns(train: DataFrame, *others: DataFrame, columns: Sequence[str] | None = None):
    """Drop columns without a value in ``train`` from it and from every other table."""
    empty = empty_columns(train, columns if columns is not None else train.columns)
    return (train.drop(*empty), *[o.drop(*[c for c in empty if c in o.columns]) for o in others])


def column_roles(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature columns: strings are categories, the rest numeric."""
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        (cat if isinstance(f.dataType, StringType) else num).append(f.name)
    return num, cat


def auto_rolling_columns(df: DataFrame, exclude: Sequence[str], limit: int = 5) -> list[str]:
    """The first ``limit`` integer or floating columns in table order, not excluded."""
    picked = [f.name for f in df.schema.fields
              if f.name not in exclude and isinstance(f.dataType, NUMERIC_TYPES)]
    return picked[:limit]


def key_uniqueness(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows, distinct keys (NULL not counted), distinct rows and the two verdicts.

    One pass: the table is reduced to its distinct rows with their repeat
    counts (combined map-side), and every figure is an aggregate of that.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    stats = distinct.agg(F.sum("_n").alias("rows"),
                         F.count_distinct(F.col(column)).alias("distinct_values"),
                         F.count(F.lit(1)).alias("distinct_rows"),
                         F.count(F.when(F.col(column).isNull(), 1)).alias("_nulls"))
    return stats.select(F.lit(table).alias("table"), F.lit(column).alias("column"),
                        F.col("rows").cast("long").alias("rows"), "distinct_values", "distinct_rows",
                        ((F.col("rows") == F.col("distinct_values")) & (F.col("_nulls") == 0)).alias("unique"),
                        (F.col("distinct_rows") == F.col("distinct_values")).alias("unique_after_repeats"))


def sequence_lengths(panel: DataFrame) -> DataFrame:
    """Readings per asset with the first and last time."""
    return panel.groupBy(ASSET).agg(F.count(F.lit(1)).alias("readouts"),
                                    F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"))


def label_distribution(df: DataFrame, label: str = "label", count_name: str = "rows",
                       share: bool = True) -> DataFrame:
    """Rows per label value present, in label order, optionally with the share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
    if share:
        total = counts.agg(F.sum(count_name).alias("_total")).withColumn("_j", F.lit(1))
        counts = (counts.withColumn("_j", F.lit(1)).join(total, "_j")
                  .select(label, count_name, (F.col(count_name) / F.col("_total")).alias("share")))
    return counts.orderBy(label)
