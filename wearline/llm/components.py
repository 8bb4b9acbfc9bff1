"""Connected components of an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.storage import stored

#: Edges up to which a step takes less time in one task than dealing them to many.
FEW_EDGES = 100_000


def components(edges: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node of `edges` (integer columns a, b).

    Each step hangs neighbours on the smallest node of their star, so the table never outgrows the edges and a
    node with very many neighbours costs one row each.  Nodes without edges to others are absent.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = size
        near = now.coalesce(1) if size[0] <= FEW_EDGES else now
        both = near.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        now = stored(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct())
