"""Nearest neighbours by inner product: a block matrix join of int8 tiles with exact results.

Vectors are packed into blocks, queries too, and every query block meets every candidate block.  In a tile, the
product of int8 codes gives each inner product up to an error that the lengths of the rounding residues bound.
Pairs that can't reach a query's k best so far are dropped; the others are computed again in double precision from
the original vectors.  Each task keeps a heap of k rows per query over all of its tiles, and the heaps are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

QUERY_ROWS, CANDIDATE_ROWS, RECOMPUTED_PAIRS = 1024, 8192, 1 << 17
#: Blocks of either side are dealt to strips, and each pair of strips is a task of its own: strips at least, and most rows of a strip.
LEAST_STRIPS, STRIP_QUERIES, STRIP_CANDIDATES = 8, 1 << 14, 1 << 17
#: Products of so many pairs of codes add up to less than 2^24, so single precision holds their sum exactly.
EXACT_WIDTH = 1024


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _packed(vectors: DataFrame, rows: int, dtype: type) -> DataFrame:
    """Blocks of up to `rows` vectors of one width: ids and components, as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                width = np.diff(part["vector"].offsets.to_numpy())
                values, ids = part["vector"].flatten().to_numpy(zero_copy_only=False), part["id"].to_numpy()
                for w in np.unique(width):
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([w], pa.int32()), "ids": [ids[width == w].tobytes()],
                        "vectors": [values[np.repeat(width == w, width)].astype(dtype).tobytes()]})
    return vectors.mapInArrow(pack, "width int, ids binary, vectors binary")


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, the scale of each row, and in units of it the lengths of its codes and of what rounding left."""
    scale = np.maximum(np.abs(x).max(1).astype(np.float64) / 127, np.finfo(np.float64).tiny)
    units = x / scale[:, None]
    codes = np.rint(units)
    return codes.astype(np.int8), scale, np.linalg.norm(codes, axis=1), np.linalg.norm(units - codes, axis=1)


def code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two int8 matrices; whole numbers below 2^24 let them use the fast single-precision product."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT_WIDTH):
        total += a[:, i : i + EXACT_WIDTH].astype(np.float32) @ b[:, i : i + EXACT_WIDTH].astype(np.float32).T
    return total


class Heaps:
    """The k best rows of each query: greatest score, then smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.rows = k, {}

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for query, i, score in zip(queries.tolist(), ids.tolist(), scores.tolist()):
            heap = self.rows.setdefault(query, [])
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -i))
            else:
                heapq.heappushpop(heap, (score, -i))

    def floor(self, queries: np.ndarray) -> np.ndarray:
        """The score that a row must reach to be among the best of each query."""
        heaps = (self.rows.get(query, ()) for query in queries.tolist())
        return np.array([heap[0][0] if len(heap) == self.k else -np.inf for heap in heaps])

    def batches(self, size: int = 1 << 12) -> Iterator[pa.RecordBatch]:
        """All rows, best first, with their ranks."""
        queries = list(self.rows)
        for at in range(0, len(queries), size):
            found = [(q, rank, -i, score) for q in queries[at : at + size] for rank, (score, i) in enumerate(sorted(self.rows[q], reverse=True), 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                                             ["query_id", "rank", "id", "score"])


def search_tile(best: Heaps, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Add the candidates of one tile that may be among the best of its queries, with their exact inner products."""
    codes_q, scale_q, length_q, left_q = _quantised(queries)
    codes_c, scale_c, length_c, left_c = _quantised(vectors)
    # in units of each query's scale: |q.c - q'.c'| <= |q'||c - c'| + |q - q'||c|, and some more for rounding
    about = code_products(codes_q, codes_c) * scale_c
    error = np.outer(length_q, left_c * scale_c) + np.outer(left_q, (length_c + left_c) * scale_c)
    error += 1e-12 * np.outer(length_q + left_q, (length_c + left_c) * scale_c)
    own = query_ids[:, None] == ids[None]
    low, high = np.where(own, -np.inf, about - error), np.where(own, -np.inf, about + error)
    least = np.partition(low, -best.k, axis=1)[:, -best.k] if len(ids) > best.k else np.full(len(queries), -np.inf)
    q, c = np.nonzero((high >= np.maximum(least, best.floor(query_ids) / scale_q)[:, None]) & ~own)
    exact = np.concatenate([np.zeros(0), *((queries[q[i : i + RECOMPUTED_PAIRS]].astype(np.float64) * vectors[c[i : i + RECOMPUTED_PAIRS]]).sum(1)
                                           for i in range(0, len(q), RECOMPUTED_PAIRS))])
    order = np.lexsort((ids[c], -exact, q))
    chosen = order[np.arange(len(order)) - np.searchsorted(q[order], q[order]) < best.k]
    best.add(query_ids[q[chosen]], ids[c[chosen]], exact[chosen])


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 20, item: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k nearest rows but itself: query_id, rank from 1, id and score, ties to the smaller id.

    Queries are the rows for which `is_query` holds.  Vectors that are null, empty or zero, or hold a null or a
    non-finite component, take no part; those of different widths never meet.  Rows that repeat an id and vector
    count once.  Of rows with equal vectors only the k + 1 smallest ids can be among the nearest, so copies beyond
    these are left out first.
    """
    usable = vectors.select(F.col(item).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(_usable("vector"))
    dtype = np.float32 if isinstance(vectors.schema[vector].dataType.elementType, FloatType) else np.float64
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    down, across = max(LEAST_STRIPS, -(-size.rows // STRIP_CANDIDATES)), max(LEAST_STRIPS, -(-size.queries // STRIP_QUERIES))
    alike = Window.partitionBy("vector").orderBy("id")
    rows = usable.withColumn("copy", F.dense_rank().over(alike)).where(F.col("copy") <= k + 1).select("id", "vector").distinct()
    strip = lambda count: F.pmod(F.hash("ids"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    blocks = _packed(rows, CANDIDATE_ROWS, dtype).withColumns({"row": strip(down), "column": every(across)})
    asked = _packed(usable.where("asks").select("id", "vector").distinct(), QUERY_ROWS, dtype).withColumns({"column": strip(across), "row": every(down)}) \
        .select("row", "column", "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Heaps(k)
        for batch in batches:
            for row in range(len(batch)):
                tile = {name: batch[name][row].as_py() for name in batch.schema.names}
                shape = -1, tile["width"]
                search_tile(best, np.frombuffer(tile["query_ids"], np.int64), np.frombuffer(tile["queries"], dtype).reshape(shape),
                            np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["vectors"], dtype).reshape(shape))
        yield from best.batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Heaps(k)
        for batch in batches:
            best.add(*(batch[name].to_numpy() for name in ("query_id", "id", "score")))
        yield from best.batches()

    columns = "query_id long, rank int, id long, score double"
    tiles = blocks.join(asked, ["row", "column", "width"]).select("width", "ids", "vectors", "query_ids", "queries")
    found = tiles.mapInArrow(search, columns).repartition("query_id").mapInArrow(merge, columns)
    return found.select("query_id", "rank", F.col("id").alias(item), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
