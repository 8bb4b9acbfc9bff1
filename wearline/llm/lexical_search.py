"""Ranked lexical search, reversed: the few queries are indexed, and the many documents stream past them.

An inverted index of the queries' terms is small enough for every task to hold.  Each document becomes the counts of
those terms; the statistics of the whole corpus come from these counts.  Then each task looks its documents' terms up
in the index, adds up scores per query, and keeps the best documents of every query in a heap of bounded size.  Last,
the heaps of all tasks are merged.  Queries with more text than `index_bytes` are dealt to several indexes, each of
which sees all documents.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.storage import stored
from wearline.llm.words import LETTERS_DIGITS, word_tables

#: Additions that one step of scoring makes at once.
_STEP = 1 << 22


class QueryIndex:
    """Terms of some queries in order of their hashes, and for each the queries that hold it and how often."""

    def __init__(self, queries: list[tuple[object, str | None]]):
        self.ids = list(dict.fromkeys(query for query, _ in queries))
        number = {query: i for i, query in enumerate(self.ids)}
        owner = np.array([number[query] for query, _ in queries], np.int64)
        hashes, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, table in word_tables(pa.array([text for _, text in queries], pa.string()), LETTERS_DIGITS, lower=True):
            hashes.append(table.hashes)
            holders.append(np.repeat(owner[first : first + len(table.counts)], table.counts))
        self.terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, self.times = np.unique(term * max(len(self.ids), 1) + np.concatenate(holders), return_counts=True)
        term, self.holders = np.divmod(pairs, max(len(self.ids), 1))
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def count(self, texts: pa.Array) -> pa.Array:
        """Words of each text, and its distinct indexed terms with their counts."""
        words, sizes, terms, times = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, table in word_tables(texts, LETTERS_DIGITS, lower=True):
            rows = len(table.counts)
            at = np.minimum(np.searchsorted(self.terms, table.hashes), max(len(self.terms) - 1, 0))
            known = self.terms[at] == table.hashes if len(self.terms) else np.zeros(len(at), bool)
            found, n = np.unique(np.repeat(np.arange(rows), table.counts)[known] * max(len(self.terms), 1) + at[known], return_counts=True)
            row, term = np.divmod(found, max(len(self.terms), 1))
            words.append(table.counts)
            sizes.append(np.bincount(row, minlength=rows))
            terms.append(term)
            times.append(n)
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in (terms, times)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words)), *lists], ["n", "terms", "times"])


class Heaps:
    """The best documents of each query so far: highest score first, then smallest id."""

    def __init__(self, index: QueryIndex, weights: np.ndarray, documents: int, words: int, best: int):
        self.index, self.weights, self.documents, self.words, self.best = index, weights, documents, words, best
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        self.least = np.ones(len(index.ids), np.int64)  # scores below this change nothing

    def add(self, batch: pa.RecordBatch) -> None:
        ids, n = batch["id"].to_numpy(), batch["n"].to_numpy()
        size = np.diff(batch["terms"].offsets.to_numpy())
        term, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(ids)), size)
        norm = 75 + 25 * n * self.documents // self.words
        gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[row]))
        holders = np.diff(self.index.start)[term]
        work = np.cumsum(np.bincount(row, holders, len(ids)) + len(self.heaps))
        cut = np.append(np.concatenate([[0], np.cumsum(size)]), 0)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(work, (work[first - 1] if first else 0) + _STEP, "right")))
            part = slice(cut[first], cut[last])
            self._score(ids[first:last], row[part] - first, term[part], gain[part], holders[part])
            first = last

    def _score(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, gain: np.ndarray, holders: np.ndarray) -> None:
        """Add one step's documents: every term adds to the score of every query that holds it."""
        place = np.repeat(self.index.start[term] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
        scores = np.zeros(len(ids) * len(self.heaps), np.int64)
        np.add.at(scores, np.repeat(row, holders) * len(self.heaps) + self.index.holders[place], np.repeat(gain, holders) * self.index.times[place])
        scores = scores.reshape(len(ids), -1)
        rows, queries = np.nonzero(scores >= self.least)
        for query, entry in zip(queries.tolist(), zip(scores[rows, queries].tolist(), (-ids[rows]).tolist())):
            heap = self.heaps[query]
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.best:
                self.least[query] = heap[0][0]

    def kept(self) -> pa.RecordBatch:
        rows = [(self.index.ids[query], -doc, score) for query, heap in enumerate(self.heaps) for score, doc in heap]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["query", "id", "score"])


def _counter(index: Broadcast):
    @F.arrow_udf("n long, terms array<int>, times array<int>")
    def count(texts: pa.Array) -> pa.Array:
        return index.value.count(texts)
    return count


def _heaps(documents: DataFrame, queries: list[tuple[str | None, str | None]], best: int) -> DataFrame:
    """The heaps of all tasks for the queries of one index: columns query, id and score."""
    index = QueryIndex(queries)
    shared = documents.sparkSession.sparkContext.broadcast(index)
    counts = stored(documents.select("id", _counter(shared)("words").alias("c")).select("id", "c.*").where("n > 0"))
    total, words = counts.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(index.terms), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the index's terms at most
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1)))
    weighted = documents.sparkSession.sparkContext.broadcast(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(shared.value, weighted.value, total, words, best)
        for batch in batches:
            heaps.add(batch)
        yield heaps.kept()

    return counts.mapInArrow(search, "query string, id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, *, doc: str = "doc_id", text: str = "text", query: str = "item_id",
                   query_text: str = "text", best: int = 20, index_bytes: int = 32 << 20) -> DataFrame:
    """Per query its `best` highest-scoring documents: the query's id, rank from 1, the document's id, and the score.

    A term counts more the fewer documents hold it, and its repeats count less the longer the document.  Equal scores
    rank by ascending document id; documents that share no term of weight with a query are not ranked for it.  Document
    ids are integers: rows without one take no part, and rows that repeat one are ranked each.  Null and empty texts
    have no terms and count nowhere.  Rows that repeat a query count once; other texts of its id are searched with it.
    """
    rows = documents.select(F.col(doc).cast("long").alias("id"), F.col(text).alias("words")).where("id is not null")
    asked = queries.select(F.col(query).cast("string").alias("query"), F.col(query_text).alias("words")).where("words is not null").distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // index_bytes
    block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    heaps = reduce(DataFrame.union, [_heaps(rows, [tuple(x) for x in asked.where(block == k).collect()], best) for k in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= best).select(
        F.col("query").cast(queries.schema[query].dataType).alias(query), "rank", F.col("id").alias(doc), "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to see where benchmark texts may have come from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return best_documents(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
