"""Benchmark decontamination: find runs of benchmark words in training texts and drop what holds them.

A window is `n` consecutive words of a benchmark item; an item with fewer words is one window.  The hashes
of all windows form a set that every task holds; tasks slide over the words of the training texts, look
each window up, and compare the words themselves wherever a hash is found.  A benchmark larger than
`broadcast_bytes` is dealt to several sets of at most that size, which scan the texts one after another.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wearline.llm.storage import stored
from wearline.llm.words import LETTERS_DIGITS, word_tables

HITS = "n_words long, ranges array<struct<first int, last int>>, items array<string>"
_RANGE = pa.struct([("first", pa.int32()), ("last", pa.int32())])
_FILTER_BITS = 20


class WindowSet:
    """Benchmark windows by length and hash, with their words and the items they come from."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        found: dict[int, set[int]] = defaultdict(set)
        for first, table in word_tables(pa.array([text for _, text in items], pa.string()), LETTERS_DIGITS, lower=True):
            sizes = np.minimum(table.counts, n)
            for size in np.unique(sizes[sizes > 0]).tolist():
                hashes, _ = table.window_hashes(size)
                for row in np.flatnonzero(sizes == size).tolist():
                    for start in range(table.row_start[row], table.row_start[row + 1] - size + 1):
                        found[size].add(int(hashes[start]))
                        self.items[table.text(start, start + size)] |= {items[first + row][0]} - {None}
        self.hashes = {size: np.array(sorted(x), np.uint64) for size, x in found.items()}
        self.filters = {}
        for size, hashes in self.hashes.items():
            self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, table) -> list[tuple[int, int, bytes]]:
        """First word, last word + 1 and text of every benchmark window in a word table."""
        out = []
        for size, known in self.hashes.items():
            hashes, inside = table.window_hashes(size)
            at = np.flatnonzero(self.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)] & inside)
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            out += [(i, i + size, words) for i in at.tolist() if (words := table.text(i, i + size)) in self.items]
        return sorted(out)


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted word ranges with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def _scan(texts: pa.Array, windows: WindowSet, before: pa.Array | None) -> pa.Array:
    """Word count, hit word ranges and items of each text, added to those of an earlier scan."""
    counts = np.zeros(len(texts), np.int64)
    ranges: list[list] = [[] for _ in range(len(texts))]
    items: list[set] = [set() for _ in range(len(texts))]
    for first, table in word_tables(texts, LETTERS_DIGITS, lower=True):
        counts[first : first + len(table.counts)] = table.counts
        for start, end, words in windows.matches(table):
            row = int(np.searchsorted(table.row_start, start, "right")) - 1
            base = int(table.row_start[row])
            ranges[first + row].append((start - base, end - base))
            items[first + row] |= windows.items[words]
    if before is not None:
        for row, hit in enumerate(before.to_pylist()):
            ranges[row] += [(x["first"], x["last"]) for x in hit["ranges"]]
            items[row] |= set(hit["items"])
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.array([_joined(x) if x else x for x in ranges], pa.list_(_RANGE)),
         pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["n_words", "ranges", "items"])


def _scanner(windows: Broadcast, again: bool):
    if again:
        @F.arrow_udf(HITS)
        def scan_again(texts: pa.Array, before: pa.Array) -> pa.Array:
            return _scan(texts, windows.value, before)
        return scan_again

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, windows.value, None)
    return scan


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                   item_text: str = "text", n: int = 13, out: str = "hits", broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Every row of `documents` with a struct column `out`: n_words, hit word ranges and the items found.

    A null text has no words.  An empty benchmark, or one without words, gives no hits.  Repeated rows are
    judged each on its own; other columns pass through.  Items of equal id count once, and an item without
    an id is searched for but not listed.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("words")).where("words is not null")
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = 1 + size // broadcast_bytes
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    for number in range(blocks):
        rows = [tuple(x) for x in items.where(block == number).collect()]  # at most about broadcast_bytes
        windows = spark.sparkContext.broadcast(WindowSet(rows, n))
        if number:
            documents = stored(documents)
            documents = documents.withColumn(out, _scanner(windows, True)(text, out))
        else:
            documents = documents.withColumn(out, _scanner(windows, False)(text))
    return documents


def hit_words(hits: Column | str) -> Column:
    """Number of words inside benchmark windows."""
    ranges = (F.col(hits) if isinstance(hits, str) else hits)["ranges"]
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])


def is_contaminated(hits: str, share: int = 20) -> Column:
    """Whether at least one word in `share` lies inside benchmark windows."""
    return (hit_words(hits) > 0) & (hit_words(hits) * share >= F.col(hits)["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents of which less than a twentieth of the words come from the benchmark, unchanged."""
    hits = "benchmark_hits" + "_" * sum(c.startswith("benchmark_hits") for c in documents.columns)
    return benchmark_hits(documents, benchmark, out=hits, **options).where(~is_contaminated(hits)).drop(hits)


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    out = texts.to_pylist()
    ranges = hits.field("ranges").to_pylist()
    for first, table in word_tables(texts, LETTERS_DIGITS, lower=True):
        for row, base in enumerate(table.row_start[:-1].tolist()):
            if ranges[first + row]:
                data, offset = out[first + row].encode(), int(table.offsets[row])
                kept, at = [], 0
                for r in ranges[first + row]:
                    kept.append(data[at : table.start[base + r["first"]] - offset])
                    at = table.end[base + r["last"] - 1] - offset
                out[first + row] = b"".join([*kept, data[at:]]).decode()
    return pa.array(out, pa.string())


def cut_benchmark_spans(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents with every word range that the benchmark holds cut out of the text."""
    hits = "benchmark_hits" + "_" * sum(c.startswith("benchmark_hits") for c in documents.columns)
    found = benchmark_hits(documents, benchmark, text=text, out=hits, **options)
    return found.withColumn(text, _cut(text, hits)).drop(hits)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the benchmark items found."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_hits(documents, benchmark).select(
        "doc_id", F.col("hits.n_words").alias("n_words"), hit_words("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"))
