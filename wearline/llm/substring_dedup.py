"""Substring de-duplication: find word sequences that occur more than once in a corpus, by seed and extend.

1.  Seeds.  The smallest hash of `anchor` consecutive words inside a window of `window` words is the window's
    anchor (winnowing).  Equal windows have equal anchors at equal offsets, and one anchor serves a run of
    several windows, so few rows stand for all windows.
2.  Anchors that occur once are done.  Where an anchor repeats and all its runs read the same, each of them is
    repeated over its full length.
3.  Extend.  Where the runs of a repeated anchor differ, as at the ends of a shared passage, their windows are
    compared one by one through two independent hashes.
4.  Repeated windows that touch form maximal repeats, whose words are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.storage import stored
from wearline.llm.words import WordTable, word_tables


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).astype(np.uint64, copy=False).view(np.int64))


def _lists(row_counts: np.ndarray, columns: dict[str, pa.Array]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(row_counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def anchor_runs(table: WordTable, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of windows that share one anchor occurrence: anchor hash, hash of all their words, first word, windows."""
    empty = np.zeros(0, np.int64)
    if len(table.start) < window:
        return {"anchor": empty, "content": empty, "first": empty, "windows": empty}
    least, _ = table.window_hashes(anchor)
    at, span, reach = np.arange(len(least)), 1, window - anchor + 1
    while span < reach:
        step = min(span, reach - span)
        later = least[step:] <= least[:-step]  # the last of equal anchors, so that equal windows agree
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    first = np.arange(len(least))
    row_end = np.repeat(table.row_start[1:], table.counts)
    first = first[first + window <= row_end[: len(first)]]
    starts = np.flatnonzero(np.diff(at[first], prepend=-1))
    count = np.diff(np.append(starts, len(first)))
    begin = first[starts]
    return {"anchor": least[begin], "content": table.range_hashes(begin, begin + count - 1 + window, 1), "first": begin, "windows": count}


def _run_finder(window: int, anchor: int):
    @F.arrow_udf("array<struct<anchor long, content long, first int, windows int>>")
    def find(texts: pa.Array) -> pa.Array:
        parts, counts = [], [np.zeros(0, np.int64)]
        for _, table in word_tables(texts):
            runs = anchor_runs(table, window, anchor)
            row = np.searchsorted(table.row_start, runs["first"], "right") - 1
            runs["first"] = runs["first"] - table.row_start[row]
            counts.append(np.bincount(row, minlength=len(table.counts)))
            parts.append(runs)
        joined = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in ("anchor", "content", "first", "windows")}
        return _lists(np.concatenate(counts), {"anchor": _signed(joined["anchor"]), "content": _signed(joined["content"]),
                                               "first": pa.array(joined["first"].astype(np.int32)), "windows": pa.array(joined["windows"].astype(np.int32))})
    return find


def _window_hasher(window: int):
    @F.arrow_udf("array<struct<high long, low long, first int>>")
    def hashes(texts: pa.Array, runs: pa.Array) -> pa.Array:
        """Both hashes of every window in the given runs."""
        offsets, flat = runs.offsets.to_numpy().astype(np.int64), runs.flatten()
        offsets = offsets - offsets[0]
        begin, count = flat.field("first").to_numpy().astype(np.int64), flat.field("windows").to_numpy().astype(np.int64)
        high, low, first, counts = [], [], [], [np.zeros(0, np.int64)]
        for top, table in word_tables(texts):
            mine = slice(offsets[top], offsets[top + len(table.counts)])
            row = np.repeat(np.arange(len(table.counts)), np.diff(offsets[top : top + len(table.counts) + 1]))
            n = count[mine]
            local = np.repeat(begin[mine], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = local + np.repeat(table.row_start[row], n)
            high.append(table.range_hashes(at, at + window, 1))
            low.append(table.range_hashes(at, at + window, 2))
            first.append(local)
            counts.append(np.bincount(np.repeat(row, n), minlength=len(table.counts)))
        join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        return _lists(np.concatenate(counts), {"high": _signed(join(high)), "low": _signed(join(low)), "first": pa.array(join(first).astype(np.int32))})
    return hashes


def _remover():
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        """Word counts, and the words outside the ranges joined by one space."""
        total, removed, kept = [], [], []
        for text, hit in zip(texts, ranges):
            words = (text.as_py() or "").encode().split()  # bytes.split cuts at just the six white-space bytes
            total.append(len(words))
            if len(hit.values):
                step = np.zeros(len(words) + 1, np.int64)
                np.add.at(step, hit.values.field("first").to_numpy(), 1)
                np.add.at(step, hit.values.field("last").to_numpy(), -1)
                words = list(compress(words, np.cumsum(step[:-1]) == 0))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "kept"])
    return remove


def without_repeats(documents: DataFrame, *, doc: str = "doc_id", text: str = "text", window: int = 35, anchor: int = 10) -> DataFrame:
    """Per row: id, n_words, n_removed and the kept words, after removing every word inside a repeated window.

    A window is `window` consecutive words; it is repeated if the same words start at any other place, in the same
    text or another.  Windows are judged on the texts as given, so all copies of a passage go, the first included.
    Words are what ASCII white space separates.  Null and short texts have no windows.  Rows that repeat an id with
    another text are told apart; rows that repeat both are copies of each other, and lose what they share.
    """
    texts = documents.select(F.col(doc).alias("id"), F.hash(F.col(text)).alias("version"), F.coalesce(F.col(text), F.lit("")).alias("words"))
    runs = stored(texts.select("id", "version", F.inline(_run_finder(window, anchor)("words"))))
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b")) \
        .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike"))
    runs = stored(runs.join(repeated, "anchor").select("id", "version", "first", "windows", "alike"))
    differing = runs.where("not alike").groupBy("id", "version").agg(F.array_sort(F.collect_list(F.struct("first", "windows"))).alias("runs"))
    windows = stored(texts.join(differing, ["id", "version"]).select("id", "version", F.inline(_window_hasher(window)("words", "runs"))))
    common = windows.groupBy("high", "low").agg(F.count("*").alias("n")).where("n > 1").select("high", "low")
    ranges = runs.where("alike").select("id", "version", "first", (F.col("first") + F.col("windows") - 1 + window).alias("last")) \
        .union(windows.join(common, ["high", "low"]).select("id", "version", "first", F.col("first") + window)) \
        .groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    none = F.array().cast("array<struct<first int, last int>>")
    return texts.join(ranges, ["id", "version"], "left").select(F.col("id").alias(doc), _remover()("words", F.coalesce("ranges", none)).alias("r")) \
        .select(doc, "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of 35 words or more, and a digest of what is left."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
