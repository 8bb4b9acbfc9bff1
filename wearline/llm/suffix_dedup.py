"""Suffix-array de-duplication: find byte strings that occur more than once in a corpus by sorting suffixes.

Suffixes that start at equal strings stand next to each other when sorted, so neighbours tell what repeats.  Two
things keep the sort small.

*   Not every position is sorted at first.  The windows of a text (all strings of `window` bytes) share anchors: the
    rarest-looking few bytes near their start, chosen by content alone, so equal windows choose the same.  One suffix
    stands for the run of windows with one anchor.  Its tokens are hashes: of the bytes that all windows of the run
    share from the anchor on, then of all bytes of the run.
*   Sampled splitters deal suffixes to buckets by their leading tokens, with ties cut by document and position, so no
    bucket outgrows the others even if one string fills a third of the corpus.  A bucket is sorted token by token.

A suffix without a neighbour of the same first token is unique, and so are its windows.  Where all tokens agree, every
window of the run is repeated.  Only suffixes that agree in part, as at the ends of a shared passage or next to an edit,
have their windows sorted one by one in the same way.  Equal neighbours may be dealt to two buckets; so suffixes at
the edges of a bucket count as agreeing in part, and windows there are compared across the edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.storage import stored
from wearline.llm.words import mix, range_hashes, slices

#: Bytes from a window's start within which its anchor begins, and bytes of an anchor.
REACH, ANCHOR = 128, 8
#: Bytes of text whose positions are looked at together; each takes some 60 bytes of memory meanwhile.
TOGETHER = 1 << 19
_BYTE_CODES = [mix(np.arange(256, dtype=np.uint64), seed) for seed in (11, 12)]


def anchors(data: np.ndarray) -> np.ndarray:
    """For each position, where the smallest hash of ANCHOR bytes begins within REACH bytes from there; the last of equals."""
    padded = np.concatenate([data, np.zeros(ANCHOR, np.uint8)])
    least = (mix(np.ndarray(len(data), np.dtype("<u8"), padded.data, strides=(1,)).copy()) >> np.uint64(32)).astype(np.uint32)
    at, span = np.arange(len(data), dtype=np.int32), 1
    while span < REACH:
        step = min(span, REACH - span)
        later = least[step:] <= least[:-step]
        at, least = np.where(later, at[step:], at[:-step]), np.where(later, least[step:], least[:-step])
        span += step
    return at


def suffixes(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """One suffix for each run of windows with the same anchor: its text's number, first window, windows and two tokens."""
    at = anchors(data) if len(data) >= window else np.zeros(0, np.int32)
    row_end = np.repeat(offsets[1:], np.diff(offsets))[: len(at)]
    start = np.flatnonzero(np.arange(len(at)) + window <= row_end)
    new = np.flatnonzero((np.diff(at[start], prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    windows, start = np.diff(np.append(new, len(start))), start[new]
    anchor = at[start].astype(np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    return {"row": row, "first": start - offsets[row], "windows": windows,
            "shared": range_hashes(_BYTE_CODES[0][data], anchor, anchor + window - REACH + 1),
            "whole": range_hashes(_BYTE_CODES[1][data], start, start + windows - 1 + window)}


def token_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Rows sorted by the first token, those that tie by the second, and so on: ties alone are looked at again."""
    order = np.argsort(tokens[0])
    new = np.diff(tokens[0][order], prepend=0) != 0
    for token in tokens[1:]:
        new[:1] = True
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        group = np.cumsum(new)[tied]
        order[tied] = order[tied][np.lexsort((token[order[tied]], group))]
        new |= np.diff(token[order], prepend=0) != 0
    return order


def _changes(*tokens: np.ndarray) -> np.ndarray:
    """Whether each sorted row differs from the one before it."""
    new = np.zeros(len(tokens[0]), bool)
    new[:1] = True
    for token in tokens:
        new[1:] |= token[1:] != token[:-1]
    return new


def _compare_suffixes(bucket: pa.Table) -> pa.Table:
    """The suffixes of a bucket whose windows are all repeated, and (`partly`) those whose windows need a closer look."""
    shared, whole = bucket["shared"].to_numpy(), bucket["whole"].to_numpy()
    order = token_order([shared, whole])
    shared, whole = shared[order], whole[order]
    group, alike = np.cumsum(_changes(shared)) - 1, _changes(shared, whole)
    kind = np.cumsum(alike) - 1
    copies = np.bincount(kind)[kind]
    partly = alike & ((np.bincount(group, alike)[group] > 1) | (group == 0) | (group == group[-1]))
    rows = np.concatenate([np.flatnonzero(copies > 1), np.flatnonzero(partly)])
    out = bucket.select(["id", "version", "first", "windows"]).take(pa.array(order[rows]))
    return out.append_column("partly", pa.array(np.arange(len(rows)) >= (copies > 1).sum()))


def _compare_windows(bucket: pa.Table) -> pa.Table:
    """The windows of a bucket that have an equal neighbour, and (`edge`) its first and last for a look across the edges."""
    high, low = bucket["high"].to_numpy(), bucket["low"].to_numpy()
    order = token_order([high, low])
    kind = np.cumsum(_changes(high[order], low[order])) - 1
    rows = np.flatnonzero(np.bincount(kind)[kind] > 1)
    edges = [0, len(order) - 1] if kind[-1] else [0]
    out = bucket.take(pa.array(order[np.concatenate([rows, edges])]))
    return out.append_column("edge", pa.array(np.arange(len(out)) >= len(rows)))


def _by_bucket(rows: DataFrame, tokens: list[str], compare: Callable[[pa.Table], pa.Table], columns: str, bucket_rows: int) -> DataFrame:
    """Deal rows to buckets of about equal size by their tokens, and compare neighbours in each."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = list(batches)
        if sum(map(len, bucket)):
            yield from compare(pa.Table.from_batches(bucket)).to_batches()

    buckets = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // bucket_rows))
    return stored(rows.repartitionByRange(buckets, *tokens, "id", "first").mapInArrow(sort, columns))


def _suffix_finder(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, _, data, offsets in slices(batch["words"], TOGETHER):
                found = suffixes(data, offsets, window)
                owner = pa.array(found["row"] + top)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(owner), batch["version"].take(owner), *(pa.array(found[c].astype(np.int32)) for c in ("first", "windows")),
                     *(pa.array(found[c].view(np.int64)) for c in ("shared", "whole"))], ["id", "version", "first", "windows", "shared", "whole"])
    return find


def _window_finder(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both hashes of every window in the given runs of each text."""
        for batch in batches:
            for row, (text, runs) in enumerate(zip(batch["words"], batch["runs"])):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                first, n = runs.values.field("first").to_numpy().astype(np.int64), runs.values.field("windows").to_numpy().astype(np.int64)
                at = np.unique(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
                owner = pa.array(np.full(len(at), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(owner), batch["version"].take(owner), pa.array(at.astype(np.int32)),
                     *(pa.array(range_hashes(codes[data], at, at + window).view(np.int64)) for codes in _BYTE_CODES)], ["id", "version", "first", "high", "low"])
    return find


def _remover():
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        """What is left of each text outside the byte ranges."""
        out = []
        for text, hit in zip(texts, ranges):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            step = np.zeros(len(data) + 1, np.int32)
            if len(hit.values):
                np.add.at(step, hit.values.field("first").to_numpy(), 1)
                np.add.at(step, hit.values.field("last").to_numpy(), -1)
            inside = np.cumsum(step[:-1]) > 0
            out.append((len(data), int(inside.sum()), int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum()), data[~inside].tobytes()))
        columns = zip(*out) if out else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_bytes", "n_removed", "n_spans", "kept"])
    return without


def without_repeated_bytes(documents: DataFrame, *, doc: str = "doc_id", text: str = "text", window: int = 400, bucket_rows: int = 250_000) -> DataFrame:
    """Per row: id, n_bytes, n_removed, n_spans (removed stretches) and the kept bytes, without every repeated string.

    A byte goes if it lies in a string of `window` bytes that also starts anywhere else, in the same text or another.
    Strings are judged on the texts as given, so all copies go, the first included; overlapping ones count.  Texts are
    UTF-8 bytes, and what is kept may begin or end inside a character.  Null texts are empty; short ones are kept whole.
    Rows that repeat an id with another text are told apart; rows that repeat both are copies of each other.
    """
    if window < REACH + ANCHOR:
        raise ValueError(f"windows must have {REACH + ANCHOR} bytes or more")
    key = f"id {documents.schema[doc].dataType.simpleString()}, version int, first int"
    texts = documents.select(F.col(doc).alias("id"), F.hash(F.col(text)).alias("version"), F.coalesce(F.col(text), F.lit("")).alias("words"))
    found = stored(texts.where(F.octet_length("words") >= window).mapInArrow(_suffix_finder(window), f"{key}, windows int, shared long, whole long"))
    runs = _by_bucket(found, ["shared", "whole"], _compare_suffixes, f"{key}, windows int, partly boolean", bucket_rows)
    closer = runs.where("partly").groupBy("id", "version").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])
    windows = stored(texts.join(closer, same(texts, closer)).select(texts["id"], texts["version"], "words", "runs")
                     .mapInArrow(_window_finder(window), f"{key}, high long, low long"))
    windows = _by_bucket(windows, ["high", "low"], _compare_windows, f"{key}, high long, low long, edge boolean", bucket_rows)
    edges = windows.where("edge")
    across = edges.join(edges.groupBy("high", "low").count().where("count > 1"), ["high", "low"])
    single = windows.where("not edge").select("id", "version", "first").union(across.select("id", "version", "first"))
    ranges = runs.where("not partly").select("id", "version", "first", (F.col("first") + F.col("windows") - 1 + window).alias("last")) \
        .union(single.withColumn("last", F.col("first") + window)) \
        .groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    none = F.array().cast("array<struct<first int, last int>>")
    return texts.join(ranges, same(texts, ranges), "left").select(texts["id"].alias(doc), _remover()("words", F.coalesce("ranges", none)).alias("r")).select(doc, "r.*")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats of 400 bytes or more, and a digest of what is left."""
    kept = without_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
