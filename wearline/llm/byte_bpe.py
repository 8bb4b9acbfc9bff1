"""Byte-level BPE: texts to token ids and back, as relational steps in DuckDB over each batch of a partition.

The pieces that the split pattern cuts (a word with its leading space, digits, signs, white space) are found
with array operations, and each distinct piece of a batch is encoded once.  Pieces start as one row per byte.  A
recursive query joins neighbouring rows to the merge table, contracts the leftmost pair of least rank of each
piece, and repeats this until no pair of a piece can merge.  Decoding joins ids to their bytes and strings
these together in order.  DuckDB runs one thread, so it takes rows in the order that they were sorted to; it
holds bytes as characters of the same number.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.words import byte_range_hashes, slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
_WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Rows that one recursive query starts from, and the longest piece it takes: its rows grow with the square of a piece.
_QUERY_BYTES, _LONGEST = 50_000, 64
#: Texts encoded at once, and pieces whose ids a process keeps for the next ones.
_SLICE_BYTES, _REMEMBERED = 2 << 20, 250_000

_ENCODE = """
with recursive parts(step, piece, pos, id, next) as (
    select 0, piece, pos, id, next from bytes_of_pieces
    union all
    select step + 1, piece,
        case when pos < spot then pos + 1 else pos end,
        case when pos = spot + 1 then merged else id end,
        case when pos = spot - 1 then merged else next end
    from parts join (
        select piece, (least % 1048576)::int as spot, (least // 1048576)::int as merged
        from (select piece, min(rank * 1048576::bigint + pos) as least
              from parts join merges on pair = id::bigint * 4294967296 + next group by piece)) using (piece)
    where pos <> spot),
ends as (select piece, max(step) as step from parts group by piece)
select list(id order by pos) as ids from parts join ends using (piece, step) group by piece order by piece
"""
_DECODE = """
select row, string_agg(bytes, '') as text
from (select row, bytes from tokens join vocabulary using (id) order by row, pos) group by row order by row
"""


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kind = {"L": _LETTER, "N": _NUMBER}
    out = np.array([kind.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    out[list(_WHITE_SPACE)] = _SPACE
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece of the split pattern in consecutive UTF-8 texts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    if not len(at):
        return at
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kind = _classes()[chars]
    row = np.zeros(len(chars) + 1, bool)
    row[np.searchsorted(at, offsets)] = True
    change = row[:-1].copy()
    change[1:] |= kind[1:] != kind[:-1]
    blank = chars == 0x20
    led = np.zeros(len(chars), bool)  # the character before is a space of the same text
    led[1:] = blank[:-1] & ~row[1:-1]
    start = change & ~(led & (kind != _SPACE))
    # the last white space before a word is a piece of its own, or leads the word
    last = (kind == _SPACE) & np.append(change[1:] & ~row[1:-1], False)
    start |= last
    # endings such as 's cut the word that follows a lone apostrophe
    lone = np.flatnonzero((chars == 0x27) & start & np.append(change[1:] & ~row[1:-1], False))
    lone = lone[kind[lone + 1] == _LETTER]
    for ending in _ENDINGS:
        hit = lone[lone + len(ending) < len(chars)]
        for k, letter in enumerate(ending, 1):
            hit = hit[(chars[hit + k] == ord(letter)) & (not k - 1 or ~change[hit + k])]
        start[hit + 1] = False
        after = hit + len(ending) + 1
        start[after[after < len(chars)]] |= kind[after[after < len(chars)]] != _SPACE
    return at[start]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file; a rank is also the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _database() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})


class Codec:
    """Encoder and decoder of one rank file.  Their tables are made when first used, as most processes only do one of the two."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.seen: dict[bytes, bytes] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def merging(self) -> duckdb.DuckDBPyConnection:
        """A database with the merge table."""
        ranks, pairs, merged = self.ranks, array("q"), array("i")
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    pairs.append(ranks[token[:i]] << 32 | ranks[token[i:]])
                    merged.append(rank)
        db = _database()
        db.register("given", pa.table({"pair": np.array(pairs), "rank": np.array(merged)}))
        db.execute("create table merges as from given")
        db.unregister("given")
        return db

    @cached_property
    def spelling(self) -> duckdb.DuckDBPyConnection:
        """A database with the bytes of every token."""
        db = _database()
        db.register("given", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "bytes": [token.decode("latin-1") for token in self.ranks]}))
        db.execute("create table vocabulary as from given")
        db.unregister("given")
        return db

    def close(self) -> None:
        """Give back what the databases and remembered pieces hold."""
        for name in ("merging", "spelling"):
            if name in self.__dict__:
                self.__dict__.pop(name).close()
        self.seen.clear()

    @cached_property
    def long(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("long pieces", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def _query(self, pieces: list[bytes]) -> pa.Array:
        size = np.array([len(p) for p in pieces])
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        end = np.cumsum(size)
        following = np.append(ids[1:], -1)
        following[end - 1] = -1
        self.merging.register("bytes_of_pieces", pa.table({
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), size),
            "pos": (np.arange(len(ids)) - np.repeat(end - size, size)).astype(np.int32), "id": ids, "next": following.astype(np.int32)}))
        return self.merging.sql(_ENCODE).to_arrow_table()["ids"].combine_chunks()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as packed 32-bit integers.  A piece that is a token is that token; the few very long ones go to tiktoken."""
        if len(self.seen) > _REMEMBERED:
            self.seen.clear()
        out = [np.int32(self.ranks[piece]).tobytes() if piece in self.ranks else self.seen.get(piece) for piece in pieces]
        left, size = [], 0
        for i, ids in enumerate(out):
            if ids is None:
                piece = pieces[i]
                if len(piece) > _LONGEST:
                    out[i] = np.array(self.long.encode_ordinary(piece.decode()), np.int32).tobytes()
                else:
                    left.append(i)
                    size += len(piece)
            if left and (size > _QUERY_BYTES or i == len(pieces) - 1):
                found = self._query([pieces[k] for k in left])
                ids, cut = found.flatten().to_numpy().tobytes(), (4 * found.offsets.to_numpy()).tolist()
                for k, a, b in zip(left, cut, cut[1:]):
                    out[k] = self.seen[pieces[k]] = ids[a:b]
                left, size = [], 0
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        parts = [self._encode_slice(data, offsets) for _, _, data, offsets in slices(texts, _SLICE_BYTES)]
        counts = np.concatenate([np.zeros(1, np.int64), *(n for n, _ in parts)])
        ids = np.concatenate([np.zeros(0, np.int32), *(ids for _, ids in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), pa.array(ids))

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per row, and all their ids."""
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        rows = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        for first, _, part, cuts in slices(rows, 1 << 20):
            start = piece_starts(part, cuts)
            starts.append(start + offsets[first])
            hashes.append(byte_range_hashes(part, start, np.append(start[1:], len(part))))
        start = np.concatenate(starts)
        if not len(start):
            return np.zeros(len(offsets) - 1, np.int64), np.zeros(0, np.int32)
        code, unique = pd.factorize(np.concatenate(hashes))
        example = np.empty(len(unique), np.int64)
        example[code] = np.arange(len(code))
        raw, end = data.tobytes(), np.append(start[1:], len(data))
        encoded = self.encode_pieces([raw[a:b] for a, b in zip(start[example].tolist(), end[example].tolist())])
        size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        begin, n = np.cumsum(size) - size, size[code]
        total = np.concatenate([[0], np.cumsum(n)])
        place = np.repeat((begin[code] - total[:-1]).astype(np.int32), n)
        place += np.arange(total[-1], dtype=np.int32)
        return np.diff(total[np.searchsorted(start, offsets)]), np.frombuffer(b"".join(encoded), np.int32)[place]

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The bytes of each row of ids."""
        out = []
        size = np.diff(rows.offsets.to_numpy())
        first = 0
        while first < len(rows):  # some hundred thousand tokens at a time
            last = max(first + 1, int(np.searchsorted(np.cumsum(size[first:]), 2 * _QUERY_BYTES)) + first)
            part, n = rows.slice(first, last - first), size[first:last]
            self.spelling.register("tokens", pa.table({
                "row": np.repeat(np.arange(len(n), dtype=np.int32), n),
                "pos": (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)).astype(np.int32), "id": part.flatten()}))
            found = iter(self.spelling.sql(_DECODE).to_arrow_table()["text"].to_pylist())
            out += [next(found).encode("latin-1") if k else b"" for k in n.tolist()]
            first = last
        return pa.array(out, pa.binary())


@contextmanager
def _codec(ranks: Broadcast) -> Iterator[Codec]:
    """A codec for one partition.  Python processes outlive their tasks, so its tables must not."""
    codec = Codec(ranks.value)
    try:
        yield codec
    finally:
        codec.close()
        pa.default_memory_pool().release_unused()


class ByteBPE:
    """Column functions of one rank file.  Null texts encode as empty ones, null id lists decode as empty ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.ranks = spark.sparkContext.broadcast(read_ranks(path))  # about one MB

    def encode(self, text: Column | str) -> Column:
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _codec(ranks) as codec:
                for texts in batches:
                    yield codec.encode(texts)
        return encode_texts(text)

    def decode(self, ids: Column | str) -> Column:
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _codec(ranks) as codec:
                for rows in batches:
                    yield codec.decode(rows)
        return decode_ids(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column | str) -> Column:
        """Struct of the token ids of a text and the bytes that these decode to, by one Python process per task."""
        ranks = self.ranks

        @F.arrow_udf("ids array<int>, decoded binary")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _codec(ranks) as codec:
                for texts in batches:
                    ids = codec.encode(texts)
                    yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])
        return encode_and_decode(text)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text that they decode to."""
    bpe = ByteBPE(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), bpe)


def token_digests(documents: DataFrame, bpe: ByteBPE, *, doc: str = "doc_id", text: str = "text") -> DataFrame:
    ids = documents.select(doc, bpe.round_trip(text).alias("r")).select(doc, "r.ids", "r.decoded")
    return ids.select(doc, F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
