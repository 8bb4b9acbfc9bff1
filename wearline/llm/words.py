"""Word tables of text batches: byte ranges, 64-bit hashes and word-window hashes, computed with numpy.

A word is a maximal run of the bytes that a class marks, so texts stay in UTF-8 and no Python object is
made per word.  Work goes in slices of a few MB, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Everything but space and the controls from tab to carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, lower-case letters and every byte of a character beyond ASCII.
LETTERS_DIGITS = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (the splitmix64 finaliser)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], taken in eight bytes at a time over all words at once."""
    eights = np.ndarray(len(data), np.dtype("<u8"), np.concatenate([data, np.zeros(8, np.uint8)]).data, strides=(1,))
    length = end - start
    out = length.astype(np.uint64)
    left, at, rows = length, start, slice(None)
    while len(at):
        unused = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        part = (eights[at] << unused) ^ out[rows]
        part *= np.uint64(0x9FB21C651E98DF25)
        out[rows] = part ^ (part >> np.uint64(32))
        more = np.flatnonzero(left > 8)
        left, at, rows = left[more] - 8, at[more] + 8, more if isinstance(rows, slice) else rows[more]
    return mix(out)


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def _range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of codes[start:end] from one running sum."""
    power, inverse = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return (total[end] - total[start]) * inverse[start]


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of codes[start:end], the length included."""
    return mix(_range_hashes(codes, start, end) + (end - start).astype(np.uint64))


class WordTable:
    """The words of consecutive rows: byte ranges in `data`, hashes, and the word range of each row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = word_bytes[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words never cross two rows
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.row_start = np.searchsorted(self.start, offsets)
        self._hashes: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_start)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = byte_range_hashes(self.data, self.start, self.end)
        return self._hashes

    def window_hashes(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words that start at each word, and whether the run stays in its row."""
        n = len(self.start)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        at = np.arange(n - size + 1)
        row_end = np.repeat(self.row_start[1:], self.counts)
        return self.range_hashes(at, at + size, seed), at + size <= row_end[: len(at)]

    def range_hashes(self, first: np.ndarray, last: np.ndarray, seed: int = 0) -> np.ndarray:
        """Hashes of the word sequences from first to last - 1; another seed gives independent hashes."""
        codes = mix(self.hashes, seed) if seed else self.hashes
        return mix(_range_hashes(codes, first, last) + (last - first).astype(np.uint64), seed + 7)

    def text(self, first: int, last: int) -> bytes:
        """Words first to last - 1, joined by one space."""
        return b" ".join([self.data[s:e].tobytes() for s, e in zip(self.start[first:last], self.end[first:last])])


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about `limit` bytes: first row, last row + 1, their UTF-8 bytes, row offsets. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, index, data = texts.buffers()
    offsets = np.frombuffer(index, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_tables(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, WordTable]]:
    """The words of a text column, slice by slice, each with the number of its first row."""
    for first, _, data, offsets in slices(texts, limit):
        yield first, WordTable(data, offsets, word_bytes, lower)
