"""Secret scans: fixed patterns for known credentials, and a conditional random field for what they miss.

A token is a run of the characters that keys are made of.  The field tags each token of a text as beginning a secret,
going on with one, or outside, from its shape, the words beside it and the kind of file, and Viterbi's algorithm finds
the likeliest tags of the whole text.  The field learns from what the patterns find in a bounded sample of texts, and
from the same texts with the digits of their secrets made letters, as keys need not have digits; it adds spans, and
never takes away those of the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wearline.llm.words import WordTable, byte_range_hashes, slices

#: Kinds in the order in which spans of one start are listed: pattern, the group that is measured, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
}
LEARNED = "learned"
SPANS = "array<struct<kind string, start int, end int>>"

_bytes = np.arange(256)
_LOWER, _UPPER, _DIGIT = ((_bytes >= a) & (_bytes <= b) for a, b in ((97, 122), (65, 90), (48, 57)))
_KEY = _LOWER | _UPPER | _DIGIT | np.isin(_bytes, list(b"+/_.=-"))
_KIND = _LOWER * 1 + _UPPER * 2 + _DIGIT * 3
_NOT_HEX = _KEY & ~_DIGIT & ~((_bytes >= 97) & (_bytes <= 102))
_VOWEL = np.isin(_bytes, list(b"aeiouyAEIOUY"))
_CODE = np.isin(_bytes, list(b'=:{};"<>'))

OUTSIDE, BEGIN, INSIDE = range(3)
_FEATURES = np.array([1, 12, 16, 8, 8, 8, 256, 1024, 1024, 4])  # values of each feature
_LENGTHS = np.array([2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 64])
_FIRST = np.cumsum(_FEATURES) - _FEATURES
_NEVER = -30.0
SLICE_BYTES = 1 << 19


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of all patterns, in order of start and kind; code points, end exclusive."""
    found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@dataclass
class Stretches:
    """The tokens of texts: byte range, row, features, and the chain that each belongs to."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    features: np.ndarray
    stretch: np.ndarray


def _running(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])


def stretches(data: np.ndarray, offsets: np.ndarray) -> Stretches:
    """All tokens of each text, a chain per text."""
    table = WordTable(data, offsets, _KEY, False)
    start, end = table.start, table.end
    row = np.repeat(np.arange(len(offsets) - 1), table.counts)
    if not len(start):
        return Stretches(start, end, row, np.zeros((0, len(_FEATURES)), np.int32), row)
    size = end - start

    def count(mask: np.ndarray) -> np.ndarray:
        running = _running(mask)
        return running[end] - running[start]

    share = lambda mask, scale: np.minimum(count(mask) * scale // size, scale - 1)
    kinds = _KIND[data]
    turns = np.append(False, kinds[1:] != kinds[:-1])
    has = sum((count(mask[data]) > 0).astype(np.int32) << i for i, mask in enumerate((_LOWER, _UPPER, _NOT_HEX, _KEY & (_KIND == 0))))
    low = np.where(_UPPER[data], data + 32, data).astype(np.uint8)
    hashes = (byte_range_hashes(low, start, end) % np.uint64(1023)).astype(np.int32) + 1
    joined = row[1:] == row[:-1]
    code = _running(_CODE[data])
    signs = (code[offsets[1:]] - code[offsets[:-1]]) * 50 // np.maximum(np.diff(offsets), 1)
    before = np.where(start > offsets[row], data[np.maximum(start - 1, 0)], 0)
    features = np.column_stack([x.astype(np.int32) for x in (
        np.zeros(len(start)), np.searchsorted(_LENGTHS, size, "right"), has, share(_DIGIT[data], 8), share(turns, 8), share(_VOWEL[data], 8),
        before, np.append(0, hashes[:-1] * joined), np.append(hashes[1:] * joined, 0), np.minimum(signs[row], 3))])
    return Stretches(start, end, row, features + _FIRST.astype(np.int32), row)


def _padded(stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers by stretch and place (-1: none), longest first, and how many stretches reach each place."""
    size = np.bincount(stretch)
    order = np.argsort(-size, kind="stable")
    rank = np.empty(len(size), np.int64)
    rank[order] = np.arange(len(size))
    place = np.arange(len(stretch)) - np.repeat(np.cumsum(size) - size, size)
    out = np.full((size.max(), len(size)), -1)
    out[place, rank[stretch]] = np.arange(len(stretch))
    return out, (out >= 0).sum(1)


@dataclass
class SecretTagger:
    """Weights of a linear-chain conditional random field; chains start and end outside."""

    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[column] for column in features.T)

    def tags(self, found: Stretches) -> np.ndarray:
        """The likeliest tags of each chain (Viterbi).

        The chains stand one behind the other, parted by a step through the outside.  This row is cut into slices that
        are searched side by side for each tag before them; the best way through the slices then picks one search of each.
        """
        n = len(found.stretch)
        length = min(256, int(n ** 0.5) + 1)
        count = n // length + 1  # leaves one token outside at the end
        score = np.full((3, count * length), _NEVER)
        score[OUTSIDE] = 0
        score[:, :n] = self.emissions(found.features).T if n else 0
        fresh = np.ones(count * length, bool)
        fresh[1:n] = np.diff(found.stretch) != 0
        score, fresh = score.reshape(3, count, length).transpose(2, 0, 1).copy(), fresh.reshape(count, length).T.copy()
        parted = self.steps[:, OUTSIDE, None] + self.steps[OUTSIDE]
        steps = lambda place: np.where(fresh[place], parted[..., None], self.steps[..., None])

        best = steps(0) + score[0]  # tag before the slice, tag now, slice
        back = np.zeros((length, 3, 3, count), np.uint8)
        for place in range(1, length):
            ways = best[:, :, None] + steps(place)
            best = ways.max(1)
            back[place] = np.where(ways[:, 0] == best, 0, np.where(ways[:, 1] == best, 1, 2))
            best += score[place]
        total, entered = np.array([0, -np.inf, -np.inf]), np.zeros((count, 3), np.int64)
        for i in range(count):
            ways = total[:, None] + best[:, :, i]
            entered[i], total = ways.argmax(0), ways.max(0)
        first, last = np.zeros(count, np.int64), np.zeros(count, np.int64)
        tag = OUTSIDE
        for i in range(count - 1, -1, -1):
            last[i] = tag
            first[i] = tag = entered[i, tag]
        tags, each = np.zeros((length, count), np.int64), np.arange(count)
        for place in range(length - 1, -1, -1):
            tags[place] = last
            last = back[place, first, last, each]
        return tags.T.ravel()[:n]


def fit_tagger(features: np.ndarray, stretch: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> SecretTagger:
    """Maximum likelihood by gradient steps; expected tag counts come from forward and backward sums."""
    model = SecretTagger(np.zeros((_FEATURES.sum(), 3)), np.zeros((3, 3)))
    model.weights[0] = 0, -1, -1
    model.steps[OUTSIDE, INSIDE] = _NEVER
    if not len(tags):
        return model
    at, reach = _padded(stretch)
    truth = np.eye(3)[tags]
    seen, seen_steps = np.full(model.weights.shape, 1e-6), np.full((3, 3), 1e-6)
    total = lambda x, axis: np.log(np.exp(x - (top := x.max(axis, keepdims=True))).sum(axis)) + top.squeeze(axis)
    for _ in range(rounds):
        score = model.emissions(features)
        ahead = [model.steps[OUTSIDE] + score[at[0]]]
        for place, n in zip(at[1:], reach[1:]):
            ahead.append(total(ahead[-1][:n, :, None] + model.steps, 1) + score[place[:n]])
        behind = np.tile(model.steps[:, OUTSIDE], (reach[0], 1))
        whole = np.zeros(reach[0])
        expected, change = np.zeros_like(truth), np.zeros((3, 3))
        for i in range(len(at) - 1, -1, -1):
            n = reach[i]
            last = slice(reach[i + 1] if i + 1 < len(at) else 0, n)
            whole[last] = total(ahead[i][last] + model.steps[:, OUTSIDE], 1)
            expected[at[i][:n]] = np.exp(ahead[i] + behind[:n] - whole[:n, None])
            if i:
                pairs = ahead[i - 1][:n, :, None] + model.steps + (score[at[i][:n]] + behind[:n])[:, None]
                change += np.einsum("ni,nj->ij", truth[at[i - 1][:n]], truth[at[i][:n]]) - np.exp(pairs - whole[:n, None, None]).sum(0)
                behind[:n] = total(model.steps + (score[at[i][:n]] + behind[:n])[:, None], 2)
        slope = (truth - expected) / len(tags)
        gradient = np.stack([np.bincount(features.ravel(), np.repeat(slope[:, k], features.shape[1]), len(model.weights)) for k in range(3)], 1) - decay * model.weights / len(tags)
        seen += gradient ** 2
        model.weights += rate * gradient / np.sqrt(seen)
        change = change / len(tags)
        seen_steps += change ** 2
        model.steps += rate * change / np.sqrt(seen_steps)
        model.steps[OUTSIDE, INSIDE] = _NEVER
    return model


def _taught(texts: pa.Array, longest: int) -> Iterator[pa.RecordBatch]:
    """Chains of at most `longest` tokens with the tags that the patterns give, once more with secrets of letters alone."""
    for first, last, data, offsets in slices(texts, SLICE_BYTES):
        inside = np.zeros(len(data) + 1, np.int64)
        for row, text in enumerate(texts[first:last].to_pylist()):
            for pattern, group, least in PATTERNS.values():
                for m in pattern.finditer(text or ""):
                    if m.end(group) - m.start(group) >= least:
                        a = offsets[row] + len(text[: m.start(group)].encode())
                        inside[a] += 1
                        inside[a + m.end(group) - m.start(group)] -= 1
        secret = np.cumsum(inside)[:-1] > 0
        letters = np.where(secret & _DIGIT[data], data + (ord("g") - ord("0")), data).astype(np.uint8)
        for content in (data, letters):
            found = stretches(content, offsets)
            if not len(found.row):
                continue
            covered = secret[found.end - 1]
            joined = np.append(False, np.diff(found.row) == 0)
            begin = np.flatnonzero(~joined)
            place = np.arange(len(joined)) - np.repeat(begin, np.diff(np.append(begin, len(joined))))
            starts = place % longest == 0
            ends = np.append(np.flatnonzero(starts), len(starts)).astype(np.int32)
            tags = np.where(covered, np.where(~starts & np.append(False, covered[:-1]), INSIDE, BEGIN), OUTSIDE)
            if content is letters:  # texts without secrets are the same as before
                taught = np.add.reduceat(covered, ends[:-1]) > 0
            else:
                taught = np.ones(len(ends) - 1, bool)
            yield pa.RecordBatch.from_pydict({
                "tags": pa.ListArray.from_arrays(pa.array(ends), pa.array(tags.astype(np.int32))),
                "features": pa.ListArray.from_arrays(pa.array(ends * len(_FEATURES)), pa.array(found.features.ravel()))}).filter(pa.array(taught))


def learn_tagger(documents: DataFrame, *, text: str = "text", max_documents: int = 5000, max_stretches: int = 20_000, longest: int = 4) -> SecretTagger:
    """Fit on at most about `max_documents` texts, cut into chains of `longest` tokens; of these `max_stretches`, those with secrets first."""
    count = documents.count()
    chosen = F.pmod(F.xxhash64(text), F.lit(1_000_000)) < F.lit(1_000_000 * max_documents // max(count, 1))

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _taught(batch.column(0), longest)

    rows = documents.where(chosen).select(text).mapInArrow(teach, "tags array<int>, features array<int>")
    rows = rows.orderBy(F.array_max("tags") == OUTSIDE, F.xxhash64("features", "tags")).limit(max_stretches).toPandas()
    tags = np.concatenate([np.zeros(0, np.int64), *rows["tags"]]).astype(np.int64)
    features = np.concatenate([np.zeros(0, np.int64), *rows["features"]]).astype(np.int64).reshape(-1, len(_FEATURES))
    return fit_tagger(features, np.repeat(np.arange(len(rows)), [len(x) for x in rows["tags"]]), tags)


def text_spans(texts: pa.Array, tagger: SecretTagger) -> list[list[tuple[str, int, int]]]:
    """Spans of patterns and of the tagger for each text, by start; a learned span never overlaps one of a pattern."""
    out = []
    for top, bottom, data, offsets in slices(texts, SLICE_BYTES):
        out += [pattern_spans(text or "") for text in texts[top:bottom].to_pylist()]
        found = stretches(data, offsets)
        tags = tagger.tags(found)
        begin = np.flatnonzero(tags == BEGIN)
        for i in begin.tolist():
            last = i
            while last + 1 < len(tags) and tags[last + 1] == INSIDE and found.stretch[last + 1] == found.stretch[i]:
                last += 1
            first = offsets[found.row[i]]
            start = len(data[first : found.start[i]].tobytes().decode())
            end = start + len(data[found.start[i] : found.end[last]].tobytes().decode())
            spans = out[top + found.row[i]]
            if all(end <= a or b <= start for _, a, b in spans):
                spans.append((LEARNED, start, end))
    order = {kind: i for i, kind in enumerate((*PATTERNS, LEARNED))}
    return [sorted(spans, key=lambda s: (s[1], order[s[0]])) for spans in out]


def secret_spans(text: str, tagger: SecretTagger) -> Column:
    """Array of kind, start and end of every secret in a text column; null texts have none."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found] for found in text_spans(texts, tagger)],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
    return spans(text)


def _masked(text: str | None, spans: list[tuple[str, int, int]], mask: str) -> str | None:
    at, kept = 0, []
    for _, start, end in spans:
        if end > at:
            kept += [text[at : max(at, start)], mask if start >= at else ""]
            at = end
    return "".join([*kept, text[at:]]) if kept else text


def masked_texts(texts: pa.Array, tagger: SecretTagger, mask: str) -> pa.Array:
    """The texts with every secret replaced; few of them are Python strings at a time."""
    parts = [texts[first:last] for first, last, *_ in slices(texts, SLICE_BYTES)]
    return pa.concat_arrays([pa.array([], pa.string()), *(
        pa.array([_masked(*found, mask) for found in zip(part.to_pylist(), text_spans(part, tagger))], pa.string()) for part in parts)])


def mask_secrets(documents: DataFrame, *, text: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """The documents with every secret replaced by `mask`; texts without one stay as they are.

    Secrets are found and replaced in one step, so each text goes to Python and back once.
    """
    tagger = learn_tagger(documents, text=text, **options)

    @F.arrow_udf(StringType())
    def hidden(texts: pa.Array) -> pa.Array:
        return masked_texts(texts, tagger, mask)
    return documents.withColumn(text, hidden(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each pattern, a digest of these, and all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans("text", learn_tagger(documents)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(F.filter("found", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
