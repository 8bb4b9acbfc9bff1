"""Removal of repeated byte strings against a set of all windows, on made-up texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from wearline.llm.suffix_dedup import _suffix_finder, without_repeated_bytes


def _expected(rows, window):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        inside = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                inside[i : i + window] = [True] * window
        spans = sum(x and not (i and inside[i - 1]) for i, x in enumerate(inside))
        out.append((doc, len(t), sum(inside), spans, bytes(b for b, x in zip(t, inside) if not x)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passage, base = text(900), text(1500)
    texts = [None, "", "short", "a" * 900, "ab" * 500, "a" * 199, passage * 3, text(20_000)]
    texts += [text(rng.randrange(300)) + passage[rng.randrange(400) :] + text(rng.randrange(300)) for _ in range(12)]
    for edits in range(8):  # near copies, some of them twice
        near = list(base)
        for _ in range(edits):
            near[rng.randrange(len(near))] = "x"
        texts += ["".join(near)] * (1 + edits % 2)
    texts += [passage[:200] + text(50), passage[:199] + "!" + text(50), text(600)]
    return list(enumerate(texts)) + [(None, base), (3, base), (3, base), (None, None)]


@pytest.mark.parametrize("window, bucket_rows", [(200, 1_000_000), (200, 20), (400, 50)])
def test_removal_equals_a_count_of_all_windows(spark, rows, window, bucket_rows):
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, first int, words string").repartition(3)
    got = without_repeated_bytes(frame, window=window, bucket_rows=bucket_rows).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == _expected(rows, window)


def test_memory_of_a_task_does_not_follow_its_batch():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"id": range(1000), "version": [0] * 1000, "words": texts})
    list(_suffix_finder(400)(iter([batch])))  # tables that are made once
    tracemalloc.start()
    for _ in _suffix_finder(400)(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_no_texts_no_rows(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
