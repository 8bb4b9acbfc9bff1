"""Ranked search against scores computed one by one, on made-up texts with ties, repeats and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wearline.llm.lexical_search import best_documents


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, queries, best):
    docs = [(i, Counter(_terms(t))) for i, t in documents if i is not None and _terms(t)]
    count, words = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(term for _, c in docs for term in c)
    texts = {}
    for q, t in dict.fromkeys(queries):
        texts.setdefault(q, []).extend(_terms(t))
    out = []
    for q, terms in texts.items():
        scored = []
        for doc, c in docs:
            norm = 75 + 25 * sum(c.values()) * count // words
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t in terms if c[t])
            scored += [(-score, doc)] if score > 0 else []
        out += [(q, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Über", "x1", "THE", "the"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(rng.choice([0, 1, 3, 20, 200]))) for i in range(300)] + [(300, text(60_000)), (301, None), (302, ""), (303, "-- !"), (None, "w1 w2")]
    documents += [(400 + i, "w50 w51 same") for i in range(30)] + [(7, "w50 w51 same")] * 2
    queries = [(i, text(rng.choice([1, 5, 40]))) for i in range(25)] + [(30, None), (31, "unknown"), (32, "w50 w51 w51"), (32, "w50 w51 w51"), (32, "x1")]
    return documents, queries


@pytest.mark.parametrize("best, index_bytes", [(20, 32 << 20), (3, 300)])
def test_ranks_equal_scores_computed_one_by_one(spark, tables, best, index_bytes):
    documents, queries = tables
    frame = spark.createDataFrame([(i, t, "a", "b", 1) for i, t in documents], "doc_id long, text string, id string, query string, n int").repartition(5)
    got = best_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), best=best, index_bytes=index_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(documents, queries, best)


def test_empty_tables_rank_nothing(spark, tables):
    documents, queries = (spark.createDataFrame(rows, schema) for rows, schema in zip(tables, ("doc_id long, text string", "item_id long, text string")))
    assert best_documents(documents.limit(0), queries).count() == 0
    assert best_documents(documents, queries.limit(0)).count() == 0
