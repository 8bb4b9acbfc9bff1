"""Dataset manifests against a plain tree in Python, with groups of one, sixteen, seventeen and many rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from wearline.llm.merkle import delivery_report, manifest, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, delivered string, proof string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(digests):
    """The root of some digests, and the siblings of each on its way there."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for i, members in enumerate(groups):
            low = i - i % 16
            for m in members:
                proofs[m] += digests[low:i] + digests[i + 1 : low + 16]
        groups = [sum(groups[k : k + 16], []) for k in runs]
        digests = [_sha("".join(digests[k : k + 16])) for k in runs]
    return digests[0], proofs


def _expected(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[3]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[0], r[3], r[2], r[4], r[1])))
        trees[s] = _climb([_leaf(r[0], r[3], r[2], r[4], r[1]) for r in sources[s]])
    root, above = _climb([trees[s][0] for s in order])
    return sorted((str(r[0]), _leaf(r[0], r[3], r[2], r[4], r[1]), trees[s][0], root, _sha("".join(trees[s][1][i] + above[k])), r[5] == r[1])
                  for k, s in enumerate(order) for i, r in enumerate(sources[s]))


def _rows(sizes):
    out = []
    for source, n in sizes.items():
        for i in range(n):
            text = [None, "", f"Text {i} é", "x" * 5000][i % 4]
            out.append((len(out) * 7 % 1009, text, None if i % 5 else "en", source, len(text or ""), text if i % 3 else "Other", "p"))
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17, None: 1}, {None: 3, "": 5, "é": 300, "z": 40, "Z": 1}, {f"s{i:03}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = _rows(sizes)
    got = delivery_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == _expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_rows_rows_without_an_id_and_clashing_columns(spark):
    rows = [(5, "a", None, "s", 1, "a", "p")] * 20 + [(None, "b", None, "s", 1, "b", "p"), (None, None, None, "s", 1, None, "p"), (5, "c", None, "s", 1, "c", "p")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = delivery_report(frame).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == _expected(rows)
    kept = manifest(frame.withColumn("leaf", row_digest("text")))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "delivered", "leaf", "subroot", "root", "proof"]


def test_an_empty_table_has_an_empty_manifest(spark):
    assert delivery_report(spark.createDataFrame([], SCHEMA)).collect() == []
