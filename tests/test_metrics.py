"""Evaluation metrics against a plain Python computation on seeded random pairs."""

from __future__ import annotations

import random

import pytest

from wearline.metrics.evaluation import classification_report, confusion_matrix, pair_costs, run_summary
from wearline.profiles import DRIVES, TRUCKS


def _pairs(seed: int, n: int, k: int):
    """Made-up prediction pairs, seeded."""
    rnd = random.Random(seed)
    rows = []
    for run in ("a", "b"):
        for i in range(n):
            t = rnd.randrange(k)
            p = t if rnd.random() < 0.5 else rnd.randrange(k - 1)
            rows.append((run, i, t, p))
    return rows


def _brute(rows, matrix):
    out = {}
    for run in sorted({r[0] for r in rows}):
        ps = [(t, p) for rr, _, t, p in rows if rr == run]
        classes = sorted({t for t, _ in ps} | {p for _, p in ps})
        f1 = {}
        for c in classes:
            tp = sum(1 for t, p in ps if t == c and p == c)
            sup = sum(1 for t, _ in ps if t == c)
            pred = sum(1 for _, p in ps if p == c)
            f1[c] = 2 * tp / (sup + pred) if sup + pred else 0.0
        sup = {c: sum(1 for t, _ in ps if t == c) for c in classes}
        out[run] = dict(pairs=len(ps), correct=sum(t == p for t, p in ps),
                        macro_f1=sum(f1.values()) / len(classes),
                        weighted_f1=sum(f1[c] * sup[c] for c in classes) / len(ps),
                        total_cost=sum(matrix[t][p] for t, p in ps), classes=classes)
    return out


@pytest.mark.parametrize("profile", [TRUCKS, DRIVES])
def test_run_summary_matches_brute_force(spark, profile):
    rows = _pairs(7, 300, profile.n_classes)
    df = spark.createDataFrame(rows, "run string, id bigint, true_label int, predicted int")
    got = {r.run: r for r in run_summary(df, profile.cost_matrix).collect()}
    want = _brute(rows, profile.cost_matrix)
    for run, w in want.items():
        g = got[run]
        assert g.pairs == w["pairs"] and g.correct == w["correct"] and g.total_cost == w["total_cost"]
        assert g.accuracy == pytest.approx(w["correct"] / w["pairs"])
        assert g.macro_f1 == pytest.approx(w["macro_f1"])
        assert g.weighted_f1 == pytest.approx(w["weighted_f1"])


def test_confusion_matrix_covers_the_class_union_with_zeros(spark):
    rows = [("a", 1, 0, 0), ("a", 2, 4, 0), ("a", 3, 4, 4), ("b", 1, 2, 2)]
    df = spark.createDataFrame(rows, "run string, id bigint, true_label int, predicted int")
    cells = {(r.run, r.true_label, r.predicted): r["count"] for r in confusion_matrix(df, TRUCKS.cost_matrix).collect()}
    assert cells == {("a", 0, 0): 1, ("a", 0, 4): 0, ("a", 4, 0): 1, ("a", 4, 4): 1, ("b", 2, 2): 1}


def test_classification_report_ratios_are_zero_on_empty_denominators(spark):
    rows = [("a", 1, 0, 1), ("a", 2, 1, 1)]
    df = spark.createDataFrame(rows, "run string, id bigint, true_label int, predicted int")
    rep = {r.entry: r for r in classification_report(df, TRUCKS.cost_matrix).collect()}
    assert rep["0"].precision == 0.0 and rep["0"].recall == 0.0 and rep["0"].f1 == 0.0
    assert rep["1"].precision == 0.5 and rep["1"].recall == 1.0
    assert rep["macro avg"].support == 2 and rep["weighted avg"].support == 2


def test_class_outside_the_cost_matrix_fails(spark):
    df = spark.createDataFrame([("a", 1, 0, 7)], "run string, id bigint, true_label int, predicted int")
    with pytest.raises(Exception):
        pair_costs(df, TRUCKS.cost_matrix).collect()
