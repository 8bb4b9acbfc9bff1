"""Classes of lowest expected cost: by hand, and for the trucks of the main flow."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.linalg import Vectors

from tests.conftest import table_dir
from wearline.jobs import models, trucks
from wearline.learn.decisions import add_decisions
from wearline.profiles import DRIVES, TRUCKS


def test_an_unlikely_but_costly_failure_raises_the_alarm(spark):
    # drive costs: a missed class 2 costs 15, a false alarm of class 2 costs 3
    given = {1: [0.7, 0.0, 0.3], 2: [0.95, 0.0, 0.05], 3: [0.0, 1.0], 4: [1.0], 5: [0.5, 0.5, 0.0]}
    rows = [(i, Vectors.dense(p)) for i, p in given.items()]
    got = {r.id: r for r in add_decisions(spark.createDataFrame(rows, ["id", "probability"]), DRIVES.cost_matrix).collect()}
    assert {i: (r.likeliest, r.cheapest) for i, r in got.items()} == {1: (0, 2), 2: (0, 0), 3: (1, 1), 4: (0, 0), 5: (0, 1)}
    assert {i: r.expected_cost for i, r in got.items()} == pytest.approx({1: 2.1, 2: 0.75, 3: 0.0, 4: 0.0, 5: 0.5})
    assert got[4].probabilities == [1.0, 0.0, 0.0]


def test_every_evaluation_truck_gets_its_cheapest_class(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    scores = models.truck_cost_aware_scoring(spark, folder)
    rows, given = scores.collect(), trucks.scoring_table(spark, folder).select("Asset_ID", "split", "label").collect()
    assert sorted((r.id, r.split) for r in rows) == sorted((r.Asset_ID, r.split) for r in given)
    for r in rows:
        costs = [sum(p * TRUCKS.cost_matrix[t][k] for t, p in enumerate(r.probabilities)) for k in range(5)]
        assert min(r.probabilities) >= 0 and sum(r.probabilities) == pytest.approx(1)
        assert r.expected_cost == pytest.approx(min(costs)) == pytest.approx(costs[r.label])
        assert r.probabilities[r.likeliest] == max(r.probabilities)
    base = os.path.dirname(scores.inputFiles()[0].rsplit("/", 1)[0])
    costs = {r.run: r for r in spark.read.parquet(f"{base}/validation_costs").collect()}
    truth = {r.Asset_ID: r.label for r in given if r.label is not None}
    for rule in ("label", "likeliest"):
        assert costs[rule].total_cost == sum(TRUCKS.cost_matrix[int(truth[r.id])][r[rule]] for r in rows if r.id in truth)
    written = spark.read.option("header", True).csv(f"{base}/predictions")
    assert written.columns == ["id", "label"]
    assert {(int(r.id), int(r.label)) for r in written.collect()} == {(r.id, r.label) for r in rows if r.split == "test"}
