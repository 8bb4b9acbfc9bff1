"""Model flows: a learnable pattern is learned, and every scored asset gets one valid class."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tests.conftest import table_dir
from wearline.jobs import evaluation, models, trucks
from wearline.profiles import TRUCKS


def test_flows_fit_forests_on_no_more_partitions_than_cores(spark, monkeypatch):
    cores, seen = spark.sparkContext.defaultParallelism, []
    rows = spark.createDataFrame([(float(i % 2), "x", i % 2) for i in range(200)], "a double, c string, label int").repartition(3 * cores)
    fit = Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda pipeline, data: seen.append(data.rdd.getNumPartitions()) or fit(pipeline, data))
    models._fit_forest(rows, TRUCKS, ["a"], ["c"], 3, scale=False, max_depth=2)
    assert len(seen) == 1 and seen[0] <= cores


def test_truck_flow_scores_every_test_truck_once(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    preds = models.truck_train_and_score(spark, folder)
    test_ids = trucks.scoring_table(spark, folder).where(F.col("split") == "test").select("Asset_ID")
    assert preds.count() == preds.select("id").distinct().count() == test_ids.count()
    assert preds.where(~F.col("label").between(0, 4)).count() == 0
    assert preds.join(test_ids, preds.id == test_ids.Asset_ID, "left_anti").count() == 0


def test_validation_report_puts_model_beside_all_zero_baseline(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    report = {r.predictor: r for r in models.truck_model_validation_report(spark, folder).collect()}
    zero = evaluation.zero_baseline_evaluation(spark, folder).first()
    assert set(report) == {"model", "all_zero"}
    assert report["all_zero"].total_cost == zero.total_cost and report["all_zero"].trucks == zero.trucks
    assert 0.0 <= report["model"].accuracy <= 1.0 and report["model"].total_cost >= 0


def test_drive_flow_reports_both_evaluation_splits(spark, data_root):
    folder = table_dir(data_root, "sf0.01")
    rows = {r.split: r for r in models.drive_train_and_score(spark, folder).collect()}
    assert set(rows) <= {"val", "test"} and rows
    for r in rows.values():
        assert r.rows > 0 and 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.macro_f1 <= 1.0 and r.total_cost >= 0


def test_parameter_search_chooses_the_lowest_mean_fold_cost(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    rows = models.parameter_search(spark, folder).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: r.mean_fold_cost)
    assert [r for r in rows if r.chosen][0].mean_fold_cost == best.mean_fold_cost
    assert all(r.mean_fold_cost >= 0 for r in rows)


@pytest.mark.parametrize("flow", ["truck_train_and_score", "truck_notebook_forest", "drive_train_and_score", "drive_main_flow_train"])
def test_flows_pass_depth_and_bins_to_their_forest(spark, data_root, monkeypatch, flow):
    class Asked(Exception):
        pass

    def forest(trees, **settings):
        raise Asked(settings["max_depth"], settings["max_bins"])

    monkeypatch.setattr(models, "random_forest", forest)
    with pytest.raises(Asked) as asked:
        getattr(models, flow)(spark, table_dir(data_root, "sf0.001"), max_depth=20, max_bins=128)
    assert asked.value.args == (20, 128)
