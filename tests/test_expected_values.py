"""Panel operators on small made-up tables, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from wearline.functions.classes import censored_life, life_class
from wearline.functions.histogram import histogram_center
from wearline.operators import joins, ordering, outcomes, quality
from wearline.operators.keys import from_canonical, to_canonical
from wearline.profiles import DRIVES, TRUCKS

NAN, INF = float("nan"), float("inf")


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.fixture(scope="module")
def days(spark):
    """Drive a fails twice, b never, c on its last day but one; d has a row that fails and one that doesn't for one day."""
    rows = [("a", 1, 0), ("a", 3, 1), ("a", 5, 1), ("a", 5, 1), ("a", 8, 0), ("b", 2, 0), ("b", 9, None), ("c", 6, 1), ("c", 7, 0), ("d", 4, 0), ("d", 4, 1)]
    return spark.createDataFrame([(a, date(2024, 1, d), f) for a, d, f in rows], "Asset_ID string, time date, failure int")


def test_failures_count_once_a_day_and_the_latest_is_the_anchor(days):
    assert sorted(_rows(outcomes.failure_events(days, ["failure"]))) == [
        ("a", date(2024, 1, 3)), ("a", date(2024, 1, 5)), ("c", date(2024, 1, 6)), ("d", date(2024, 1, 4))]
    assert sorted(_rows(outcomes.last_failure(days, ["failure"]))) == [
        ("a", date(2024, 1, 5), 2), ("c", date(2024, 1, 6), 1), ("d", date(2024, 1, 4), 1)]


def test_days_to_failure_turn_negative_afterwards_and_the_horizon_is_inclusive(days):
    anchors = outcomes.last_failure(days, ["failure"])
    dated = outcomes.attach_failure_date(days.distinct(), anchors)
    left = {(r.Asset_ID, r.time.day): r.days_to_failure for r in dated.collect()}
    assert left == {("a", 1): 4, ("a", 3): 2, ("a", 5): 0, ("a", 8): -3, ("b", 2): None, ("b", 9): None, ("c", 6): 0, ("c", 7): -1, ("d", 4): 0}
    near = {(r.Asset_ID, r.time.day) for r in outcomes.horizon_filter(dated, 2).collect()}
    assert near == {("a", 3), ("a", 5), ("c", 6), ("d", 4)}
    assert {r.Asset_ID for r in joins.failed_assets_only(days, anchors).collect()} == {"a", "c", "d"}


def test_days_between_timestamps_are_whole_elapsed_days(spark):
    t = spark.sql("select timestamp'2024-01-03 11:00:00' later, timestamp'2024-01-01 12:00:00' earlier")
    kind = t.schema["later"].dataType
    assert _rows(t.select(outcomes.days_between(F.col("later"), F.col("earlier"), kind), outcomes.days_between(F.col("earlier"), F.col("later"), kind))) == [(1, -2)]


def test_only_a_repair_ends_a_life(spark):
    t = spark.createDataFrame([(0, 100.0, 90.0, 1), (1, 100.0, 120.0, 1), (2, 100.0, 90.0, 0), (3, NAN, 90.0, 1), (4, None, 90.0, 1), (5, 100.0, 90.0, None)],
                              "k int, stop double, t double, repaired int")
    assert [r[0] for r in t.orderBy("k").select(censored_life("stop", "t", "repaired")).collect()] == [10.0, 0.0, None, None, None, None]


@pytest.mark.parametrize("profile, lives", [
    (TRUCKS, {-INF: 0, -1.0: 4, 0.0: 4, 6.0: 4, 6.5: 3, 12.0: 3, 12.5: 2, 24.0: 2, 24.5: 1, 48.0: 1, 48.5: 0, None: 0, NAN: 0, INF: 0}),
    (DRIVES, {-INF: 0, -1.0: 2, 0.0: 2, 10.0: 2, 10.5: 1, 20.0: 1, 20.5: 0, None: 0, NAN: 0}),
])
def test_bounds_of_risk_classes_are_inclusive(spark, profile, lives):
    t = spark.createDataFrame(list(enumerate(lives)), "k int, life double").orderBy("k")
    assert [r[0] for r in t.select(life_class("life", profile.class_bounds, profile.default_class)).collect()] == list(lives.values())


def test_histogram_centre_needs_mass_and_counts_missing_bins_as_empty(spark):
    t = spark.createDataFrame([(0, 1.0, 1.0, 2.0), (1, None, NAN, 3.0), (2, 0.0, 0.0, 0.0), (3, None, None, None), (4, 5.0, 0.0, 0.0)], "k int, a double, b double, c double")
    assert [r[0] for r in t.orderBy("k").select(histogram_center(["a", "b", "c"])).collect()] == [1.25, 2.0, None, None, 0.0]


def test_key_names_change_there_and_back(spark):
    raw = spark.createDataFrame([(7, 1.5, 2.0)], f"{TRUCKS.asset_col} bigint, {TRUCKS.time_col} double, x double")
    named = to_canonical(raw, TRUCKS)
    assert named.columns == ["Asset_ID", "time", "x"] and to_canonical(named, TRUCKS).columns == named.columns
    assert from_canonical(named, TRUCKS).columns == raw.columns
    for wrong in (raw.withColumnRenamed(TRUCKS.time_col, "time"), raw.drop(TRUCKS.time_col)):
        with pytest.raises(ValueError):
            to_canonical(wrong, TRUCKS)
    with pytest.raises(ValueError):
        from_canonical(raw, TRUCKS)


def test_static_tables_attach_once_and_drop_unknown_assets(spark):
    panel = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 1.0), (None, 1.0)], "Asset_ID bigint, time double")
    specs = spark.createDataFrame([(1, "Cat0", 5), (1, "Cat0", 5), (3, "Cat1", 6), (None, "Cat2", 7)], "vehicle_id bigint, Spec_0 string, spec_1 int")
    assert sorted(_rows(joins.join_specifications(panel, specs))) == [(1, 1.0, 5), (1, 2.0, 5)]
    assert sorted(_rows(joins.join_specifications(panel, specs, ["Spec_0"]))) == [(1, 1.0, "Cat0"), (1, 2.0, "Cat0")]
    studies = spark.createDataFrame([(2, 40.0, 1), (2, 40.0, 1)], "vehicle_id bigint, length_of_study_time_step double, in_study_repair int")
    assert _rows(joins.join_time_to_event(panel, studies)) == [(2, 1.0, 40.0, 1)]
    with pytest.raises(ValueError):
        joins.join_specifications(panel.withColumn("spec_1", F.lit(0)), specs)


def test_label_column_is_the_named_one_or_the_last(spark):
    named = spark.createDataFrame([(1, 3.0, 9), (1, 3.0, 9)], "vehicle_id bigint, class_label double, other int")
    assert _rows(joins.resolve_labels(named)) == [(1, 3)]
    assert joins.label_column(named.drop("class_label")) == "other"
    with pytest.raises(ValueError):
        joins.label_column(named.select("vehicle_id"))


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.createDataFrame([(2, 5.0, "x", NAN, None), (1, None, "x", None, None), (1, 3.0, None, NAN, None), (1, 3.0, None, NAN, None)],
                                 "Asset_ID bigint, time double, kind string, void double, none string")


def test_profiles_count_observed_values_and_find_empty_columns(mixed):
    assert [tuple(r) for r in quality.table_profile(mixed).orderBy("position").collect()] == [
        (1, "Asset_ID", "bigint", 4, 4), (2, "time", "double", 4, 3), (3, "kind", "string", 4, 2), (4, "void", "double", 4, 0), (5, "none", "string", 4, 0)]
    assert quality.empty_columns(mixed, mixed.columns) == ["void", "none"]
    assert [r[0] for r in quality.empty_columns_frame(mixed, mixed.columns).collect()] == ["void", "none"]
    train, other = quality.drop_empty_columns(mixed, mixed.select("void", "kind"))
    assert train.columns == ["Asset_ID", "time", "kind"] and other.columns == ["kind"]


def test_columns_are_told_apart_by_type(mixed):
    assert quality.column_roles(mixed, ["Asset_ID"]) == (["time", "void"], ["kind", "none"])
    assert quality.auto_rolling_columns(mixed, ["time"]) == ["Asset_ID", "void"]
    assert quality.auto_rolling_columns(mixed, [], 1) == ["Asset_ID"]


def test_keys_lengths_and_labels_are_counted(mixed):
    assert _rows(quality.key_uniqueness(mixed, "t", "Asset_ID")) == [("t", "Asset_ID", 4, 2, 3, False, False)]
    assert sorted(_rows(quality.sequence_lengths(mixed))) == [(1, 3, 3.0, 3.0), (2, 1, 5.0, 5.0)]
    assert _rows(quality.label_distribution(mixed, "Asset_ID")) == [(1, 3, 0.75), (2, 1, 0.25)]


def test_panels_sort_by_asset_and_time_with_unknown_times_last(mixed):
    keys = mixed.select("Asset_ID", "time")
    assert _rows(ordering.sort_panel(keys)) == [(1, 3.0), (1, 3.0), (1, None), (2, 5.0)]
    assert _rows(ordering.head_rows(keys, 3)) == [(1, 3.0), (1, 3.0), (1, None)]
