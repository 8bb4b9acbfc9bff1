"""Product-limit survival against a hand-worked example and a plain loop."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import table_dir
from wearline.jobs import trucks
from wearline.jobs.tables import load
from wearline.operators.survival import product_limit


def test_ties_and_censored_studies_by_hand(spark):
    # six assets: events at 2 (two of them) and 5, one study ends at 2 without the event, others at 4 and 7
    rows = [("a", 2.0, True), ("a", 2.0, True), ("a", 2.0, False), ("a", 4.0, False), ("a", 5.0, True), ("a", 7.0, False),
            ("b", 3.0, False), (None, 1.0, True), ("a", None, True), ("a", float("nan"), True), ("c", 1.0, True)]
    got = product_limit(spark.createDataFrame(rows, "g string, t double, e boolean"), ["g"], time="t", event="e").collect()
    assert sorted(tuple(r)[:4] for r in got) == [("a", 2.0, 6, 2), ("a", 5.0, 2, 1), ("c", 1.0, 1, 1)]
    assert {(r.g, r.time): r.survival for r in got} == pytest.approx({("a", 2.0): 4 / 6, ("a", 5.0): 4 / 6 / 2, ("c", 1.0): 0.0})


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_survival_by_specification_equals_a_plain_loop(spark, data_root, tables):
    folder = table_dir(data_root, tables)
    studies = {r.vehicle_id: (r.length_of_study_time_step, r.in_study_repair == 1) for r in load(spark, folder, "truck_tte").collect()}
    groups = defaultdict(list)
    for r in load(spark, folder, "truck_specs").distinct().collect():
        t, repaired = studies.get(r.vehicle_id, (None, False))
        for i in range(8):
            if t is not None and t == t and r[f"spec_{i}"] is not None:
                groups[f"spec_{i}", r[f"spec_{i}"]].append((t, repaired))
    want = {}
    for key, found in groups.items():
        survival = 1.0
        for t in sorted({t for t, repaired in found if repaired}):
            at_risk, repairs = sum(x >= t for x, _ in found), sum(x == t and repaired for x, repaired in found)
            survival *= 1 - repairs / at_risk
            want[*key, t] = (at_risk, repairs, pytest.approx(survival, abs=1e-12))
    got = trucks.truck_survival_by_spec(spark, folder).collect()
    assert {(r.spec, r.category, r.time): (r.at_risk, r.repairs, r.survival) for r in got} == want and len(got) == len(want) > 0
