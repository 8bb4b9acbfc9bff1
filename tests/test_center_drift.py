"""The drift of the histogram centre where one truck's history is long enough to be split."""

from __future__ import annotations

from wearline.jobs.trucks import histogram_center_drift


def test_drift_of_a_split_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wearline.operators.rolling.MIN_GROUP_ROWS", 100)
    bins = [f"sensor_167_{i}" for i in range(10)]
    rows = [(1, float(t), *(float(i == t * t % 10) for i in range(10)), "train") for t in range(600)] + [(2, 0.0, *[1.0] * 10, "train")]
    schema = "vehicle_id long, time_step double, " + ", ".join(f"{b} double" for b in bins) + ", split string"
    spark.createDataFrame(rows + rows[:50], schema).write.parquet(str(tmp_path / "truck_readouts.parquet"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in histogram_center_drift(spark, str(tmp_path)).collect()}
    center = [float(t * t % 10) for t in range(600)]
    assert got == {(2, 0.0): (4.5, None)} | {(1, float(t)): (center[t], center[t] - center[t - 1] if t else None) for t in range(600)}
