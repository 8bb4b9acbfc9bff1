"""Shared fixtures: one local Spark session, the test tables and row-set comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = ("truck_readouts", "truck_specs", "truck_tte", "truck_labels", "truck_predictions",
                "drive_days", "drive_ids", "drive_labels", "drive_predictions")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="wearline-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_root: str, name: str) -> str:
    """sf0.001 / sf0.01 / sf0.1 live under the data root; the odd copy sits beside them."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FLEET_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if type(v).__name__ in ("date", "Timestamp") else str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: DataFrame | pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = df.toPandas() if isinstance(df, DataFrame) else df
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v) if not isinstance(v, (int, float)) else v)
                                           for v in r if not isinstance(v, tuple)))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(got: DataFrame | pd.DataFrame, want: DataFrame | pd.DataFrame, key: list[str],
                     rel: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a relative tolerance, rows matched by key."""
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    ki = [cols.index(k) for k in key]
    gk = {tuple(r[i] for i in ki): r for r in g}
    assert len(gk) == len(g), "key repeats in result"
    for r in w:
        k = tuple(r[i] for i in ki)
        assert k in gk, f"missing key {k}"
        for c, a, b in zip(cols, gk[k], r):
            assert _close(a, b, rel), f"{c} at {k}: {a!r} != {b!r}"
