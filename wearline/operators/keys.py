"""Canonical key names: every operator works on ``Asset_ID`` and ``time``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.profiles import FleetProfile

ASSET = "Asset_ID"
TIME = "time"


def to_canonical(df: DataFrame, profile: FleetProfile, *, unit_col: str | None = None,
                 time_col: str | None = None) -> DataFrame:
    """Rename the profile's raw key columns to ``Asset_ID`` and ``time``.

    Accepted layouts, tried in order: already canonical; canonical asset with
    the raw time column; both raw.  Anything else raises ``ValueError``,
    including a raw asset column beside a canonical time.
    """
    unit = unit_col or profile.asset_col
    tcol = time_col or profile.time_col
    cols = df.columns
    if ASSET in cols and TIME in cols:
        return df
    if ASSET in cols and tcol in cols:
        return df.withColumnRenamed(tcol, TIME)
    if unit in cols and tcol in cols and ASSET not in cols and TIME not in cols:
        return df.withColumnsRenamed({unit: ASSET, tcol: TIME})
    raise ValueError(
        f"cannot map columns {cols} to canonical keys: expected {ASSET}/{TIME} or {unit}/{tcol}")


def from_canonical(df: DataFrame, profile: FleetProfile) -> DataFrame:
    """Give canonical rows their profile's raw key names back."""
    missing = [c for c in (ASSET, TIME) if c not in df.columns]
    if missing:
        raise ValueError(f"from_canonical needs {ASSET} and {TIME}; missing {missing}")
    return df.withColumnsRenamed({ASSET: profile.asset_col, TIME: profile.time_col})
