"""Reference SQL: plain statements of what some jobs return, for checking them.

Each ``sql/<job>.sql`` reads the raw fleet tables by name and states the
job's result in standard SQL with window functions.  The statements are
meant for a small local engine over test tables, not for production runs.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``."""
    return files("wearline.jobs").joinpath("sql", f"{job}.sql").read_text()


def reference_jobs() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in files("wearline.jobs").joinpath("sql").iterdir() if p.name.endswith(".sql"))
