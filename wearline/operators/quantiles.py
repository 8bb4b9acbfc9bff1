"""Exact quantiles of many columns without gathering any column in one task.

Spark's exact ``percentile`` aggregate keeps every value of a group in one
buffer, so a global median of a large column runs in one task's memory.
Here each wanted rank is found by narrowing an open range of values:

1. sketch the range with a mergeable quantile sketch, and take two cuts from
   it that should enclose the rank;
2. count the rows below, at, between and above the cuts.  The rank lies in one
   of these five parts.  If that is a cut, the value is found, however often it
   repeats; otherwise the part is the next range, without its boundaries;
3. once a range holds at most ``window_rows`` rows, order its distinct values
   and read the rank off their running counts.

The counts are exact, so the result does not depend on the sketch's error; a
range shrinks to about a three-hundredth each time.  The unpivoted values are
written to the shared folder once, so the plan that produces the input runs
once and a lost executor costs no more than its own tasks.

Quantiles use linear interpolation between the order statistics at
positions ``floor((n - 1) q)`` and ``ceil((n - 1) q)``; the median is the
middle value, or the mean of the two middle ones.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.cleaning import nan_to_null
from wearline.sources.writers import output_dir, write_table

GRID = 1000
SKETCH_ACCURACY = 40_000
WINDOW_ROWS = 20_000


@dataclass
class RankSearch:
    """One wanted rank of a column: the open range that still holds it, its rows, and the rank within it."""

    column: str
    wanted: int
    rank: int
    rows: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def narrow(self, cuts: tuple[float, float], sizes: Sequence[int]) -> None:
        """Go on in the part that holds the rank; ``sizes`` are the rows below, at, between, at and above the cuts."""
        parts = [(self.low, cuts[0]), cuts[0], cuts, cuts[1], (cuts[1], self.high)]
        for part, size in zip(parts, sizes):
            if self.rank < size:
                break
            self.rank -= size
        self.rows = size
        if isinstance(part, tuple):
            self.low, self.high = part
        else:
            self.value = part


def _values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, v): every value of every column, NaN read as missing; written once."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         nan_to_null(F.col(c).cast("double")).alias("v")) for c in cols]))
    rows = df.select(pairs.alias("p")).select("p.column_name", "p.v")
    return write_table(rows, os.path.join(output_dir(df.sparkSession, "quantiles"), "values"))


def _in_ranges(values: DataFrame, searches: Sequence[RankSearch], cuts: Sequence[tuple[float, float]] | None = None) -> DataFrame:
    """The values inside each search's range, with the number of the search, its rank and its cuts."""
    cuts = cuts or [(None, None)] * len(searches)
    rows = [(s.column, i, s.rank, s.low, s.high, *c) for i, (s, c) in enumerate(zip(searches, cuts))]
    ranges = values.sparkSession.createDataFrame(
        rows, "column_name string, search int, rank long, low double, high double, a double, b double")
    inside = (F.col("low").isNull() | (F.col("v") > F.col("low"))) & (F.col("high").isNull() | (F.col("v") < F.col("high")))
    return values.where("v is not null").join(F.broadcast(ranges), "column_name").where(inside)


def narrowed_searches(values: DataFrame, searches: list[RankSearch], window_rows: int) -> None:
    """Shrink every range to ``window_rows`` rows at most, or find its value."""
    grid = [k / GRID for k in range(GRID + 1)]
    while wide := [s for s in searches if s.value is None and s.rows > window_rows]:
        ranges = {(s.column, s.low, s.high): s for s in wide}  # ranks that share a range share its sketch
        sketched = _in_ranges(values, list(ranges.values())).groupBy("search").agg(F.percentile_approx("v", grid, SKETCH_ACCURACY).alias("g"))
        found = {r["search"]: r["g"] for r in sketched.collect()}
        sketches = {key: found[i] for i, key in enumerate(ranges)}
        cuts = []
        for s in wide:
            points, cell = sketches[s.column, s.low, s.high], s.rank * GRID // s.rows
            cuts.append((points[max(0, cell - 1)], points[min(GRID, cell + 2)]))
        v, a, b = F.col("v"), F.col("a"), F.col("b")
        parts = [v < a, v == a, (v > a) & (v < b), (v == b) & (b > a), v > b]
        counted = _in_ranges(values, wide, cuts).groupBy("search").agg(*[F.count_if(p).alias(f"n{i}") for i, p in enumerate(parts)])
        for r in counted.collect():
            wide[r["search"]].narrow(cuts[r["search"]], r[1:])


def _order_statistics(values: DataFrame, counts: dict[str, int], ranks: dict[str, set[int]], window_rows: int) -> dict[tuple[str, int], float]:
    """The value at each wanted rank (from 0) of each column."""
    searches = [RankSearch(c, r, r, counts[c]) for c, wanted in ranks.items() for r in sorted(wanted)]
    narrowed_searches(values, searches, window_rows)
    if left := [s for s in searches if s.value is None]:
        distinct = _in_ranges(values, left).groupBy("search", "rank", "v").agg(F.count("*").alias("k"))
        until = F.sum("k").over(Window.partitionBy("search").orderBy("v"))
        hits = distinct.withColumn("until", until).where((F.col("rank") < F.col("until")) & (F.col("rank") >= F.col("until") - F.col("k")))
        for r in hits.collect():
            left[r["search"]].value = r["v"]
    return {(s.column, s.wanted): s.value for s in searches}


def _counts(values: DataFrame) -> dict[str, tuple[int, int]]:
    """Values and rows of each column that has a value."""
    counted = values.groupBy("column_name").agg(F.count("v").alias("n"), F.count("*").alias("rows")).where("n > 0")
    return {r["column_name"]: (r["n"], r["rows"]) for r in counted.collect()}


def _ends(n: int, q: float) -> tuple[int, int]:
    return math.floor((n - 1) * q), math.ceil((n - 1) * q)


def _between(low: float, high: float, n: int, q: float) -> float:
    return low if low == high else low + ((n - 1) * q - math.floor((n - 1) * q)) * (high - low)


def _exact(df: DataFrame, cols: list[str], probs: list[float], window_rows: int) -> dict[str, tuple[int, list[float]]]:
    """Count and quantiles of each column that has a value."""
    if not cols:
        return {}
    values = _values(df, cols)
    counts = {c: n for c, (n, _) in _counts(values).items()}
    at = _order_statistics(values, counts, {c: {r for q in probs for r in _ends(n, q)} for c, n in counts.items()}, window_rows)
    return {c: (n, [_between(*(at[c, r] for r in _ends(n, q)), n, q) for q in probs]) for c, n in counts.items()}


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], *,
                    window_rows: int = WINDOW_ROWS) -> dict[str, list[float] | None]:
    """Per column, the exact quantiles at ``probs`` of its non-missing values (None if it has none)."""
    found = _exact(df, list(cols), list(probs), window_rows)
    return {c: found[c][1] if c in found else None for c in cols}


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(column_name, n, q): exact quantiles as a small table, one row per column with a value."""
    found = _exact(df, list(cols), list(probs), WINDOW_ROWS)
    return df.sparkSession.createDataFrame([(c, *found[c]) for c in cols if c in found], "column_name string, n long, q array<double>")


def filled_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], *,
                     window_rows: int = WINDOW_ROWS) -> dict[str, tuple[float, list[float]]]:
    """Per column with a value: its median, and its quantiles once every gap holds that median.

    Filling only puts copies of the median into the middle of the order, so
    ranks beyond them are ranks of the unfilled column, shifted, and one search serves both.
    """
    if not cols:
        return {}
    values = _values(df, cols)
    counts = _counts(values)

    def unfilled(n: int, rows: int, rank: int) -> int | None:
        """The rank before filling, None for a filled row."""
        middle = (n + 1) // 2
        return rank if rank < middle else None if rank < middle + rows - n else rank - rows + n

    ranks = {c: {*_ends(n, 0.5), *(r for q in probs for end in _ends(rows, q) if (r := unfilled(n, rows, end)) is not None)} for c, (n, rows) in counts.items()}
    at = _order_statistics(values, {c: n for c, (n, _) in counts.items()}, ranks, window_rows)
    out = {}
    for c, (n, rows) in counts.items():
        median = _between(*(at[c, r] for r in _ends(n, 0.5)), n, 0.5)
        ends = lambda q: (median if (r := unfilled(n, rows, end)) is None else at[c, r] for end in _ends(rows, q))
        out[c] = median, [_between(*ends(q), rows, q) for q in probs]
    return out


#: What may fill the gaps of a numeric column.
FILLS = ("median", "mean", "most_frequent")


def _fill_values(values: DataFrame, counts: dict[str, tuple[int, int]], strategy: str, window_rows: int) -> dict[str, float]:
    """The value that fills each column's gaps; of equally frequent values the smallest."""
    present = values.where("v is not null")
    if strategy == "median":
        at = _order_statistics(values, {c: n for c, (n, _) in counts.items()}, {c: set(_ends(n, 0.5)) for c, (n, _) in counts.items()}, window_rows)
        return {c: _between(*(at[c, r] for r in _ends(n, 0.5)), n, 0.5) for c, (n, _) in counts.items()}
    if strategy == "mean":
        found = present.groupBy("column_name").agg(F.avg("v"))
    else:
        repeats = present.groupBy("column_name", "v").agg(F.count("*").alias("k"))
        found = repeats.groupBy("column_name").agg(F.min_by("v", F.struct(-F.col("k"), "v")))
    return dict(tuple(r) for r in found.collect())


def quantiles_after_fill(df: DataFrame, cols: Sequence[str], strategies: Sequence[str], probs: Sequence[float], *,
                         window_rows: int = WINDOW_ROWS) -> dict[tuple[str, str], tuple[float, list[float]]]:
    """Per (strategy, column with a value): the fill value, and the column's quantiles once every gap holds it.

    Filling puts copies of one value behind all smaller ones.  So with the number of those, every rank of the filled
    column is a rank of the unfilled one, and one search serves all strategies.
    """
    if not cols:
        return {}
    values = _values(df, cols)
    counts = _counts(values)
    fills = {(s, c): float(v) for s in strategies for c, v in _fill_values(values, counts, s, window_rows).items()}
    if not fills:
        return {}
    given = df.sparkSession.createDataFrame([(s, c, v) for (s, c), v in fills.items()], "strategy string, column_name string, fill double")
    smaller = values.join(F.broadcast(given), "column_name").groupBy("strategy", "column_name").agg(F.count_if(F.col("v") < F.col("fill")))
    below = {(r[0], r[1]): r[2] for r in smaller.collect()}

    def unfilled(key: tuple[str, str], rank: int) -> int | None:
        """The rank before filling, None for a filled row."""
        n, rows = counts[key[1]]
        return rank if rank < below[key] else None if rank < below[key] + rows - n else rank - rows + n

    ends = {key: [end for q in probs for end in _ends(counts[key[1]][1], q)] for key in fills}
    ranks = {c: {r for key in fills if key[1] == c for end in ends[key] if (r := unfilled(key, end)) is not None} for c in counts}
    at = _order_statistics(values, {c: n for c, (n, _) in counts.items()}, ranks, window_rows)
    out = {}
    for key, fill in fills.items():
        found = [fill if (r := unfilled(key, end)) is None else at[key[1], r] for end in ends[key]]
        out[key] = fill, [_between(low, high, counts[key[1]][1], q) for q, low, high in zip(probs, found[::2], found[1::2])]
    return out
