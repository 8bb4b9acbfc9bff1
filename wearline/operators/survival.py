"""Survival over time from studies that did not all end in the event (the product-limit estimate)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME_CUTS = 200


def _part(time: str, cuts: Sequence[float]) -> Column:
    """The stretch of time, from 0, that a value lies in: how many cuts are below it."""
    return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda cut: cut < F.col(time)))


def product_limit(studies: DataFrame, by: Sequence[str], *, time: str, event: str) -> DataFrame:
    """Per group and event time: at_risk, events, and survival, the share still without the event after that time.

    `studies` has one row per asset: how long it was watched, and whether the watch ended in the event.  An asset whose
    watch ended otherwise counts as at risk up to and at its last time.  Each event time multiplies survival by the
    share of those at risk that got through it.  Rows without a time or a group value are left out.

    Totals run over time within each group.  A group may hold most rows, so time is cut into stretches of about equal
    size: running totals within a stretch start from the totals of the stretches around it.
    """
    by = list(by)
    known = studies.where(F.col(time).isNotNull() & ~F.isnan(time)).dropna(subset=by)
    cuts = known.agg(F.percentile_approx(F.col(time).cast("double"), [k / TIME_CUTS for k in range(1, TIME_CUTS)], 10_000)).first()[0] or []
    counts = known.groupBy(*by, F.col(time).alias("time")).agg(F.count("*").alias("ended"), F.count_if(F.col(event)).alias("events")) \
        .withColumn("part", _part("time", sorted(set(cuts))))
    within, parts = Window.partitionBy(*by, "part"), Window.partitionBy(*by)
    later = counts.groupBy(*by, "part").agg(F.sum("ended").alias("n")) \
        .withColumn("later", F.sum("n").over(parts.orderBy(F.desc("part"))) - F.col("n")).drop("n")
    at_risk = F.col("later") + F.sum("ended").over(within.orderBy(F.desc("time")))
    passed = counts.join(later, [*by, "part"]).withColumn("at_risk", at_risk).where("events > 0") \
        .withColumn("through", 1 - F.col("events") / F.col("at_risk"))
    earlier = passed.groupBy(*by, "part").agg(F.product("through").alias("p")).withColumn(
        "before", F.coalesce(F.product("p").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))).drop("p")
    survival = F.col("before") * F.product("through").over(within.orderBy("time"))
    return passed.join(earlier, [*by, "part"]).select(*by, "time", "at_risk", "events", survival.alias("survival"))
