"""Streaming snapshots: latest record, failure anchor and trend features per asset.

Files arrive in a folder and are read as a stream in any order, with exact
repeats and late records.  Each micro-batch upserts the changed assets into a
``VersionedTable`` by rules that give the same rows when a batch is repeated;
progress lives in the checkpoint folder, so a stopped query resumes where it
left off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wearline.functions.histogram import histogram_center
from wearline.operators.keys import ASSET, TIME
from wearline.operators.panel import canonical_rows, keep_greatest, value_order
from wearline.operators.rolling import latest_with_trends
from wearline.operators.snapshot import last_readout
from wearline.profiles import FleetProfile
from wearline.streaming.tables import VersionedTable, hadoop_path


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder that part files arrive in, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files, location, _ = hadoop_path(spark, path)
    if files.getFileStatus(location).isFile():  # a stream reads folders, so choose the file in its own
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)


def merge_latest(table: VersionedTable, updates: DataFrame, order_cols: Sequence[str]) -> None:
    """Upsert: per asset keep the newer of the stored row and the update.

    On equal times the greatest row by ``order_cols`` wins, so merging the
    same updates again changes nothing.
    """
    current = table.read()
    both = updates if current is None else current.unionByName(updates.select(*current.columns))
    table.commit(last_readout(both, order_cols))


def merge_batches(table: VersionedTable, first: DataFrame, updates: Sequence[DataFrame],
                  order_cols: Sequence[str]) -> DataFrame:
    """Start ``table`` with the latest row per asset of ``first``, then merge each update.

    Every merge is a new committed version, so a reader never sees a half
    merge, and merging the same batch again leaves the rows unchanged.
    """
    table.commit(last_readout(first, order_cols))
    for batch in updates:
        merge_latest(table, batch, order_cols)
    return table.read()


def replace_rows(table: VersionedTable, updates: DataFrame) -> None:
    """Upsert where the update is authoritative: it replaces the asset's stored row."""
    current = table.read()
    if current is None:
        table.commit(updates)
        return
    kept = current.join(updates.select(ASSET).distinct(), ASSET, "left_anti")
    table.commit(kept.unionByName(updates.select(*current.columns)))


def _run(query_writer, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Start the query: drain what is available, or run every ``interval``."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def latest_record_stream(raw: DataFrame, profile: FleetProfile, table: VersionedTable,
                         checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the latest panel row per asset as records stream in."""
    rows = canonical_rows(raw, profile)
    order = value_order(rows, profile)

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_latest(table, batch, order)

    return _run(rows.writeStream.foreachBatch(upsert), checkpoint, interval)


def failure_anchor_stream(raw: DataFrame, profile: FleetProfile, table: VersionedTable,
                          checkpoint: str, interval: str | None = None,
                          max_lateness: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the set of (asset, day) whose panel row failed.

    The panel's winning row of a day is decided by (model, capacity, failure)
    before any later column, so the state per drive-day is that small prefix;
    each batch re-decides the days it touched.  Without ``max_lateness`` the
    state keeps every day, so any late re-send is handled exactly.  With it
    (for example ``"30 days"``) the record date becomes a watermark: Spark
    drops the state of days older than the newest date minus the lateness,
    and records for such days are ignored when they arrive.
    """
    rows = canonical_rows(raw, profile)
    prefix = [c for c in value_order(rows, profile)]
    prefix = prefix[: prefix.index("failure") + 1]
    winner = F.max(F.struct(*[F.col(c) for c in prefix])).alias("_w")
    if max_lateness is None:
        day = rows.groupBy(ASSET, TIME).agg(winner)
    else:
        if profile.time_kind != "date":
            raise ValueError("max_lateness needs calendar dates as the time column")
        stamped = rows.withColumn("_event", F.col(TIME).cast("timestamp")).withWatermark("_event", max_lateness)
        day = (stamped.groupBy(ASSET, "_event").agg(winner)
               .withColumn(TIME, F.to_date("_event")).drop("_event"))
    day = day.select(ASSET, TIME, (F.col("_w.failure") == 1).alias("failed"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        current = table.read()
        failed = batch.where(F.col("failed")).select(ASSET, TIME)
        if current is None:
            table.commit(failed)
            return
        kept = current.join(batch.select(ASSET, TIME), [ASSET, TIME], "left_anti")
        table.commit(kept.unionByName(failed))

    return _run(day.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, interval)


def anchors_of(failure_days: DataFrame) -> DataFrame:
    """Latest failure date and distinct failure days per asset."""
    return (failure_days.groupBy(ASSET)
            .agg(F.max(TIME).alias("failure_date"), F.count(F.lit(1)).alias("failures")))


def _recent_rows(rows: DataFrame, window: int, order_cols: Sequence[str]) -> DataFrame:
    """The panel rows of each asset's last ``window`` times."""
    latest = Window.partitionBy(ASSET).orderBy(F.col(TIME).desc_nulls_first())
    panel = keep_greatest(rows, [ASSET, TIME], list(order_cols))
    return panel.withColumn("_recent", F.row_number().over(latest)).where(F.col("_recent") <= window).drop("_recent")


def trend_snapshot_stream(raw: DataFrame, profile: FleetProfile, table: VersionedTable,
                          checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to each truck's latest trend features and histogram centre.

    A second table beside it holds each truck's last ``window`` distinct readings,
    which is all that the latest row's frame can see, so a late reading is placed
    by its time and repeats change nothing.  Both are made with the same Spark
    expressions as the batch job, and a truck with very many new readings is cut
    down to its last few before any shuffle by truck.
    """
    rows = canonical_rows(raw, profile)
    order = value_order(rows, profile)
    bins = [c for c in profile.histogram_cols if c in rows.columns]
    stats = [c for c in (profile.trend_cols or ()) if c in rows.columns]
    recent = VersionedTable(table.spark, f"{table.path}-recent")

    def upsert(batch: DataFrame, epoch: int) -> None:
        touched = batch.select(ASSET).distinct()
        known = recent.read()
        if known is not None:
            batch = batch.unionByName(known.join(touched, ASSET, "left_semi").select(*batch.columns))
        replace_rows(recent, _recent_rows(batch, profile.window, order))
        readings = recent.read().join(touched, ASSET, "left_semi")
        snap = latest_with_trends(readings, stats, window=profile.window, order_cols=order)
        if bins:
            snap = snap.withColumn("sensor_167_hist_com", histogram_center(bins))
        feats = [f"{c}_{s}" for c in stats for s in ("rolling_mean", "rolling_std", "diff")]
        replace_rows(table, snap.select(ASSET, TIME, *feats, *(["sensor_167_hist_com"] if bins else [])))

    return _run(rows.writeStream.foreachBatch(upsert), checkpoint, interval)
