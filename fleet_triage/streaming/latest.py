"""A current view of each server's latest snapshot, kept as snapshots stream in.

Snapshots arrive out of capture order and a snapshot's rows are spread over
micro-batches. The view's state is a table of each server's current sessions
(its newest snapshot seen so far), stored as committed versions per server
(see ``fleet_triage.streaming.versions``). Each micro-batch, for the servers it
touches: rows of a newer snapshot replace the server's sessions, rows of the
same snapshot join them, and rows of an older snapshot change nothing. Only
servers whose sessions changed get a new version, except that every
``full_every`` micro-batches the whole view is written, so readers never
look further back than that.

Every step is a DataFrame join or aggregation: the per-server heads (newest
capture time) are one row per server and broadcast behind a size check, and
session rows are matched on the full session key, so a server with a very
large snapshot is spread over many tasks and never held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleet_triage.operators.joins import bounded_broadcast, checked_broadcast
from fleet_triage.operators.ordering import ranked_distinct
from fleet_triage.operators.projections import activity_columns
from fleet_triage.plans.reports import report_order
from fleet_triage.schema import KEY, ROW_KEY
from fleet_triage.streaming.versions import latest_versions, read_versions, versioned_batch_writer

CURRENT_SCHEMA = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("time", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("info", T.StringType()),
])
CURRENT_COLUMNS = CURRENT_SCHEMA.fieldNames()


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sessions of each server's newest snapshot, as last committed by the stream."""
    stored = read_versions(spark, out_dir, CURRENT_SCHEMA, "parquet")
    if stored is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return latest_versions(spark, stored, out_dir, ["server_id"]).select(*CURRENT_COLUMNS)


def changed_servers(batch: DataFrame, held: DataFrame) -> DataFrame:
    """The new sessions of every server whose newest snapshot gains rows from ``batch``.

    ``held`` is the current view. The result holds, for each changed server,
    all distinct sessions of its newest snapshot.
    """
    rows = batch.select(*CURRENT_COLUMNS)
    arriving = rows.groupBy("server_id").agg(F.max("captured_at").alias("captured_at"))
    heads, small = checked_broadcast(
        arriving.unionByName(held.select(*KEY).distinct())
        .groupBy("server_id").agg(F.max("captured_at").alias("captured_at")))
    kept = held.join(heads, on=KEY, how="left_semi")
    fresh = rows.join(heads, on=KEY, how="left_semi").distinct()
    added = fresh.join(kept.select(*ROW_KEY), on=ROW_KEY, how="left_anti")
    changed = added.select("server_id").distinct()
    if small:
        # The changed servers are a subset of the heads just counted, so the
        # same bound holds without a second check.
        changed = F.broadcast(changed)
    return kept.join(changed, "server_id", "left_semi").unionByName(added)


def updated_view(batch: DataFrame, held: DataFrame) -> DataFrame:
    """The whole view after ``batch``: unchanged servers as held, changed ones replaced."""
    changes = changed_servers(batch, held)
    changed = bounded_broadcast(changes.select("server_id").distinct())
    return held.join(changed, "server_id", "left_anti").unionByName(changes)


def _advance(out_dir: str, full: bool = False):
    def write(batch_df: DataFrame, folder: str) -> None:
        # The held view is used three times (size-checked heads, changed
        # servers, the write); it is computed once per micro-batch and kept
        # for the batch, and recomputed from its versions if an executor is lost.
        held = current_sessions(batch_df.sparkSession, out_dir).persist()
        batch_df.persist()
        try:
            result = updated_view(batch_df, held) if full else changed_servers(batch_df, held)
            result.write.mode("errorifexists").partitionBy("server_id").parquet(folder)
        finally:
            batch_df.unpersist()
            held.unpersist()

    return write


DEFAULT_FULL_EVERY = 10
"""Micro-batches between full versions of the view. Servers send snapshots
continually, so most micro-batches rewrite most servers anyway; a full version
costs about as much as any other, and readers never read more than this many."""


def start_latest_activity_stream(
    snapshots: DataFrame, out_dir: str, checkpoint_dir: str,
    processing_time: str | None = "30 seconds", available_now: bool = False,
    full_every: int = DEFAULT_FULL_EVERY,
) -> StreamingQuery:
    """Start keeping each server's latest snapshot under ``out_dir`` current.

    Every ``full_every`` micro-batches the whole view is written as a full
    version, so each micro-batch reads the view from at most ``full_every``
    versions however long the stream has run.
    """
    writer = (snapshots.select(*CURRENT_COLUMNS).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(versioned_batch_writer(out_dir, _advance(out_dir), _advance(out_dir, full=True),
                                                   full_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_activity_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fleet's current sessions, longest first, with termination commands."""
    return ranked_distinct(activity_columns(current_sessions(spark, out_dir)), report_order())
