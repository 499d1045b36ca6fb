"""Connection pressure kept current as snapshots stream in.

A snapshot's rows arrive spread over micro-batches, possibly twice, so its
session count is never known to be final. The stream removes repeated rows by
session key and counts sessions per snapshot, both with Spark's streaming
state and without Python; every micro-batch emits the new counts of the
snapshots it changed, which are written as new committed versions (see
``fleet_triage.streaming.versions``). Reading the counts joins them with the
server inventory, as the batch ``connection_pressure`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleet_triage.functions.times import utc_instant
from fleet_triage.plans.summaries import pressure_from_counts
from fleet_triage.schema import KEY, ROW_KEY
from fleet_triage.streaming.versions import latest_versions, read_versions, versioned_batch_writer

COUNT_SCHEMA = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("sessions", T.LongType()),
])


def snapshot_counts(snapshots: DataFrame, state_retention: str | None = None) -> DataFrame:
    """The streaming frame of changed snapshot counts: key and distinct sessions so far.

    The state holds the session keys seen and one count per snapshot. With
    ``state_retention``, a watermark on capture time drops rows captured that
    long behind the newest one and lets both states be evicted.
    """
    rows = snapshots.select(*KEY, snapshots["id"]).where(snapshots["id"].isNotNull())
    if state_retention:
        rows = rows.withColumn("_captured", utc_instant(rows["captured_at"])).withWatermark(
            "_captured", state_retention)
        unique = rows.dropDuplicates([*ROW_KEY, "_captured"])
        counted = unique.groupBy(*KEY, "_captured").agg(F.count(F.lit(1)).alias("sessions"))
        return counted.select(*KEY, counted["sessions"].cast("bigint").alias("sessions"))
    counted = rows.dropDuplicates(ROW_KEY).groupBy(*KEY).agg(F.count(F.lit(1)).alias("sessions"))
    return counted.select(*KEY, counted["sessions"].cast("bigint").alias("sessions"))


def _write_counts(batch_df: DataFrame, folder: str) -> None:
    batch_df.write.mode("errorifexists").parquet(folder)


def start_connection_pressure_stream(
    snapshots: DataFrame, out_dir: str, checkpoint_dir: str,
    processing_time: str | None = "30 seconds", available_now: bool = False,
    state_retention: str | None = None,
) -> StreamingQuery:
    """Start keeping each snapshot's distinct session count under ``out_dir`` current.

    ``state_retention`` bounds the state as for the kill-script stream: rows
    captured that long behind the newest capture time are dropped as late.
    """
    writer = (snapshot_counts(snapshots, state_retention).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(versioned_batch_writer(out_dir, _write_counts)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each snapshot's latest committed count: server_id, captured_at, sessions."""
    stored = read_versions(spark, out_dir, COUNT_SCHEMA, "parquet")
    if stored is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return latest_versions(spark, stored, out_dir, KEY).select(*COUNT_SCHEMA.fieldNames())


def connection_pressure_view(spark: SparkSession, out_dir: str, servers: DataFrame) -> DataFrame:
    """Connection pressure from the stream's current counts and the server inventory."""
    return pressure_from_counts(current_counts(spark, out_dir), servers)
