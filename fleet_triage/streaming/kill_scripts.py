"""Kill-script files kept current as snapshots stream in.

Rows of one snapshot arrive spread over many micro-batches, days apart and
interleaved with other snapshots, so a snapshot's script is never known to be
final. Spark's streaming state holds, per snapshot, the termination commands
targeted so far (id, seconds idle, command). When a micro-batch brings a new
target, that snapshot's whole script is written again as a new version (see
``fleet_triage.streaming.versions``); a snapshot whose rows arrive twice gets no
new line and no new version. A group is one snapshot of one server, which its
connection limit bounds, and only the targeted rows are held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleet_triage.functions.times import utc_instant
from fleet_triage.operators.filters import idle_predicate
from fleet_triage.operators.projections import idle_columns
from fleet_triage.schema import KEY
from fleet_triage.sources.scripts import script_lines, write_kill_scripts
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.streaming.versions import committed, latest_versions, read_versions, versioned_batch_writer

TARGET_SCHEMA = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("running_seconds", T.IntegerType()),
    T.StructField("kill_cmd", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("seconds", T.ArrayType(T.IntegerType())),
    T.StructField("commands", T.ArrayType(T.StringType())),
])
TARGET_COLUMNS = ["id", "running_seconds", "kill_cmd"]


def merge_snapshot_targets(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add a batch's targets to one snapshot's state; emit the whole script if it grew.

    With an event-time timeout (``state_retention``), a snapshot's state is
    dropped once the watermark passes its capture time: later rows of it are
    too late to be accepted, so its script can no longer change.
    """
    if state.hasTimedOut:
        state.remove()
        return
    new = pd.concat(list(batches), ignore_index=True)
    if "_captured" in new.columns:
        # Set on every call, which replaces the previous timeout. Capture times
        # are UTC wall clock, so their epoch milliseconds name the instant.
        captured_ms = int(pd.Timestamp(key[1]).value // 1_000_000)
        state.setTimeoutTimestamp(max(captured_ms, state.getCurrentWatermarkMs()))
    if state.exists:
        ids, seconds, commands = state.get
        held = pd.DataFrame({"id": pd.Series(list(ids), dtype="int64"),
                             "running_seconds": pd.Series(list(seconds), dtype="int32"),
                             "kill_cmd": pd.Series(list(commands), dtype="object")})
    else:
        held = pd.DataFrame({c: pd.Series(dtype=t) for c, t in
                             (("id", "int64"), ("running_seconds", "int32"), ("kill_cmd", "object"))})
    merged = pd.concat([held, new[TARGET_COLUMNS]], ignore_index=True).drop_duplicates("id")
    if len(merged) == len(held):
        return
    state.update((merged["id"].tolist(), merged["running_seconds"].tolist(),
                  merged["kill_cmd"].tolist()))
    out = merged.assign(server_id=new["server_id"].iloc[0], captured_at=new["captured_at"].iloc[0])
    yield out[TARGET_SCHEMA.fieldNames()]


def snapshot_scripts(snapshots: DataFrame, user: str, over_seconds: int | None = 3600,
                     exact: bool = False, state_retention: str | None = None) -> DataFrame:
    """The streaming frame of changed snapshot scripts: every target of each changed snapshot.

    By default a snapshot's state is kept for the life of the stream, since
    its rows may arrive at any time. ``state_retention`` (for example
    ``"14 days"``) bounds the state with a watermark on capture time: rows
    captured longer ago than that behind the newest capture time are dropped
    as late, and each snapshot's state is removed when the watermark passes it.
    """
    rows = idle_columns(snapshots.where(idle_predicate(snapshots, user, over_seconds, exact)))
    targets = rows.select(*KEY, "id", "running_seconds", "kill_cmd")
    timeout = GroupStateTimeout.NoTimeout
    if state_retention:
        targets = (targets.withColumn("_captured", utc_instant(targets["captured_at"]))
                   .withWatermark("_captured", state_retention))
        timeout = GroupStateTimeout.EventTimeTimeout
    return targets.groupBy(*KEY).applyInPandasWithState(
        merge_snapshot_targets, TARGET_SCHEMA, STATE_SCHEMA, "update", timeout)


def start_kill_script_stream(
    snapshots: DataFrame, out_dir: str, checkpoint_dir: str, user: str,
    over_seconds: int | None = 3600, exact: bool = False,
    processing_time: str | None = "30 seconds", available_now: bool = False,
    state_retention: str | None = None,
) -> StreamingQuery:
    """Start keeping one kill-script file per snapshot under ``out_dir`` current."""
    writer = (snapshot_scripts(snapshots, user, over_seconds, exact, state_retention).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(versioned_batch_writer(out_dir, write_kill_scripts)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


FILE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])


def current_script_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each snapshot's current script file (its latest committed version) as one text value."""
    files = read_versions(spark, out_dir, FILE_SCHEMA, "text", wholetext=True)
    if files is None:
        return spark.createDataFrame([], FILE_SCHEMA)
    return latest_versions(spark, files, out_dir, KEY).select(*FILE_SCHEMA.fieldNames())


def current_kill_scripts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of the current script files: server_id, captured_at, line (1-based), kill_cmd."""
    return script_lines(current_script_files(spark, out_dir))


VERSION_COLUMNS = KEY + ["batch", "lines", "current"]


def kill_script_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every committed version of each snapshot's script: its micro-batch, line count, and whether current.

    A snapshot gets a new version whenever a micro-batch brings it a new
    target, so the versions tell when its script changed and how it grew.
    Uncommitted attempts are left out. The newest version per snapshot is
    found with a window per snapshot, over one row per version. Sorted by
    snapshot, then batch.
    """
    files = read_versions(spark, out_dir, FILE_SCHEMA, "text", wholetext=True)
    if files is None:
        return spark.createDataFrame([], "server_id STRING, captured_at TIMESTAMP_NTZ, batch BIGINT, "
                                         "lines INT, current BOOLEAN")
    done = bounded_broadcast(committed(spark, out_dir).select("batch", "attempt"))
    versions = files.join(done, on=["batch", "attempt"], how="left_semi")
    lines = F.size(F.split(F.regexp_replace(versions["value"], r"\n\z", ""), "\n"))
    per_version = versions.select(*KEY, "batch", lines.cast("int").alias("lines"))
    newest = F.max("batch").over(Window.partitionBy(*KEY))
    return (per_version.withColumn("current", F.col("batch") == newest)
            .select(*VERSION_COLUMNS).orderBy(*KEY, "batch"))
