"""Sessions waiting for a lock, appended as snapshots stream in.

Each waiting session is kept once, by session key, with streaming state, and
appended to a Parquet file sink whose commit log gives exactly-once output
across stops and restarts. As in the idle-report stream, no watermark limits
the state, since snapshot rows arrive late; it holds the keys of waits only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleet_triage.functions.commands import kill_command
from fleet_triage.operators.filters import is_lock_wait
from fleet_triage.plans.locks import LOCK_WAIT_COLUMNS
from fleet_triage.schema import KEY, ROW_KEY, SESSION_SCHEMA


def lock_wait_rows(snapshots: DataFrame) -> DataFrame:
    """The streaming frame of newly seen lock waits, in lock-wait report columns."""
    waits = snapshots.where(is_lock_wait(snapshots))
    rows = waits.select(*[waits[c] for c in KEY], kill_command(waits["id"]), waits["id"], waits["user"],
                        waits["db"], waits["time"].alias("running_seconds"), waits["state"],
                        waits["info"].alias("query"))
    return rows.dropDuplicates(ROW_KEY)


def start_lock_wait_stream(
    snapshots: DataFrame, out_dir: str, checkpoint_dir: str,
    processing_time: str | None = "30 seconds", available_now: bool = False,
) -> StreamingQuery:
    """Start appending newly seen lock waits to the table at ``out_dir``."""
    writer = (lock_wait_rows(snapshots).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out_dir)


LOCK_WAIT_SCHEMA = T.StructType([
    *[SESSION_SCHEMA[c] for c in KEY],
    T.StructField("kill_cmd", T.StringType()), SESSION_SCHEMA["id"], SESSION_SCHEMA["user"],
    SESSION_SCHEMA["db"], T.StructField("running_seconds", T.IntegerType()), SESSION_SCHEMA["state"],
    T.StructField("query", T.StringType()),
])


def lock_wait_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lock waits the stream has committed, in report column order."""
    return spark.read.schema(LOCK_WAIT_SCHEMA).parquet(out_dir).select(*LOCK_WAIT_COLUMNS)
