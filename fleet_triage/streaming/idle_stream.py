"""A continuously maintained idle report: one account's sessions idle over a threshold.

Qualifying rows are deduplicated on the session key with streaming state and
appended to a Parquet file sink, so the sink holds each targeted session once
however often its snapshot is delivered. Snapshots arrive out of capture
order by days, so no watermark limits the state, which would drop late ones: it
holds the keys of targeted sessions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleet_triage.operators.filters import idle_predicate
from fleet_triage.operators.projections import idle_columns
from fleet_triage.schema import IDLE_COLUMNS, ROW_KEY


def idle_rows(snapshots: DataFrame, user: str, over_seconds: int | None = 3600,
              exact: bool = False) -> DataFrame:
    rows = idle_columns(snapshots.where(idle_predicate(snapshots, user, over_seconds, exact)))
    return rows.dropDuplicates(ROW_KEY)


def start_idle_report_stream(
    snapshots: DataFrame, out_dir: str, checkpoint_dir: str, user: str,
    over_seconds: int | None = 3600, exact: bool = False,
    processing_time: str | None = "30 seconds", available_now: bool = False,
) -> StreamingQuery:
    """Start appending newly targeted sessions to the idle-report table at ``out_dir``."""
    writer = (idle_rows(snapshots, user, over_seconds, exact).writeStream
              .format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out_dir)


def idle_report_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions the idle-report stream has committed, in report column order."""
    from fleet_triage.sources.processlist import SESSION_SCHEMA
    from pyspark.sql import types as T

    fields = {f.name: f for f in SESSION_SCHEMA.fields}
    schema = T.StructType([
        fields["server_id"], fields["captured_at"], T.StructField("kill_cmd", T.StringType()),
        fields["id"], fields["user"], T.StructField("running_seconds", T.IntegerType()),
    ])
    return spark.read.schema(schema).parquet(out_dir).select(*IDLE_COLUMNS)
