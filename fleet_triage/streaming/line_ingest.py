"""Continuous and incremental ingest of collector lines into the session table.

Lines are parsed and validated as in batch ingest. Valid and rejected lines go
to one Parquet file sink partitioned by ``outcome`` (``valid`` or
``quarantined``), whose commit log gives exactly-once output across stops and
restarts. A line delivered twice is dropped by its key (``line_no``), however
far apart the copies land. There is no watermark, so no line is ever too late;
the price is one number of state per line for the life of the stream, which a
disk-backed state store (RocksDB) holds outside the executors' heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_triage.sources.lines import INGESTED_COLUMNS, parse_lines, read_ingested, read_quarantine


def ingest_outcomes(lines: DataFrame) -> DataFrame:
    """Parsed lines of a line stream, one row per line, with an ``outcome`` column."""
    parsed = parse_lines(lines)
    outcome = F.when(parsed["valid"], F.lit("valid")).otherwise(F.lit("quarantined"))
    body = F.when(parsed["valid"], F.lit(None).cast("string")).otherwise(parsed["body"])
    rows = parsed.select(*[parsed[c] for c in INGESTED_COLUMNS], parsed["received_at"],
                         body.alias("body"), parsed["reason"], outcome.alias("outcome"))
    return rows.dropDuplicates(["line_no"])


def start_line_ingest(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = "30 seconds",
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start writing the parsed line stream to the session/quarantine table at ``out_dir``.

    ``available_now`` processes what has landed and stops, for scheduled
    incremental runs; otherwise the query runs every ``processing_time``.
    """
    writer = (ingest_outcomes(lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).partitionBy("outcome")
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out_dir)


def run_incremental_line_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Ingest every line landed since the last run, then stop.

    The checkpoint records which files were consumed and the dedup state, so a
    run may stop after any increment and the next run resumes without losing
    or repeating rows.
    """
    query = start_line_ingest(lines, out_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()


def ingested_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed session rows the line ingest has committed so far."""
    return read_ingested(spark, out_dir)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines the line ingest has committed so far."""
    return read_quarantine(spark, out_dir)
