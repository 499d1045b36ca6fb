"""Kill-script text files: one file per snapshot, one termination command per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_triage.schema import KEY

SCRIPT_SCHEMA = "value STRING, server_id STRING, captured_at TIMESTAMP_NTZ"


def writer_tasks(spark: SparkSession) -> int:
    """Tasks for a write whose cost is its file count: the session's shuffle partitions.

    A script file is a few lines, so the shuffle before it is small in bytes
    and adaptive execution would pack it into very few tasks, each creating
    thousands of files in turn. An explicit partition count is kept as given.
    """
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except ValueError:
        return spark.sparkContext.defaultParallelism


def write_kill_scripts(report: DataFrame, path: str) -> None:
    """Write ``kill_cmd`` of an idle or activity report as text, one file per snapshot.

    Files land in ``server_id=.../captured_at=.../`` folders; lines are longest
    first (seconds descending, then id). Hash-partitioning on the server and month
    puts each snapshot in exactly one task, so it gets one file; a task holds
    script lines only, and a server has a bounded number of snapshots in a month.
    The files are spread over ``writer_tasks`` tasks. The sort starts with the
    partition columns, so the partitioned writer keeps the line order instead of
    re-sorting. The commands are text for an operator to review: ids must be
    rechecked on the live server first, since they are reused after restarts.

    Time goes into creating folders and files, not into their bytes. A server's
    folder is therefore made by one task as a rule, and moved into place as a
    whole at the end; tasks that move their own files make every folder twice.
    """
    (report.select(*KEY, "running_seconds", "id", "kill_cmd")
     .repartition(writer_tasks(report.sparkSession), "server_id", F.date_trunc("month", "captured_at"))
     .sortWithinPartitions(*KEY, F.col("running_seconds").desc_nulls_last(), "id")
     .select(*KEY, "kill_cmd")
     .write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "1")
     .partitionBy(*KEY).text(path))


def read_kill_scripts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of kill-script files under ``path``: server_id, captured_at, line, kill_cmd.

    Each file is read whole (files are never split), so its lines keep their
    written order; ``line`` is the 1-based position in the file.
    """
    return script_lines(spark.read.schema(SCRIPT_SCHEMA).text(path, wholetext=True))


def script_lines(files: DataFrame) -> DataFrame:
    """One row per line of whole script files given as (value, server_id, captured_at)."""
    lines = files.select(
        *KEY, F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n"))
    )
    return lines.select(
        *KEY, (F.col("pos") + 1).cast("int").alias("line"), F.col("col").alias("kill_cmd")
    )
