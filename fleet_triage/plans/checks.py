"""Data-quality checks of the snapshot archive against the collector's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.schema import KEY


def stored_row_counts(df: DataFrame) -> DataFrame:
    """Distinct stored rows per snapshot (copies share their connection id)."""
    return df.groupBy(*KEY).agg(F.countDistinct("id").alias("rows_stored"))


def reported_row_counts(runs: DataFrame) -> DataFrame:
    """The largest row count any successful collector run reported per snapshot."""
    ok = runs.where((runs["status"] == F.lit("ok")) & runs["captured_at"].isNotNull())
    return ok.groupBy(*KEY).agg(F.max("rows_reported").alias("rows_reported"))


def snapshot_completeness(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Each snapshot seen in the archive or in a successful run, with both counts.

    ``consistent`` is true only when both counts exist and agree: a snapshot
    stored with no successful run, a successful run with nothing stored, or a
    run that reported a different count are all flagged. Failed runs are
    ignored. Both sides are aggregated per snapshot before the full outer join,
    which then needs no further shuffle.
    """
    joined = stored_row_counts(df).join(reported_row_counts(runs), on=KEY, how="full")
    rows_stored = F.coalesce(joined["rows_stored"], F.lit(0)).cast("bigint")
    return joined.select(
        *[joined[c] for c in KEY],
        rows_stored.alias("rows_stored"),
        joined["rows_reported"].cast("int").alias("rows_reported"),
        F.coalesce(joined["rows_reported"].cast("bigint") == rows_stored, F.lit(False)).alias("consistent"),
    )


def collector_run_health(runs: DataFrame) -> DataFrame:
    """Per server: collector runs, failed runs, retries, and the latest failure with its error.

    A failed run is one whose status is not exactly ``ok``; a retry is an
    attempt after the first. ``last_error`` is the error of the latest failed
    run (by start time, then run id), which tells, for instance, when the
    collector itself was refused by a server full of idle connections. Servers
    without failures have NULL ``last_failure_at`` and ``last_error``. Every
    aggregate combines map-side, so a busy server sends one partial row per
    task. Sorted by failed runs (most first), then server.
    """
    failed = runs["status"] != F.lit("ok")
    latest_failure = F.when(failed, F.struct(runs["started_at"], runs["run_id"]))
    return runs.groupBy("server_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count(F.when(failed, F.lit(1))).cast("bigint").alias("failed_runs"),
        F.count(F.when(runs["attempt"] > 1, F.lit(1))).cast("bigint").alias("retried_runs"),
        F.max(F.when(failed, runs["started_at"])).alias("last_failure_at"),
        F.max_by(runs["error"], latest_failure).alias("last_error"),
    ).orderBy(F.col("failed_runs").desc(), F.col("server_id").asc())
