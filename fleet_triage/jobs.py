"""Ready-to-run triage jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the fleet's tables
(``proc_snapshots``, ``proc_snapshot_lines``, ``db_servers``, ``db_accounts``,
``kill_requests``, ``collector_runs``, one ``<name>.parquet`` each) and returns
a DataFrame. Jobs that write tables or files put them in a fresh folder under
the session's checkpoint folder (``spark.checkpoint.dir``) and return what they
read back, so the result is what a later reader would see.

The account, threshold and cluster the fleet's standing triage uses are
keyword parameters with defaults below.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_triage import operators as ops
from fleet_triage import plans
from fleet_triage.sources import lines as line_source
from fleet_triage.sources.archive import read_archive, write_archive
from fleet_triage.sources.processlist import read_processlist
from fleet_triage.sources.scripts import read_kill_scripts, write_kill_scripts
from fleet_triage.sources.storage import new_output_dir, table_path

ACCOUNT = "svc_checkout"
"""Default account for the single-account reports: the fleet's busiest service account."""

IDLE_SECONDS = 3600
"""Default idle threshold, in seconds; the comparison is strict."""

CLUSTER = "search"
"""Default cluster for the per-cluster activity report."""

TOP_SESSIONS = 100


def _snapshots(spark: SparkSession, tables_dir: str, check: bool = False) -> DataFrame:
    return read_processlist(spark, table_path(tables_dir, "proc_snapshots"), check=check)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# Scans, deduplication and archives.

def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with the fixed schema; fails on NULLs in never-null columns."""
    return _snapshots(spark, tables_dir, check=True)


def snapshot_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one copy of each stored row as a new table and returns it."""
    out = out_dir or new_output_dir(spark, "snapshot_dedup")
    ops.distinct_sessions(_snapshots(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return read_processlist(spark, out, check=False)


def snapshot_archive_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the distinct rows to an archive partitioned by server and reads it back."""
    out = out_dir or new_output_dir(spark, "snapshot_archive")
    write_archive(_snapshots(spark, tables_dir), out)
    return read_archive(spark, out)


def snapshot_completeness_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes per-snapshot stored and reported row counts with a consistency flag."""
    out = out_dir or new_output_dir(spark, "snapshot_completeness")
    check = plans.snapshot_completeness(_snapshots(spark, tables_dir),
                                        _table(spark, tables_dir, "collector_runs"))
    check.write.mode("errorifexists").parquet(out)
    return spark.read.schema(check.schema).parquet(out)


def collector_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, collector runs, failures, retries and the latest failure's error."""
    return plans.collector_run_health(_table(spark, tables_dir, "collector_runs"))


def full_processlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct session of every snapshot, all columns, statement text whole."""
    return ops.full_processlist(ops.distinct_sessions(_snapshots(spark, tables_dir)))


# Row-by-row projections, filters and ordering (every stored copy kept).

def activity_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.activity_columns(_snapshots(spark, tables_dir))


def idle_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.idle_columns(_snapshots(spark, tables_dir))


def kill_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_kill_command(_snapshots(spark, tables_dir))


def filter_sleeping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sleeping(_snapshots(spark, tables_dir))


def filter_sleeping_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sleeping(_snapshots(spark, tables_dir), exact=True)


def filter_user(spark: SparkSession, tables_dir: str, user: str = ACCOUNT) -> DataFrame:
    return ops.for_user(_snapshots(spark, tables_dir), user)


def filter_user_exact(spark: SparkSession, tables_dir: str, user: str = ACCOUNT) -> DataFrame:
    return ops.for_user(_snapshots(spark, tables_dir), user, exact=True)


def filter_longer_than(spark: SparkSession, tables_dir: str, seconds: int = IDLE_SECONDS) -> DataFrame:
    return ops.longer_than(_snapshots(spark, tables_dir), seconds)


def longest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.longest_first(_snapshots(spark, tables_dir))


# Reports.

def activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.activity_report(_snapshots(spark, tables_dir))


def activity_report_for_user(spark: SparkSession, tables_dir: str, user: str = ACCOUNT) -> DataFrame:
    return plans.activity_report(_snapshots(spark, tables_dir), user=user)


def idle_report(spark: SparkSession, tables_dir: str, user: str = ACCOUNT) -> DataFrame:
    return plans.idle_report(_snapshots(spark, tables_dir), user)


def idle_report_exact(spark: SparkSession, tables_dir: str, user: str = ACCOUNT) -> DataFrame:
    return plans.idle_report(_snapshots(spark, tables_dir), user, exact=True)


def idle_report_over_threshold(
    spark: SparkSession, tables_dir: str, user: str = ACCOUNT, over_seconds: int = IDLE_SECONDS
) -> DataFrame:
    return plans.idle_report(_snapshots(spark, tables_dir), user, over_seconds)


def latest_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.latest_activity_report(_snapshots(spark, tables_dir))


def latest_idle_report(
    spark: SparkSession, tables_dir: str, user: str = ACCOUNT, over_seconds: int = IDLE_SECONDS
) -> DataFrame:
    return plans.latest_idle_report(_snapshots(spark, tables_dir), user, over_seconds)


def idle_report_per_account(spark: SparkSession, tables_dir: str, over_seconds: int = IDLE_SECONDS) -> DataFrame:
    return plans.idle_report_per_account(_snapshots(spark, tables_dir),
                                         _table(spark, tables_dir, "db_accounts"), over_seconds)


def locked_account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct session of an account listed as locked, longest first, with its kill command."""
    return plans.locked_account_sessions(_snapshots(spark, tables_dir), _table(spark, tables_dir, "db_accounts"))


def retired_server_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct session captured after its server's retirement date, longest first."""
    return plans.retired_server_sessions(_snapshots(spark, tables_dir), _table(spark, tables_dir, "db_servers"))


def activity_report_for_cluster(spark: SparkSession, tables_dir: str, cluster: str = CLUSTER) -> DataFrame:
    return plans.activity_report_for_cluster(_snapshots(spark, tables_dir),
                                             _table(spark, tables_dir, "db_servers"), cluster)


def longest_sessions_top100(spark: SparkSession, tables_dir: str, n: int = TOP_SESSIONS) -> DataFrame:
    return plans.longest_sessions(_snapshots(spark, tables_dir), n)


def connection_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's distinct sessions against its server's connection limit, fullest first."""
    return plans.connection_pressure(_snapshots(spark, tables_dir), _table(spark, tables_dir, "db_servers"))


def idle_sessions_by_account(spark: SparkSession, tables_dir: str, over_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Per account and cluster, distinct sessions idle over the threshold and the longest idle time."""
    return plans.idle_sessions_by_account(_snapshots(spark, tables_dir),
                                          _table(spark, tables_dir, "db_servers"), over_seconds)


def idle_sessions_by_client(spark: SparkSession, tables_dir: str, over_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Per client machine, distinct sessions idle over the threshold, servers, accounts, longest idle."""
    return plans.idle_sessions_by_client(_snapshots(spark, tables_dir), over_seconds)


def session_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection's runs of consecutive snapshots, with first and last sighting, longest first."""
    return plans.session_lifetimes(_snapshots(spark, tables_dir))


def idle_connection_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive snapshots in which a connection sat idle, longest first."""
    return plans.idle_connection_runs(_snapshots(spark, tables_dir))


def connection_leak_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and account, how fast its number of idle connections grows, fastest first."""
    return plans.connection_leak_trends(_snapshots(spark, tables_dir))


def idle_timeout_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and candidate idle limit, connections it would close and those still needed afterwards."""
    return plans.idle_timeout_effects(_snapshots(spark, tables_dir))


def idle_time_percentiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes daily summaries of idle times; returns each account's percentiles by day and week from them."""
    out = out_dir or new_output_dir(spark, "idle_summaries")
    summaries = plans.daily_idle_summaries(_snapshots(spark, tables_dir))
    summaries.write.mode("errorifexists").parquet(out)
    return plans.idle_time_percentiles(spark.read.schema(summaries.schema).parquet(out))


# Statements.

def runaway_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that ran far longer than their statement's shape usually does, worst first."""
    return plans.runaway_statements(_snapshots(spark, tables_dir))


def statement_digest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured statements by shape, those that most sessions run at a time first."""
    return plans.statement_digest_report(_snapshots(spark, tables_dir))


def lock_contention_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table that lock-waiting statements name, its waits, and what mostly runs on it meanwhile."""
    return plans.lock_contention_by_table(_snapshots(spark, tables_dir))


def quiet_hours_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, the hour of day in which fewest statements use it, to change its schema then."""
    return plans.quiet_hours_by_table(_snapshots(spark, tables_dir))


def overload_incidents(spark: SparkSession, tables_dir: str, factor: float = plans.OVERLOAD_FACTOR) -> DataFrame:
    """Periods in which a server ran over ``factor`` times its usual number of statements at once."""
    return plans.overload_incidents(_snapshots(spark, tables_dir), factor)


def masked_session_archive(
    spark: SparkSession, tables_dir: str, secret: bytes | None = None, out_dir: str | None = None
) -> DataFrame:
    """Writes a copy of the sessions without literals, account names and client addresses; returns it.

    Runs with the same ``secret`` give the same pseudonyms. Without one it is
    read from the environment variable ``FLEET_TRIAGE_SECRET``; where that is
    unset too, the run draws a secret of its own and forgets it, so its
    pseudonyms match no other run's. The secret is never written.
    """
    given = secret or os.environ.get("FLEET_TRIAGE_SECRET", "").encode() or secrets.token_bytes(32)
    out = out_dir or new_output_dir(spark, "masked_sessions")
    masked = plans.masked_sessions(_snapshots(spark, tables_dir), given)
    masked.write.mode("errorifexists").parquet(out)
    return spark.read.schema(masked.schema).parquet(out)


# Lock triage.

def lock_wait_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct session waiting for a lock, longest wait first, with its termination command."""
    return plans.lock_wait_report(_snapshots(spark, tables_dir))


def lock_blocker_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot with lock waits, the sessions in their state since before the longest wait began."""
    return plans.lock_blocker_candidates(_snapshots(spark, tables_dir))


# Terminations.

def sessions_after_kill(
    spark: SparkSession, tables_dir: str, user: str = ACCOUNT, over_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Distinct sessions left after terminating every row of the over-threshold idle report.

    A row is a target exactly when it passes the report's condition, so the
    remaining rows are those that fail it: a filter, with no join.
    """
    df = _snapshots(spark, tables_dir)
    targeted = ops.idle_predicate(df, user, over_seconds)
    return ops.distinct_sessions(df.where(~F.coalesce(targeted, F.lit(False))))


def kill_scripts(
    spark: SparkSession, tables_dir: str, user: str = ACCOUNT, over_seconds: int = IDLE_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Writes one kill-script file per snapshot for the over-threshold idle report; returns its lines."""
    out = out_dir or new_output_dir(spark, "kill_scripts")
    write_kill_scripts(plans.idle_report(_snapshots(spark, tables_dir), user, over_seconds), out)
    return read_kill_scripts(spark, out)


def apply_kill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.apply_kill_requests(_snapshots(spark, tables_dir), _table(spark, tables_dir, "kill_requests"))


def matched_kill_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.matched_kill_targets(_snapshots(spark, tables_dir), _table(spark, tables_dir, "kill_requests"))


def kill_request_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.kill_request_outcome(_snapshots(spark, tables_dir), _table(spark, tables_dir, "kill_requests"))


def kill_request_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with its server's next snapshot after it and whether the id was still there."""
    return plans.kill_request_followup(_snapshots(spark, tables_dir), _table(spark, tables_dir, "kill_requests"))


def kill_requests_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requester, requests, matches, follow-ups and requests whose session was still there."""
    return plans.kill_requests_by_operator(_snapshots(spark, tables_dir), _table(spark, tables_dir, "kill_requests"))


def triage_run(
    spark: SparkSession, tables_dir: str, user: str = ACCOUNT, over_seconds: int = IDLE_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Validates, writes the activity and idle reports and kill scripts; returns what remains."""
    out = out_dir or new_output_dir(spark, "triage_run")
    outputs = plans.triage(_snapshots(spark, tables_dir), out, user, over_seconds)
    return plans.remaining_sessions(spark, outputs)


# Collector lines.

def _ingest(spark: SparkSession, tables_dir: str, out_dir: str | None, name: str) -> str:
    out = out_dir or new_output_dir(spark, name)
    lines = line_source.read_lines(spark, table_path(tables_dir, "proc_snapshot_lines"))
    line_source.write_outcomes(line_source.parse_lines(lines), out)
    return out


def ingest_snapshot_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses raw lines, writes session and quarantine rows; returns the session rows."""
    return line_source.read_ingested(spark, _ingest(spark, tables_dir, out_dir, "ingest_lines"))


def quarantined_snapshot_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses raw lines, writes session and quarantine rows; returns the rejected lines."""
    return line_source.read_quarantine(spark, _ingest(spark, tables_dir, out_dir, "ingest_lines"))


def snapshot_history_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upserts valid lines into the distinct stored rows, then reruns the merge on the written table.

    The first merge writes ``history``; the same lines are then merged into
    that written table again and the result written as ``history_rerun``, which
    is returned. A merge is idempotent, so both tables hold the same rows; the
    rerun is what a retried or repeated load does.
    """
    out = (out_dir or new_output_dir(spark, "snapshot_history")).rstrip("/")
    ingested = _ingest(spark, tables_dir, f"{out}/lines", "ingest_lines")
    valid = line_source.read_ingested(spark, ingested, with_received_at=True)
    plans.merge_history(_snapshots(spark, tables_dir), valid).write.mode("errorifexists").option(
        "compression", "zstd").parquet(f"{out}/history")
    written = read_processlist(spark, f"{out}/history", check=False)
    plans.merge_history(written, valid).write.mode("errorifexists").option(
        "compression", "zstd").parquet(f"{out}/history_rerun")
    return read_processlist(spark, f"{out}/history_rerun", check=False)
