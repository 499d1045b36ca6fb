"""Each job's rows against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_over, rows_of, sql_rows
from fleet_triage import job_sql as S
from fleet_triage import jobs

# (job, reference SQL, whether the job's row order is part of its result)
CASES = [
    ("snapshot_scan", S.SNAPSHOT_SCAN_SQL, False),
    ("snapshot_dedup", S.DISTINCT_SESSIONS_SQL, False),
    ("snapshot_archive_roundtrip", S.DISTINCT_SESSIONS_SQL, False),
    ("snapshot_completeness_check", S.SNAPSHOT_COMPLETENESS_CHECK_SQL, False),
    ("full_processlist", S.DISTINCT_SESSIONS_SQL, False),
    ("activity_columns", S.ACTIVITY_COLUMNS_SQL, False),
    ("idle_columns", S.IDLE_COLUMNS_SQL, False),
    ("kill_command", S.KILL_COMMAND_SQL, False),
    ("filter_sleeping", S.FILTER_SLEEPING_SQL, False),
    ("filter_sleeping_exact", S.FILTER_SLEEPING_EXACT_SQL, False),
    ("filter_user", S.FILTER_USER_SQL, False),
    ("filter_user_exact", S.FILTER_USER_EXACT_SQL, False),
    ("filter_longer_than", S.FILTER_LONGER_THAN_SQL, False),
    ("longest_first", S.LONGEST_FIRST_SQL, True),
    ("activity_report", S.ACTIVITY_REPORT_SQL, True),
    ("activity_report_for_user", S.ACTIVITY_REPORT_FOR_USER_SQL, True),
    ("idle_report", S.IDLE_REPORT_SQL, True),
    ("idle_report_exact", S.IDLE_REPORT_EXACT_SQL, True),
    ("idle_report_over_threshold", S.IDLE_REPORT_OVER_THRESHOLD_SQL, True),
    ("latest_activity_report", S.LATEST_ACTIVITY_REPORT_SQL, True),
    ("latest_idle_report", S.LATEST_IDLE_REPORT_SQL, True),
    ("idle_report_per_account", S.IDLE_REPORT_PER_ACCOUNT_SQL, True),
    ("activity_report_for_cluster", S.ACTIVITY_REPORT_FOR_CLUSTER_SQL, True),
    ("longest_sessions_top100", S.LONGEST_SESSIONS_TOP100_SQL, True),
    ("sessions_after_kill", S.SESSIONS_AFTER_KILL_SQL, False),
    ("kill_scripts", S.KILL_SCRIPTS_SQL, False),
    ("apply_kill_requests", S.APPLY_KILL_REQUESTS_SQL, False),
    ("matched_kill_targets", S.MATCHED_KILL_TARGETS_SQL, False),
    ("kill_request_outcome", S.KILL_REQUEST_OUTCOME_SQL, False),
    ("kill_request_followup", S.KILL_REQUEST_FOLLOWUP_SQL, False),
    ("triage_run", S.SESSIONS_AFTER_KILL_SQL, False),
    ("ingest_snapshot_lines", S.INGEST_SNAPSHOT_LINES_SQL, False),
    ("snapshot_history_merge", S.SNAPSHOT_HISTORY_MERGE_SQL, False),
    ("connection_pressure", S.CONNECTION_PRESSURE_SQL, True),
    ("idle_sessions_by_account", S.IDLE_SESSIONS_BY_ACCOUNT_SQL, True),
    ("lock_wait_report", S.LOCK_WAIT_REPORT_SQL, True),
    ("lock_blocker_candidates", S.LOCK_BLOCKER_CANDIDATES_SQL, True),
    ("session_lifetimes", S.SESSION_LIFETIMES_SQL, True),
    ("idle_connection_runs", S.IDLE_CONNECTION_RUNS_SQL, True),
    ("locked_account_sessions", S.LOCKED_ACCOUNT_SESSIONS_SQL, True),
    ("retired_server_sessions", S.RETIRED_SERVER_SESSIONS_SQL, True),
    ("idle_sessions_by_client", S.IDLE_SESSIONS_BY_CLIENT_SQL, True),
    ("collector_run_health", S.COLLECTOR_RUN_HEALTH_SQL, True),
    ("kill_requests_by_operator", S.KILL_REQUESTS_BY_OPERATOR_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, name, sql, ordered):
    tables = f"{data_dir}/{scale}"
    result = getattr(jobs, name)(spark, tables)
    con = duckdb_over(tables)
    cols, expected = sql_rows(con, sql)
    assert result.columns == cols
    assert_same_rows(rows_of(result), expected, ordered=ordered)


@pytest.mark.parametrize("name,sql", [
    ("retired_server_sessions", S.RETIRED_SERVER_SESSIONS_SQL),
    ("collector_run_health", S.COLLECTOR_RUN_HEALTH_SQL),
])
def test_inventory_jobs_on_the_largest_tables(spark, data_dir, name, sql):
    # Only the largest tables hold sessions captured after a server's retirement,
    # and collector runs from more than a handful of servers.
    tables = f"{data_dir}/sf0.1"
    result = getattr(jobs, name)(spark, tables)
    cols, expected = sql_rows(duckdb_over(tables), sql)
    assert expected and result.columns == cols
    assert_same_rows(rows_of(result), expected, ordered=True)
