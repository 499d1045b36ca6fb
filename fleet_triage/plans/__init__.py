"""Whole triage jobs over DataFrames: reports, request handling, checks, history, triage."""

from fleet_triage.plans.checks import collector_run_health, snapshot_completeness
from fleet_triage.plans.history import latest_line_per_session, merge_history
from fleet_triage.plans.idle_times import (
    daily_idle_summaries,
    idle_percentiles_between,
    idle_time_percentiles,
    idle_timeout_effects,
)
from fleet_triage.plans.lifetimes import idle_connection_runs, session_lifetimes, snapshot_ordinals
from fleet_triage.plans.locks import lock_blocker_candidates, lock_wait_report, lock_waits_per_snapshot
from fleet_triage.plans.reports import (
    activity_report,
    activity_report_for_cluster,
    idle_report,
    idle_report_per_account,
    latest_activity_report,
    latest_idle_report,
    locked_account_sessions,
    longest_sessions,
    retired_server_sessions,
)
from fleet_triage.plans.summaries import (
    connection_pressure,
    idle_sessions_by_account,
    idle_sessions_by_client,
    pressure_from_counts,
)
from fleet_triage.plans.requests import (
    apply_kill_requests,
    kill_request_followup,
    kill_request_outcome,
    kill_requests_by_operator,
    matched_kill_targets,
)
from fleet_triage.plans.masking import masked_sessions
from fleet_triage.plans.statements import (
    OVERLOAD_FACTOR,
    lock_contention_by_table,
    overload_incidents,
    quiet_hours_by_table,
    runaway_statements,
    statement_digest_report,
)
from fleet_triage.plans.trends import connection_leak_trends
from fleet_triage.plans.triage import remaining_sessions, triage

__all__ = [
    "OVERLOAD_FACTOR", "connection_leak_trends", "lock_contention_by_table", "masked_sessions", "overload_incidents",
    "daily_idle_summaries", "idle_percentiles_between", "idle_time_percentiles", "idle_timeout_effects",
    "quiet_hours_by_table", "runaway_statements", "statement_digest_report",
    "activity_report", "activity_report_for_cluster", "apply_kill_requests", "collector_run_health", "connection_pressure",
    "idle_connection_runs", "idle_report", "idle_sessions_by_account", "idle_sessions_by_client",
    "idle_report_per_account", "kill_request_followup", "kill_request_outcome", "kill_requests_by_operator", "latest_activity_report",
    "latest_idle_report", "latest_line_per_session", "lock_blocker_candidates", "locked_account_sessions", "lock_wait_report",
    "lock_waits_per_snapshot", "longest_sessions", "matched_kill_targets",
    "merge_history", "pressure_from_counts", "remaining_sessions", "retired_server_sessions", "session_lifetimes", "snapshot_completeness", "snapshot_ordinals", "triage",
]
