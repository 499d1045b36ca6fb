"""Structured Streaming jobs: line ingest, idle report, kill scripts, latest view, pressure, lock waits.

Every job reads files as they land in a folder, keeps its progress and state in
a checkpoint folder, and can be stopped and restarted at any point without
losing or repeating output.
"""

from fleet_triage.streaming.idle_stream import idle_report_table, start_idle_report_stream
from fleet_triage.streaming.kill_scripts import current_kill_scripts, kill_script_versions, start_kill_script_stream
from fleet_triage.streaming.latest import latest_activity_view, start_latest_activity_stream
from fleet_triage.streaming.line_ingest import (
    ingested_sessions,
    quarantined_lines,
    run_incremental_line_ingest,
    start_line_ingest,
)
from fleet_triage.streaming.lock_stream import lock_wait_table, start_lock_wait_stream
from fleet_triage.streaming.pressure import connection_pressure_view, start_connection_pressure_stream
from fleet_triage.streaming.sources import line_stream, snapshot_stream

__all__ = [
    "connection_pressure_view", "current_kill_scripts", "idle_report_table", "ingested_sessions",
    "kill_script_versions", "latest_activity_view", "line_stream", "lock_wait_table",
    "quarantined_lines", "run_incremental_line_ingest", "snapshot_stream",
    "start_connection_pressure_stream", "start_idle_report_stream", "start_kill_script_stream",
    "start_latest_activity_stream", "start_line_ingest", "start_lock_wait_stream",
]
