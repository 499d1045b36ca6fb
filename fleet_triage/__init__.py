"""Session triage for a fleet of database servers, on Spark.

Works on stored process-list snapshots (one row per session per snapshot):
lists sessions, ranks them by seconds in their current state, finds an
account's idle connections, writes termination commands as text for an
operator to review, and shows which sessions would remain afterwards. It never
connects to a live database.
"""

from fleet_triage.schema import KEY, NEVER_NULL, ROW_KEY, SESSION_COLUMNS, SESSION_SCHEMA

__all__ = ["KEY", "NEVER_NULL", "ROW_KEY", "SESSION_COLUMNS", "SESSION_SCHEMA"]
