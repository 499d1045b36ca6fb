"""DataFrame operators over session rows: filters, projections, ordering, joins."""

from fleet_triage.operators.filters import (
    for_user,
    idle_predicate,
    is_lock_wait,
    is_longer_than,
    is_server_thread,
    is_sleeping,
    is_user,
    longer_than,
    sleeping,
)
from fleet_triage.operators.joins import (
    bounded_broadcast,
    checked_broadcast,
    distinct_matching_sessions,
    distinct_sessions_without,
    matching_sessions,
    without_sessions,
)
from fleet_triage.operators.ordering import (
    longest_first,
    longest_first_order,
    ranked_distinct,
    top_distinct,
)
from fleet_triage.operators.projections import (
    activity_columns,
    full_processlist,
    idle_columns,
    with_kill_command,
)
from fleet_triage.operators.snapshots import (
    distinct_sessions,
    in_latest_snapshots,
    latest_snapshot_keys,
    next_snapshot_after,
)

__all__ = [
    "activity_columns", "bounded_broadcast", "checked_broadcast", "distinct_matching_sessions",
    "distinct_sessions", "distinct_sessions_without", "for_user",
    "full_processlist", "idle_columns", "idle_predicate", "in_latest_snapshots",
    "is_lock_wait", "is_longer_than", "is_server_thread", "is_sleeping", "is_user", "latest_snapshot_keys", "longer_than",
    "longest_first", "longest_first_order", "matching_sessions", "next_snapshot_after",
    "ranked_distinct",
    "sleeping", "top_distinct", "with_kill_command", "without_sessions",
]
