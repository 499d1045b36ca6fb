"""Lock triage: sessions blocked on a lock, and the sessions that probably block them.

A process list shows a lock wait only as thread state text (``Waiting for
table metadata lock`` and the like); it does not say which session holds the
lock. The usual holder is a session that was already in its current state when
the oldest wait began: an idle connection with an open transaction, or a long
statement. ``lock_blocker_candidates`` lists exactly those sessions per
snapshot, so an operator can end the blocker instead of the queue behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.functions.commands import kill_command
from fleet_triage.operators.filters import is_lock_wait, is_server_thread
from fleet_triage.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from fleet_triage.operators.ordering import longest_first_order, ranked_distinct
from fleet_triage.schema import KEY

LOCK_WAIT_COLUMNS = KEY + ["kill_cmd", "id", "user", "db", "running_seconds", "state", "query"]
BLOCKER_COLUMNS = KEY + ["kill_cmd", "id", "user", "command", "running_seconds", "state", "query",
                         "waiting_sessions", "longest_wait_seconds"]


def _lock_columns(df: DataFrame) -> list:
    return [*[df[c] for c in KEY], kill_command(df["id"]), df["id"], df["user"]]


def lock_wait_report(df: DataFrame) -> DataFrame:
    """Every distinct session waiting for a lock, longest wait first.

    Columns: key, kill_cmd, id, user, db, running_seconds (seconds waited so
    far), state and query (the blocked statement).
    """
    waits = df.where(is_lock_wait(df))
    rows = waits.select(*_lock_columns(waits), waits["db"], waits["time"].alias("running_seconds"),
                        waits["state"], waits["info"].alias("query"))
    return ranked_distinct(rows, longest_first_order("running_seconds"))


def lock_waits_per_snapshot(df: DataFrame) -> DataFrame:
    """Per snapshot with lock waits: distinct waiting sessions and the longest wait.

    Copies of a row share their id, so counting distinct ids counts sessions.
    Both aggregates combine map-side, so the shuffle carries partial rows.
    """
    waits = df.where(is_lock_wait(df))
    return waits.groupBy(*KEY).agg(
        F.countDistinct("id").cast("bigint").alias("waiting_sessions"),
        F.max("time").alias("longest_wait_seconds"),
    )


def lock_blocker_candidates(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sessions that may hold the lock others wait for, per snapshot with lock waits.

    A candidate is a distinct session of a snapshot with at least one lock
    wait that is not waiting for a lock itself, is not a server thread, and
    has been in its current state at least as long as the snapshot's longest
    wait. Each carries its snapshot's number of waiting sessions and longest
    wait. Longest first.

    The candidates are found by joining each session with its snapshot's
    one-row summary, never by pairing waiters with other sessions. The summary
    is broadcast when it has at most ``max_rows`` rows (the session table is then
    filtered where it is read); otherwise copies are removed first and the
    join shuffles on the snapshot key, whose groups are then bounded by a
    server's connection limit.
    """
    summary, broadcast = checked_broadcast(lock_waits_per_snapshot(df), max_rows)
    others = df.where(~is_lock_wait(df) & ~F.coalesce(is_server_thread(df), F.lit(False)))
    if not broadcast:
        # Remove copies before the shuffle join (combined map-side), so a row
        # stored many times never gathers in one task.
        others = others.select(*KEY, "id", "user", "command", "time", "state", "info").distinct()
    joined = others.join(summary, on=KEY, how="inner")
    joined = joined.where(joined["time"] >= joined["longest_wait_seconds"])
    rows = joined.select(*_lock_columns(joined), joined["command"], joined["time"].alias("running_seconds"),
                         joined["state"], joined["info"].alias("query"), joined["waiting_sessions"],
                         joined["longest_wait_seconds"])
    return ranked_distinct(rows, longest_first_order("running_seconds"))
