"""Lock waits and blocker candidates on a small process list, with exact order."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import labels, session_rows
from fleet_triage import plans
from fleet_triage.plans.locks import BLOCKER_COLUMNS, LOCK_WAIT_COLUMNS
from fleet_triage.schema import SESSION_SCHEMA

T1 = dt.datetime(2024, 1, 1, 12, 0)
T2 = dt.datetime(2024, 1, 1, 12, 1)

# Made-up sessions. Snapshot (a, T1) has three waiters, the longest at 300 s.
# (server_id, id, user, command, time, state, info)
WAITING = [
    ("a", 1, "app", "Query", 300, "Waiting for table metadata lock", "ALTER TABLE orders ADD c INT"),
    ("a", 2, "app", "Query", 120, "waiting for table level lock ", "UPDATE t SET x = 1"),
    ("a", 3, "etl", "Query", 40, "Locked", "SELECT * FROM t"),
]
OTHERS = [
    ("a", 10, "app", "Sleep", 4000, "", None),              # idle, open since before the waits
    ("a", 11, "etl", "Query", 300, "Sending data", "SELECT 1"),  # exactly as long as the longest wait
    ("a", 12, "app", "Query", 299, "executing", "SELECT 2"),     # began after the longest wait
    ("a", 13, "event_scheduler", "Daemon", 90000, "Waiting on empty queue", None),
    ("a", 14, "app", "Query", 500, "System lock", "LOCK TABLES t WRITE"),  # a phase, not a wait
    ("a", 15, "app", "Sleep", 7000, None, None),
    ("a", 16, "system user", "Connect", 86400, "Waiting for source to send event", None),  # replication
    ("a", 17, "System User ", "Query", 86400, "executing", "UPDATE t SET x = 2"),          # replication
]
NO_WAITS = [("b", 1, "app", "Sleep", 9000, "", None), ("b", 2, "app", "Query", 10, "init", "SELECT 3")]


@pytest.fixture(scope="module", params=[1, 2], ids=["once", "stored-twice"])
def sessions(request, spark):
    rows = session_rows(WAITING + OTHERS, T1) + session_rows(NO_WAITS, T1) + session_rows(OTHERS[:1], T2)
    return spark.createDataFrame(rows * request.param, SESSION_SCHEMA)


def test_lock_waits_longest_first(sessions):
    report = plans.lock_wait_report(sessions)
    assert report.columns == LOCK_WAIT_COLUMNS
    assert labels(report) == ["a:1", "a:2", "a:3"]


@pytest.mark.parametrize("max_rows", [1_000_000, 0], ids=["broadcast", "shuffle"])
def test_blockers_were_there_before_the_longest_wait(sessions, max_rows):
    report = plans.lock_blocker_candidates(sessions, max_rows)
    assert report.columns == BLOCKER_COLUMNS
    assert labels(report) == ["a:15", "a:10", "a:14", "a:11"]
    rows = report.collect()
    assert {(r["waiting_sessions"], r["longest_wait_seconds"]) for r in rows} == {(3, 300)}
    assert rows[0]["kill_cmd"] == "KILL 15;"


def test_snapshots_without_waits_have_no_candidates(sessions):
    no_waits = sessions.where("server_id = 'b' OR captured_at > '2024-01-01 12:00:30'")
    assert plans.lock_blocker_candidates(no_waits).count() == 0
    assert plans.lock_wait_report(no_waits).count() == 0
