"""Connection lifetimes on a small snapshot series, against runs worked out by hand."""

from __future__ import annotations

import datetime as dt

from fixtures import session_rows
from fleet_triage import plans
from fleet_triage.plans.lifetimes import LIFETIME_COLUMNS
from fleet_triage.schema import SESSION_SCHEMA

DAY = dt.datetime(2024, 3, 1, 23, 58)
T = [DAY + dt.timedelta(minutes=k) for k in range(5)]  # the series crosses midnight

# Made-up snapshots of server a at T[0..4] and server b at T[0], T[2].
# (server_id, id, user, command, time, state, info)
SERIES = {
    T[0]: [("a", 1, "app", "Sleep", 10, "", None), ("a", 2, "app", "Query", 1, "init", "SELECT 1"),
           ("b", 1, "app", "Sleep", 5, "", None)],
    T[1]: [("a", 1, "app", "Sleep", 70, "", None), ("a", 3, "etl", "Query", 3, "init", "SELECT 3")],
    T[2]: [("a", 1, "app", "Sleep", 130, "", None), ("a", 2, "app", "Query", 2, "init", "SELECT 2"),
           ("a", 4, "etl", "Sleep", 1, "", None), ("b", 1, "app", "Query", 0, "init", "SELECT 4")],
    T[3]: [("a", 4, "etl", "Sleep", 61, "", None), ("a", 9, "cron", "Sleep", 2, "", None)],
    T[4]: [("a", 1, "app", "Sleep", 3, "", None), ("a", 4, "web", "Query", 0, "init", "SELECT 5"),
           ("a", 9, "cron", "Sleep", 62, "", None)],
}

EXPECTED = [
    ("a", 1, "app", T[0], T[2], 3, "Sleep", 130),
    ("a", 4, "etl", T[2], T[3], 2, "Sleep", 61),
    ("a", 9, "cron", T[3], T[4], 2, "Sleep", 62),
    ("b", 1, "app", T[0], T[2], 2, "Query", 0),   # b has no snapshot at T[1]: still consecutive
    ("a", 1, "app", T[4], T[4], 1, "Sleep", 3),   # id 1 came back after a gap: a new life
    ("a", 2, "app", T[0], T[0], 1, "Query", 1),
    ("a", 2, "app", T[2], T[2], 1, "Query", 2),
    ("a", 3, "etl", T[1], T[1], 1, "Query", 3),
    ("a", 4, "web", T[4], T[4], 1, "Query", 0),   # id 4 reused by another account
]


def _sessions(spark, copies=1):
    rows = [r for at, batch in SERIES.items() for r in session_rows(batch, at)]
    return spark.createDataFrame(rows * copies, SESSION_SCHEMA)


def test_runs_of_consecutive_snapshots(spark):
    for copies in (1, 3):
        result = plans.session_lifetimes(_sessions(spark, copies))
        assert result.columns == LIFETIME_COLUMNS
        assert [tuple(r) for r in result.collect()] == EXPECTED


def test_ordinals_count_across_days(spark):
    ordinals = plans.snapshot_ordinals(_sessions(spark, 2)).where("server_id = 'a'").orderBy("captured_at")
    assert [(r["captured_at"], r["ordinal"]) for r in ordinals.collect()] == list(zip(T, range(1, 6)))


# Made-up server c: connection 1 is idle, then runs a statement, then idle again.
BUSY_BETWEEN = {
    T[0]: [("c", 1, "app", "Sleep", 50, "", None), ("c", 2, "app", "Query", 1, "init", "SELECT 6")],
    T[1]: [("c", 1, "app", "Query", 0, "init", "SELECT 7"), ("c", 2, "app", "Query", 2, "init", "SELECT 8")],
    T[2]: [("c", 1, "app", "sleep", 4, "", None), ("c", 2, "app", "Query", 3, "init", "SELECT 9")],
}


def test_idle_runs_break_when_the_connection_is_busy(spark):
    rows = [r for series in (SERIES, BUSY_BETWEEN) for at, batch in series.items()
            for r in session_rows(batch, at)]
    result = plans.idle_connection_runs(spark.createDataFrame(rows * 2, SESSION_SCHEMA))
    assert result.columns == LIFETIME_COLUMNS
    assert [tuple(r) for r in result.collect()] == [
        ("a", 1, "app", T[0], T[2], 3, "Sleep", 130),
        ("a", 4, "etl", T[2], T[3], 2, "Sleep", 61),
        ("a", 9, "cron", T[3], T[4], 2, "Sleep", 62),
        ("a", 1, "app", T[4], T[4], 1, "Sleep", 3),
        ("b", 1, "app", T[0], T[0], 1, "Sleep", 5),
        ("c", 1, "app", T[0], T[0], 1, "Sleep", 50),
        ("c", 1, "app", T[2], T[2], 1, "sleep", 4),
    ]
