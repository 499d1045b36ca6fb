"""A small process list with the edge cases the triage rules care about.

The rows are made up for the tests: two servers of one snapshot time, ties,
values on and around the one-hour threshold, case and space variants of the
idle command and account, NULLs, multi-line text and an id wider than 32 bits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleet_triage.schema import SESSION_SCHEMA

CAPTURED = dt.datetime(2024, 1, 1)

# (server_id, id, user, command, time, state, info)
EDGE_ROWS = [
    ("a", 1, "app", "Sleep", 7200, "", None),
    ("a", 2, "app", "Sleep", 3600, "", None),
    ("a", 4, "app", "Sleep", 3601, "", None),
    ("a", 3, "app", "Sleep", 3601, "", None),
    ("a", 5, "app", "Sleep", 0, "", None),
    ("a", 6, "app", "Query", 9000, "Waiting for table metadata lock", "ALTER TABLE t ADD c INT"),
    ("a", 7, "etl", "Sleep", 8000, "", None),
    ("a", 8, "APP ", "sleep", 5000, "", None),
    ("a", 9, "etl", "Query", 12, "executing", "SELECT \"a\",\n'한글'"),
    ("a", 10, "system user", "Connect", 86400, None, None),
    ("b", 1, "app", "Query", 30, "executing", "SELECT 1"),
    ("b", 5000000000, "app", "Sleep", 4000, "", None),
]


def session_rows(rows, captured: dt.datetime = CAPTURED) -> list[tuple]:
    return [(s, captured, i, u, "web1:4000", "shop", c, t, st, info) for s, i, u, c, t, st, info in rows]


def edge_sessions(spark: SparkSession, copies: int = 1) -> DataFrame:
    """The edge-case process list, each row stored ``copies`` times."""
    return spark.createDataFrame(session_rows(EDGE_ROWS) * copies, SESSION_SCHEMA)


def labels(df: DataFrame) -> list[str]:
    """Rows as ``server:id`` in their current order."""
    return [f"{r['server_id']}:{r['id']}" for r in df.collect()]
