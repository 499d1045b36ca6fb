"""Idle sessions per account and the outcome of termination requests, on made-up rows."""

from __future__ import annotations

import datetime as dt

from fleet_triage import plans
from fleet_triage.schema import SESSION_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0)
LATER = T0 + dt.timedelta(minutes=1)


def _row(server, at, i, user, command, time):
    return (server, at, i, user, "h:1", "shop", command, time, "", None)


def test_idle_sessions_by_account_and_cluster(spark):
    servers = spark.createDataFrame([("r", "web"), ("s", "web")], "server_id STRING, cluster STRING")
    rows = [_row("r", T0, 1, "app", "Sleep", 4000),
            _row("r", LATER, 1, "APP ", "Sleep", 4060),    # the same connection again
            _row("s", T0, 1, "app", "Sleep", 7200),
            _row("s", T0, 2, "app", "Sleep", 3600),        # not over the threshold
            _row("s", T0, 3, "app", "Query", 9000),        # busy
            _row("x", T0, 1, "app", "Sleep", 5000),        # server missing from the inventory
            _row("r", T0, 5, "etl", "Sleep", 3601)]
    report = plans.idle_sessions_by_account(spark.createDataFrame(rows * 2, SESSION_SCHEMA), servers)
    assert [tuple(r) for r in report.select(
        "account", "cluster", "idle_sessions", "servers", "longest_idle_seconds").collect()] == [
        ("app", "web", 2, 2, 7200), ("app", None, 1, 1, 5000), ("etl", "web", 1, 1, 3601)]


def test_requests_with_their_outcome_and_per_operator(spark):
    sessions = spark.createDataFrame(
        [_row("r", T0, 1, "app", "Sleep", 50), _row("r", T0, 2, "etl", "Query", 5),
         _row("r", LATER, 2, "etl", "Query", 65)] * 2, SESSION_SCHEMA)
    soon = dt.timedelta(seconds=10)
    requests = spark.createDataFrame(
        [(1, "r", T0, 1, T0 + soon, "ana"),          # gone in the next snapshot
         (2, "r", T0, 2, T0 + soon, "ana"),          # still there
         (3, "r", T0, 9, T0 + soon, "ana"),          # names no stored session
         (4, "r", LATER, 2, LATER + soon, "ben")],   # no later snapshot
        "request_id LONG, server_id STRING, captured_at TIMESTAMP_NTZ, id LONG, requested_at TIMESTAMP_NTZ, "
        "requested_by STRING")
    outcome = plans.kill_request_outcome(sessions, requests).orderBy("request_id")
    assert [tuple(r) for r in outcome.select("request_id", "matched", "target_user", "target_command").collect()] == [
        (1, True, "app", "Sleep"), (2, True, "etl", "Query"), (3, False, None, None), (4, True, "etl", "Query")]
    per_operator = plans.kill_requests_by_operator(sessions, requests)
    assert [tuple(r) for r in per_operator.collect()] == [("ana", 3, 2, 3, 1), ("ben", 1, 1, 0, 0)]
