"""Sessions on retired servers and idle sessions per client machine, on made-up rows."""

from __future__ import annotations

import datetime as dt

from fleet_triage import plans
from fleet_triage.plans.reports import RETIRED_SERVER_COLUMNS
from fleet_triage.schema import SESSION_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0)
SERVERS_SCHEMA = ("server_id STRING, cluster STRING, region_code STRING, engine_version STRING, "
                  "max_connections INT, added_at TIMESTAMP_NTZ, retired_at TIMESTAMP_NTZ")


def _row(server, at, i, user, host, command, time):
    return (server, at, i, user, host, "shop", command, time, "", None)


def test_sessions_after_retirement_only(spark):
    # Made-up inventory: r retired at T0, s in service; x is missing from it.
    servers = spark.createDataFrame(
        [("r", "web", "eu", "8.0", 100, T0 - dt.timedelta(days=90), T0),
         ("s", "web", "eu", "8.0", 100, T0 - dt.timedelta(days=90), None)], SERVERS_SCHEMA)
    later = T0 + dt.timedelta(minutes=1)
    rows = [_row("r", T0, 1, "app", "h:1", "Sleep", 50),      # at the retirement instant: not after
            _row("r", later, 1, "app", "h:1", "Sleep", 110),
            _row("r", later, 2, "etl", "h:2", "Query", 5),
            _row("s", later, 3, "app", "h:3", "Sleep", 999),
            _row("x", later, 4, "app", "h:4", "Sleep", 999)]
    df = spark.createDataFrame(rows * 2, SESSION_SCHEMA)
    report = plans.retired_server_sessions(df, servers)
    assert report.columns == RETIRED_SERVER_COLUMNS
    assert [(r["server_id"], r["id"], r["retired_at"], r["kill_cmd"]) for r in report.collect()] == [
        ("r", 1, T0, "KILL 1;"), ("r", 2, T0, "KILL 2;")]


def test_idle_sessions_grouped_by_client_machine(spark):
    t1 = T0 + dt.timedelta(minutes=1)
    rows = [_row("a", T0, 1, "app", "10.0.0.1:5000", "Sleep", 4000),
            _row("a", t1, 1, "app", "10.0.0.1:5000", "Sleep", 4060),
            _row("b", T0, 7, "APP ", "10.0.0.1:6001", "sleep", 7200),
            _row("b", T0, 8, "etl", "10.0.0.1:6002", "Sleep", 3601),
            _row("b", T0, 9, "etl", "10.0.0.1:6003", "Sleep", 3600),   # not over the threshold
            _row("a", T0, 2, "app", "localhost", "Sleep", 5000),
            _row("a", T0, 3, "system user", "", "Sleep", 9000),
            _row("a", T0, 4, "app", "[::1]:3306", "Sleep", 3700),
            _row("a", T0, 5, "app", "db-proxy", "Sleep", 3800),
            _row("a", T0, 6, "app", "10.0.0.2:1", "Query", 9999)]     # busy, not idle
    df = spark.createDataFrame(rows * 2, SESSION_SCHEMA)
    result = plans.idle_sessions_by_client(df, 3600)
    assert [tuple(r) for r in result.collect()] == [
        ("10.0.0.1", 3, 2, 2, 7200),
        ("", 1, 1, 1, 9000),
        ("[::1]", 1, 1, 1, 3700),
        ("db-proxy", 1, 1, 1, 3800),
        ("localhost", 1, 1, 1, 5000),
    ]


RUNS_SCHEMA = ("run_id BIGINT, server_id STRING, captured_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, "
               "finished_at TIMESTAMP_NTZ, status STRING, attempt INT, rows_reported INT, error STRING")


def test_collector_health_per_server(spark):
    t1 = T0 + dt.timedelta(minutes=1)
    # Made-up collector log: server a fails twice at the same start time (the
    # larger run id is the latest), then succeeds on a retry; b never fails;
    # c reports "OK", which is not exactly ok.
    runs = spark.createDataFrame([
        (1, "a", None, T0, T0, "timeout", 1, None, "read timeout after 30s"),
        (2, "a", None, T0, None, "crashed", 1, None, "Too many connections"),
        (3, "a", T0, t1, t1, "ok", 2, 10, None),
        (4, "b", T0, T0, T0, "ok", 1, 5, None),
        (5, "c", T0, T0, T0, "OK", 1, 5, None),
    ], RUNS_SCHEMA)
    result = [tuple(r) for r in plans.collector_run_health(runs).collect()]
    assert result == [
        ("a", 3, 2, 1, T0, "Too many connections"),
        ("c", 1, 1, 0, T0, None),
        ("b", 1, 0, 0, None, None),
    ]
