"""Upserting ingested lines into the session history, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fixtures import CAPTURED, session_rows
from fleet_triage import plans
from fleet_triage.schema import SESSION_COLUMNS, SESSION_SCHEMA

VALID_SCHEMA = T.StructType(list(SESSION_SCHEMA.fields) + [
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
])
R = dt.datetime(2024, 1, 2)

# Stored history, each row kept twice as a collector might deliver it: (server, id, user, command, time)
HISTORY = [("a", 1, "app", "Sleep", 10), ("a", 2, "app", "Query", 20), ("b", 1, "etl", "Sleep", 30)]
# Valid lines: (server, id, user, command, time, received_at, line_no)
LINES = [
    ("a", 1, "app", "Sleep", 11, R, 1),                              # replaces a:1
    ("a", 2, "app", "Sleep", 21, R, 2),                              # loses to the later line
    ("a", 2, "app", "Sleep", 22, R + dt.timedelta(seconds=1), 3),    # wins a:2 by arrival
    ("c", 9, "new", "Query", 5, R, 4),                               # loses to the larger line number
    ("c", 9, "new", "Query", 6, R, 5),                               # inserted as c:9
]


def rows(spark, spec):
    return spark.createDataFrame(
        session_rows([(s, i, u, c, t, "", None) for s, i, u, c, t in spec]), SESSION_SCHEMA)


def valid_lines(spark):
    typed = session_rows([(s, i, u, c, t, "", None) for s, i, u, c, t, _, _ in LINES])
    return spark.createDataFrame(
        [row + (rec, no) for row, (*_, rec, no) in zip(typed, LINES)], VALID_SCHEMA)


def as_dict(df):
    return {(r["server_id"], r["id"]): (r["user"], r["command"], r["time"])
            for r in df.select(*SESSION_COLUMNS).collect()}


def test_lines_replace_or_insert_by_session_key(spark):
    history = rows(spark, HISTORY * 2)
    merged = plans.merge_history(history, valid_lines(spark))
    assert merged.count() == 4
    assert as_dict(merged) == {
        ("a", 1): ("app", "Sleep", 11),
        ("a", 2): ("app", "Sleep", 22),
        ("b", 1): ("etl", "Sleep", 30),
        ("c", 9): ("new", "Query", 6),
    }
    assert {r["captured_at"] for r in merged.collect()} == {CAPTURED}


def test_merging_the_same_lines_again_changes_nothing(spark):
    lines = valid_lines(spark)
    once = plans.merge_history(rows(spark, HISTORY * 2), lines)
    twice = plans.merge_history(once, lines)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_rows_and_lines_are_shuffled_once(spark):
    merged = plans.merge_history(rows(spark, HISTORY * 2), valid_lines(spark))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_rows_without_a_whole_key_are_neither_replaced_nor_lost(spark):
    unnamed = [("a", None, "app", "Sleep", 1)]
    line = valid_lines(spark).limit(1).selectExpr(
        *["CAST(NULL AS BIGINT) AS id" if c == "id" else c for c in VALID_SCHEMA.fieldNames()])
    merged = plans.merge_history(rows(spark, unnamed * 2), line)
    assert sorted((r["id"], r["time"]) for r in merged.collect()) == [(None, 1), (None, 11)]
