"""Statement shapes against a plain character-by-character lexer, and the reports that rest on them."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import duckdb_over, rows_of, sql_rows
from fleet_triage import jobs, plans
from fleet_triage import statement_sql as S
from fleet_triage.functions import named_tables, statement_digest, statement_shape
from fleet_triage.schema import SESSION_SCHEMA

T0 = dt.datetime(2024, 3, 1)
SPACE = " \t\n\x0b\f\r"


def _word_char(c: str) -> bool:
    return (c.isascii() and c.isalnum()) or c in "_$." or ord(c) > 127


def plain_tokens(text: str) -> list[str]:
    """The tokens of a statement, read one character at a time."""
    tokens, i = [], 0
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    while i < len(text):
        c = text[i]
        if text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
        elif c == "#" or text.startswith("-- ", i):
            end = text.find("\n", i)
            i = len(text) if end < 0 else end
        elif c in SPACE:
            i += 1
        elif c in "'\"":
            i += 1
            while i < len(text):
                if text[i] == "\\":
                    i += 2
                elif text.startswith(c * 2, i):
                    i += 2
                elif text[i] == c:
                    i += 1
                    break
                else:
                    i += 1
            tokens.append("?")
        elif c == "`" or _word_char(c):
            start = i
            while i < len(text) and (text[i] == "`" or _word_char(text[i])):
                if text[i] == "`":
                    end = text.find("`", i + 1)
                    i = len(text) if end < 0 else end + 1
                else:
                    i += 1
            word = text[start:i]
            number = word[0] in "0123456789" or (word[0] == "." and word[1:2] in tuple("0123456789"))
            tokens.append("?" if number else word)
        else:
            tokens.append(c)
            i += 1
    for long, short in ((["?", ",", "?"], ["?"]), (["(", "?", ")", ",", "(", "?", ")"], ["(", "?", ")"])):
        kept: list[str] = []
        for token in tokens:
            kept.append(token)
            if kept[-len(long):] == long:
                kept[-len(long):] = short
        tokens = kept
    return tokens


# Made-up statements with every kind of token, closed and unclosed.
STATEMENTS = [
    "", "   ", "-- only a comment", "--x", "-- x\nSELECT 1", "a--b", "a-- b", "/* open", "/**/", "/*/ a */ b", "'open", "'it''s'", "'a' 'b'",
    "'back\\'slash'", "'end\\", '"a""b" = "c', "SELECT .5, 1.5e3, .x, ., 1a, a1 FROM t1 # tail\nWHERE x='#'",
    "SELECT * FROM `my table`.`x``y` WHERE `open", "SELECT `a ? , ? b`, ?, ?", "IN (1,2,3)", "VALUES (1,2),(3,'x'),(4,5)",
    "(1),(2),3", "f(?) , (?)", "İSTANBUL ÅSA 한글 😀 ÄÖ", "a\x00b\x1fc", "SELECT 1;;", "x'1F' b'01' N'a'", "1,2,,3", "(1,(2),(3))",
    "`1` 1`a b` .`x`", "SELECT 'a\nb' -- c\r\nFROM t", "?,?,? , (?),(?)", "\\ \\' x",
]


def test_digest_equals_a_plain_lexer(spark):
    rng = random.Random(7)
    pieces = ["'", '"', "`", "\\", "/*", "*/", "-- ", "--", "#", "\n", " ", ",", "(", ")", "?", "1", ".", "a", "B", "é", "😀",
              "(1),(2)", "1,2", "from", "\t", "\x00", "''", "$"]
    texts = STATEMENTS + ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(4000)]
    rows = spark.createDataFrame([(t,) for t in texts], "info string").select(
        "info", statement_digest(F.col("info")).alias("digest")).collect()
    for row in rows:
        assert row["digest"] == " ".join(plain_tokens(row["info"])), repr(row["info"])


def test_very_long_statements_and_null(spark):
    many = ",".join(map(str, range(300_000)))
    pairs = ",".join(["(1,'x')"] * 200_000)
    rows = [(f"SELECT 1 FROM t WHERE a IN ({many})",), (f"INSERT INTO t VALUES {pairs}",), ("'" + "x\\'" * 400_000,),
            ("a" * 2_000_000,), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "info string").select(statement_digest(F.col("info"))).collect()]
    assert found == ["select ? from t where a in ( ? )", "insert into t values ( ? )", "?", "a" * 2_000_000, None]


@pytest.mark.parametrize("statement,tables", [
    ("SELECT * FROM Orders o JOIN shop2.`Items` i", [("shop", "orders"), ("shop2", "items")]),
    ("UPDATE LOW_PRIORITY IGNORE a.b.c SET x = 1", [("a.b", "c")]),
    ("SELECT 1 FROM t FOR UPDATE", [("shop", "t")]),
    ("INSERT INTO t VALUES (1) ON DUPLICATE KEY UPDATE n = 2", [("shop", "t")]),
    ("DROP TABLE IF EXISTS x", [("shop", "x")]),
    ("CREATE TABLE IF NOT EXISTS `a b` (id int)", [("shop", "a b")]),
    ("SELECT 1 FROM (SELECT 2 FROM t) x, t", [("shop", "t")]),
    ("SELECT 1 FROM 'x'", []), ("SELECT 1 FROM 5x", []), ("UPDATE", []), ("FROM ignore", []),
    ("FROM update z", [("shop", "update"), ("shop", "z")]), ("xfrom t", []), ("from if", [("shop", "if")]),
])
def test_named_tables(spark, statement, tables):
    df = spark.createDataFrame([(statement, "Shop")], "info string, db string")
    found = df.select(named_tables(statement_shape(F.col("info")), F.col("db"))).first()[0]
    assert sorted(map(tuple, found)) == sorted(tables)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,sql,key", [
    ("statement_digest_report", S.STATEMENT_DIGEST_REPORT_SQL, ["digest"]),
    ("lock_contention_by_table", S.LOCK_CONTENTION_BY_TABLE_SQL, ["server_id", "table_schema", "table_name"]),
    ("overload_incidents", S.OVERLOAD_INCIDENTS_SQL, ["server_id", "started_at"]),
    ("connection_leak_trends", S.CONNECTION_LEAK_TRENDS_SQL, ["server_id", "account"]),
    ("runaway_statements", S.RUNAWAY_STATEMENTS_SQL, ["server_id", "captured_at", "id"]),
    ("quiet_hours_by_table", S.QUIET_HOURS_BY_TABLE_SQL, ["server_id", "table_schema", "table_name"]),
    ("idle_timeout_effects", S.IDLE_TIMEOUT_EFFECTS_SQL, ["account", "limit_seconds"]),
], ids=lambda x: x if isinstance(x, str) and "\n" not in x else "")
def test_job_matches_reference_sql(spark, data_dir, scale, name, sql, key):
    tables = f"{data_dir}/{scale}"
    result = getattr(jobs, name)(spark, tables)
    columns, expected = sql_rows(duckdb_over(tables), sql)
    assert result.columns == columns
    at = [columns.index(k) for k in key]

    def keyed(rows):
        return sorted(rows, key=lambda r: [(r[i] is None, r[i]) for i in at])

    found = rows_of(result)
    assert len(found) == len(expected) and found
    for row, wanted in zip(keyed(found), keyed(expected)):
        assert all(map(_close, row, wanted)), f"{row!r} != {wanted!r}"


def _session(server, minute, id, info=None, time=1, state="", user="app", command="Query", db="shop", host="10.0.0.1:1"):
    return (server, T0 + dt.timedelta(minutes=minute), id, user, host, db, command, time, state, info)


def test_load_counts_sessions_per_snapshot_of_their_server(spark):
    rows = [_session("a", 0, 1, "SELECT 1"), _session("a", 0, 2, "select  2", 9), _session("a", 1, 1),
            _session("b", 0, 1, "SELECT 'x' -- y", 9), _session("b", 0, 3, ""), _session("b", 0, 4, "/* c */")]
    found = plans.statement_digest_report(spark.createDataFrame(rows * 3, SESSION_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("", 2.0, 1, T0, 1, ""), ("select ?", 2.0, 2, T0, 9, "select  2")]


def test_lock_queues_count_each_session_once_per_table(spark):
    waiting = "Waiting for table metadata lock "
    rows = [_session("a", 0, 1, "ALTER TABLE t ADD x INT", 50, waiting), _session("a", 0, 2, "SELECT 1 FROM t JOIN t", 40, waiting),
            _session("a", 0, 3, "SELECT 2 FROM T", 90), _session("a", 0, 4, "DELETE FROM t", 80), _session("a", 1, 5, "DELETE FROM t", 80),
            _session("a", 2, 6, "UPDATE u SET x = 1", 7, waiting, db=None), _session("a", 2, 7, "SELECT 2 FROM t", 7, "locked")]
    found = plans.lock_contention_by_table(spark.createDataFrame(rows * 2, SESSION_SCHEMA)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == [
        ("a", "shop", "t", 1, 2, 50, "delete from t"), ("a", None, "u", 1, 1, 7, None)]


def test_an_incident_lasts_across_days_and_gaps(spark):
    counts = {0: 1, 600: 1, 1200: 1, 1439: 3, 1441: 2, 5000: 4, 5001: 1, 5002: 1, 5003: 2}
    rows = [_session("a", m, i, f"SELECT {i} FROM t{m % 2}") for m, n in counts.items() for i in range(n)]
    rows += [_session("idle", m, 1, None) for m in range(3)]
    found = plans.overload_incidents(spark.createDataFrame(rows, SESSION_SCHEMA)).collect()
    at = [T0 + dt.timedelta(minutes=m) for m in (1439, 5000, 5003)]
    assert sorted(map(tuple, found)) == [("a", at[0], at[1], 3, 1.0, 4, "select ? from t1"),
                                         ("a", at[2], at[2], 1, 1.0, 2, "select ? from t1")]


def test_growth_ignores_a_constant_number_of_idle_connections(spark):
    idle = {"command": "Sleep "}
    rows = [_session("a", 720 * day, i, user="leaky ", **idle) for day in range(5) for i in range(day)]
    rows += [_session("a", 720 * day, 100 + i, user="Steady", **idle) for day in range(5) for i in range(3)]
    rows += [_session("b", 0, 1, user="once", **idle)]
    found = plans.connection_leak_trends(spark.createDataFrame(rows * 2, SESSION_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("a", "leaky", 5, 2.0, 4, 2.0), ("a", "steady", 5, 3.0, 3, 0.0),
                                         ("b", "once", 1, 1.0, 1, None)]


def test_a_statement_runs_away_only_against_its_own_shape(spark):
    rows = [_session("a", 0, i, f"SELECT {i} FROM t", seconds) for i, seconds in enumerate([0, 0, 0, 60, 61])]
    rows += [_session("a", 0, 10 + i, "OPTIMIZE TABLE t", 9000) for i in range(3)]
    rows += [_session("b", 1, 1, "select 'x'  from T", 500), _session("b", 1, 2, None, 9999)]
    found = plans.runaway_statements(spark.createDataFrame(rows * 2, SESSION_SCHEMA)).collect()
    # Seconds of the shape are 0, 0, 0, 60, 61 and 500: half of 0 + 60 is usual.
    assert [(r.kill_cmd, r.usual_seconds, r.times_usual, r.query) for r in found] == [
        ("KILL 1;", 30.0, 500 / 30, "select 'x'  from T")]


def test_an_hour_without_snapshots_is_not_quiet(spark):
    rows = [_session("a", 60 * 2, 1, "SELECT 1 FROM t, t JOIN t", 5), _session("a", 60 * 2, 2, "SELECT 1 FROM u", 7, db=None),
            _session("a", 60 * 3, 3, "SELECT 1 FROM t", 9), _session("a", 60 * 27, 4), _session("a", 60 * 5, 5, "SELECT 1"),
            _session("a", 60 * 6, 6), _session("b", 60 * 4, 1, "DELETE FROM t", 3)]
    found = plans.quiet_hours_by_table(spark.createDataFrame(rows * 2, SESSION_SCHEMA)).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[2])) == [
        ("a", "shop", "t", 6, 0.0, 1.0, None), ("a", None, "u", 6, 0.0, 1.0, None), ("b", "shop", "t", 4, 1.0, 1.0, 3)]
