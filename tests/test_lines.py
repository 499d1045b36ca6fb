"""Validation of raw collector lines: which bodies become session rows and which are quarantined."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duckdb_over
from fleet_triage import jobs
from fleet_triage.sources.lines import LINE_SCHEMA, parse_lines, read_quarantine, rejected_rows, valid_rows
from fleet_triage.sources.storage import new_output_dir

GOOD = '{"id": 7, "user": "app", "host": "h:1", "db": null, "command": "Sleep", "time": 5, "state": "", "info": null}'

# Bodies made up for the test, each with whether it must be accepted.
BODIES = [
    (GOOD, True),
    ("  " + GOOD + " \r", True),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": 5, "extra": [1]}', True),
    ('{"id": 7, "user": "\\uc6b4\\uc601", "host": "", "command": "Query", "time": -1, "info": "a\\nb"}', True),
    ('{"Id": 7, "User": "app", "Host": "h:1", "Command": "Sleep", "Time": 5}', False),
    ('{"id": "7", "user": "app", "host": "h:1", "command": "Sleep", "time": 5}', False),
    ('{"id": 7.0, "user": "app", "host": "h:1", "command": "Sleep", "time": 5}', False),
    ('{"id": 18446744073709551615, "user": "app", "host": "h:1", "command": "Sleep", "time": 5}', False),
    ('{"id": 7, "host": "h:1", "command": "Sleep", "time": 5}', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": null}', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": "5"}', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": null, "time": 5}', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": 5', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": 5} {"id": 8}', False),
    ('{"id": 7, "id": 8, "user": "app", "host": "h:1", "command": "Sleep", "time": 5}', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": 4294967296}', False),
    ('{"id": 7, "user": "app", "host": "h:1", "command": "Sleep", "time": 5, "state": 3}', False),
    ('[' + GOOD + ']', False),
    (GOOD + "]", False),  # the last line of an array split into lines
    (GOOD + "] junk", False),
    (GOOD + "],[1", False),
    (GOOD + ',"x"', False),
    (GOOD + ", 1", False),
    ("", False),
    ("   ", False),
]


@pytest.fixture(scope="module")
def parsed(spark):
    t = dt.datetime(2026, 2, 2, 12)
    rows = [("s1", t, t + dt.timedelta(seconds=i), i, body) for i, (body, _) in enumerate(BODIES)]
    rows.append(rows[0])  # the same line delivered twice
    return parse_lines(spark.createDataFrame(rows, LINE_SCHEMA))


def test_validity_of_each_body(parsed):
    valid = {r["line_no"]: r["valid"] for r in parsed.collect()}
    assert [valid[i] for i in range(len(BODIES))] == [ok for _, ok in BODIES]


def test_valid_lines_are_typed_and_counted_once(parsed):
    rows = {r["line_no"]: r for r in valid_rows(parsed).collect()}
    assert sorted(rows) == [i for i, (_, ok) in enumerate(BODIES) if ok]
    assert rows[3]["user"] == "운영" and rows[3]["info"] == "a\nb" and rows[3]["time"] == -1
    assert rows[0]["db"] is None and rows[0]["state"] == ""


def test_rejected_lines_keep_their_body_and_reason(parsed):
    rejected = {r["line_no"]: r for r in rejected_rows(parsed).collect()}
    assert sorted(rejected) == [i for i, (_, ok) in enumerate(BODIES) if not ok]
    for i, r in rejected.items():
        assert r["body"] == BODIES[i][0]
        assert r["reason"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_is_ingested_or_quarantined_once(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    out = new_output_dir(spark, "lines-check")
    ingested = [r["line_no"] for r in jobs.ingest_snapshot_lines(spark, tables, out_dir=out).collect()]
    quarantined = read_quarantine(spark, out).collect()
    rejected = [r["line_no"] for r in quarantined]
    assert len(set(ingested)) == len(ingested) and len(set(rejected)) == len(rejected)
    assert not set(ingested) & set(rejected)
    con = duckdb_over(tables)
    all_lines = {n for (n,) in con.execute("SELECT DISTINCT line_no FROM proc_snapshot_lines").fetchall()}
    assert set(ingested) | set(rejected) == all_lines
    bodies = dict(con.execute("SELECT DISTINCT line_no, body FROM proc_snapshot_lines").fetchall())
    assert all(r["body"] == bodies[r["line_no"]] and r["reason"] for r in quarantined)
