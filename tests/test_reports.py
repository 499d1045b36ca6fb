"""Reports, filters and terminations on the edge-case process list, with their exact order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import CAPTURED, edge_sessions, labels
from fleet_triage import operators as ops
from fleet_triage import plans
from fleet_triage.functions import kill_command
from fleet_triage.schema import ACTIVITY_COLUMNS, IDLE_COLUMNS
from fleet_triage.sources.scripts import read_kill_scripts, write_kill_scripts

ALL_LONGEST_FIRST = "a:10 a:6 a:7 a:1 a:8 b:5000000000 a:3 a:4 a:2 b:1 a:9 a:5".split()


@pytest.fixture(scope="module", params=[1, 2], ids=["once", "stored-twice"])
def sessions(request, spark):
    return edge_sessions(spark, copies=request.param)


def test_activity_report_ranks_every_session(sessions):
    report = plans.activity_report(sessions)
    assert report.columns == ACTIVITY_COLUMNS
    assert labels(report) == ALL_LONGEST_FIRST


def test_activity_report_for_one_account(sessions):
    assert labels(plans.activity_report(sessions, user="etl")) == ["a:7", "a:9"]


def test_idle_report_matches_case_and_trailing_spaces(sessions):
    report = plans.idle_report(sessions, "app")
    assert report.columns == IDLE_COLUMNS
    assert labels(report) == "a:1 a:8 b:5000000000 a:3 a:4 a:2 a:5".split()


def test_idle_report_exact(sessions):
    assert labels(plans.idle_report(sessions, "app", exact=True)) == \
        "a:1 b:5000000000 a:3 a:4 a:2 a:5".split()


def test_idle_report_unknown_account_is_empty(sessions):
    assert labels(plans.idle_report(sessions, "nobody")) == []


def test_idle_threshold_is_strict(sessions):
    assert labels(plans.idle_report(sessions, "app", over_seconds=3600)) == \
        "a:1 a:8 b:5000000000 a:3 a:4".split()


def test_zero_threshold_differs_from_none(sessions):
    assert labels(plans.idle_report(sessions, "app", over_seconds=0)) == \
        "a:1 a:8 b:5000000000 a:3 a:4 a:2".split()


def test_termination_leaves_the_rest(sessions):
    targets = plans.idle_report(sessions, "app", over_seconds=3600)
    left = ops.distinct_sessions(ops.without_sessions(sessions, targets))
    assert sorted(labels(left)) == sorted("a:2 a:5 a:6 a:7 a:9 a:10 b:1".split())


def test_termination_ignores_unknown_repeated_and_other_snapshot_targets(spark, sessions):
    later = CAPTURED + dt.timedelta(minutes=5)
    targets = spark.createDataFrame(
        [("a", CAPTURED, 1), ("a", CAPTURED, 1), ("a", CAPTURED, 999), ("b", later, 1)],
        "server_id string, captured_at timestamp_ntz, id bigint")
    left = ops.distinct_sessions(ops.without_sessions(sessions, targets))
    assert sorted(labels(left)) == sorted(a for a in ALL_LONGEST_FIRST if a != "a:1")


def test_report_subsets(sessions):
    def keys(df):
        return set(map(tuple, df.select("server_id", "captured_at", "id").collect()))

    over = keys(plans.idle_report(sessions, "app", over_seconds=3600))
    idle = keys(plans.idle_report(sessions, "app"))
    everything = keys(plans.activity_report(sessions))
    assert over <= idle <= everything
    assert len(everything) == 12


def test_kill_scripts_one_file_per_snapshot_longest_first(sessions, scratch_dir):
    out = f"{scratch_dir}/scripts"
    write_kill_scripts(plans.idle_report(sessions, "app", over_seconds=3600), out)
    lines = read_kill_scripts(sessions.sparkSession, out).orderBy("server_id", "line").collect()
    assert [(r["server_id"], r["line"], r["kill_cmd"]) for r in lines] == [
        ("a", 1, "KILL 1;"), ("a", 2, "KILL 8;"), ("a", 3, "KILL 3;"), ("a", 4, "KILL 4;"),
        ("b", 1, "KILL 5000000000;"),
    ]


def test_kill_command_of_null_id_is_null(spark):
    df = spark.createDataFrame([(None,), (5000000000,)], "id bigint")
    assert [r[0] for r in df.select(kill_command(df["id"])).collect()] == [None, "KILL 5000000000;"]


def test_missing_user_column_raises(spark):
    df = edge_sessions(spark).drop("user")
    with pytest.raises(Exception):
        ops.for_user(df, "app").collect()


def test_full_processlist_keeps_long_multiline_text(spark):
    text = ("SELECT * FROM t WHERE id IN (" + ",".join(str(i) for i in range(2000)) + ")\n-- 끝 ✓")[:10000]
    rows = [("a", CAPTURED, 1, "app", "h:1", None, "Query", 3, "executing", text)]
    df = spark.createDataFrame(rows, edge_sessions(spark).schema)
    assert ops.full_processlist(df).collect()[0]["info"] == text


def test_filters_push_down_only_when_exact(sessions, spark, scratch_dir):
    path = f"{scratch_dir}/snap"
    sessions.write.parquet(path)
    df = spark.read.parquet(path)
    exact_plan = ops.sleeping(df, exact=True)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(command,Sleep)" in exact_plan
    assert "PythonUDF" not in plans.idle_report(df, "app", 3600)._jdf.queryExecution().executedPlan().toString()


def test_longest_sessions_ranks_distinct_rows(sessions):
    top = plans.longest_sessions(sessions, 3)
    assert [(r["rank"], r["server_id"], r["id"]) for r in top.collect()] == [
        (1, "a", 10), (2, "a", 6), (3, "a", 7)]


def test_latest_snapshot_wins_per_server(spark):
    older = edge_sessions(spark)
    newer = older.where(F.col("server_id") == "a").where(F.col("id") <= 3).withColumn(
        "captured_at", F.lit(CAPTURED + dt.timedelta(minutes=1)))
    report = plans.latest_activity_report(older.unionByName(newer))
    assert labels(report) == ["a:1", "b:5000000000", "a:3", "a:2", "b:1"]


def test_copies_combine_before_the_first_shuffle(spark, scratch_dir):
    # Read from Parquet so the plan starts at a file scan, as it does on real tables.
    path = f"{scratch_dir}/snap"
    edge_sessions(spark, copies=3).write.parquet(path)
    report = plans.activity_report(spark.read.parquet(path))
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Top-down: the range exchange sorts distinct rows; below it, copies are
    # aggregated on both sides of a hash exchange, the lower one map-side.
    lines = [line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line]
    kinds = ["range" if "rangepartitioning" in line else "hash" if "hashpartitioning" in line else "agg"
             for line in lines]
    assert kinds == ["range", "agg", "hash", "agg"]
