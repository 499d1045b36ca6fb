"""Reading and writing snapshots: round trips, schema checks and plans without Python."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from fixtures import edge_sessions
from fleet_triage import plans
from fleet_triage.schema import SESSION_COLUMNS
from fleet_triage.sources.archive import read_archive, write_archive
from fleet_triage.sources.processlist import read_processlist
from fleet_triage.sources.scripts import read_kill_scripts, write_kill_scripts


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_round_trip_keeps_empty_null_and_multiline_text(spark, scratch_dir, fmt):
    sessions = edge_sessions(spark)
    path = os.path.join(scratch_dir, f"snapshots.{fmt}")
    sessions.write.format(fmt).save(path)
    back = read_processlist(spark, path, format=fmt)
    assert back.columns == SESSION_COLUMNS
    assert_same_rows(rows_of(back), rows_of(sessions))
    texts = {r["id"]: (r["state"], r["info"]) for r in back.where("server_id = 'a'").collect()}
    assert texts[1] == ("", None)
    assert texts[9][1] == "SELECT \"a\",\n'한글'"
    assert texts[10] == (None, None)


def test_archive_round_trip_puts_the_partition_column_back(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    write_archive(edge_sessions(spark, copies=2), path)
    back = read_archive(spark, path)
    assert back.columns == SESSION_COLUMNS
    assert_same_rows(rows_of(back), rows_of(edge_sessions(spark)))
    assert sorted(d for d in os.listdir(path) if not d.startswith((".", "_"))) == ["server_id=a", "server_id=b"]


def test_missing_required_column_is_rejected(spark, scratch_dir):
    path = os.path.join(scratch_dir, "no_user")
    edge_sessions(spark).drop("user").write.parquet(path)
    with pytest.raises(ValueError, match="user"):
        read_processlist(spark, path)


def test_non_integer_id_is_rejected(spark, scratch_dir):
    path = os.path.join(scratch_dir, "float_id")
    edge_sessions(spark).withColumn("id", F.col("id").cast("double")).write.parquet(path)
    with pytest.raises(TypeError, match="id"):
        read_processlist(spark, path)


def test_null_in_never_null_column_fails_the_job(spark, scratch_dir):
    path = os.path.join(scratch_dir, "null_host")
    edge_sessions(spark).withColumn("host", F.when(F.col("id") == 3, None).otherwise(F.col("host"))) \
        .write.parquet(path)
    with pytest.raises(PySparkException, match="host"):
        read_processlist(spark, path).collect()
    assert read_processlist(spark, path, check=False).count() == 12


def test_unsupported_format_is_rejected(spark, scratch_dir):
    with pytest.raises(ValueError, match="csv"):
        read_processlist(spark, scratch_dir, format="csv")


@pytest.mark.parametrize("report", [
    lambda df: plans.activity_report(df),
    lambda df: plans.idle_report(df, "app", 3600),
    lambda df: plans.lock_blocker_candidates(df),
    lambda df: plans.session_lifetimes(df),
])
def test_report_plans_stay_in_the_jvm(spark, report):
    plan = report(edge_sessions(spark))._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_one_task_writes_a_servers_scripts_of_a_month(spark, scratch_dir):
    report = spark.range(120).selectExpr(
        "concat('db', id % 3) AS server_id", "timestamp_ntz'2026-02-01' + make_interval(0, 0, 0, cast(id % 20 AS int)) AS captured_at",
        "id", "1 AS running_seconds", "concat('KILL ', id, ';') AS kill_cmd")
    path = os.path.join(scratch_dir, "scripts")
    write_kill_scripts(report, path)
    for server in range(3):
        folder = os.path.join(path, f"server_id=db{server}")
        files = [f for _, _, names in os.walk(folder) for f in names if f.startswith("part-")]
        assert len(files) == 20
        assert len({f.split("-")[1] for f in files}) == 1
    assert read_kill_scripts(spark, path).count() == 120
