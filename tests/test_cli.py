"""The command-line runner: job selection, options and output."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, rows_of
from fleet_triage import jobs
from fleet_triage.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert {"idle_report_over_threshold", "lock_blocker_candidates", "triage_run"} <= set(names)
    assert "_snapshots" not in names and "read_processlist" not in names


def test_writes_the_job_result_with_its_options(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch_dir, "idle")
    assert main(["idle_report_over_threshold", tables, "--out", out, "--user", "svc_catalog",
                 "--over-seconds", "7200"]) == 0
    expected = jobs.idle_report_over_threshold(spark, tables, user="svc_catalog", over_seconds=7200)
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(expected))


def test_rejects_an_option_the_job_does_not_take(data_dir):
    with pytest.raises(SystemExit):
        main(["lock_wait_report", f"{data_dir}/sf0.001", "--show", "1", "--user", "app"])
