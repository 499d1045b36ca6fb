"""The triage run's written outputs, checked against rows worked out by hand."""

from __future__ import annotations

import os
import sys

from fixtures import EDGE_ROWS, edge_sessions

from fleet_triage import plans
from fleet_triage.sources.scripts import read_kill_scripts

TARGETS = [("a", 1, "app", 7200), ("a", 8, "APP ", 5000), ("b", 5000000000, "app", 4000),
           ("a", 3, "app", 3601), ("a", 4, "app", 3601)]


def test_triage_writes_reports_scripts_and_what_remains(spark, scratch_dir):
    out = plans.triage(edge_sessions(spark, copies=3), f"{scratch_dir}/run", "app", 3600)

    activity = spark.read.parquet(out.activity_report)
    assert sorted((r["server_id"], r["id"], r["kill_cmd"], r["running_seconds"], r["query"])
                  for r in activity.collect()) == sorted(
        ((s, i, f"KILL {i};", t, info) for s, i, _, _, t, _, info in EDGE_ROWS), key=lambda r: r[:2])

    idle = spark.read.parquet(out.idle_report).collect()
    assert sorted((r["server_id"], r["id"], r["user"], r["running_seconds"]) for r in idle) == sorted(TARGETS)

    lines = read_kill_scripts(spark, out.kill_scripts).collect()
    assert sorted((r["server_id"], r["line"], r["kill_cmd"]) for r in lines) == [
        ("a", 1, "KILL 1;"), ("a", 2, "KILL 8;"), ("a", 3, "KILL 3;"), ("a", 4, "KILL 4;"),
        ("b", 1, "KILL 5000000000;")]

    left = plans.remaining_sessions(spark, out).collect()
    assert sorted((r["server_id"], r["id"]) for r in left) == [
        ("a", 2), ("a", 5), ("a", 6), ("a", 7), ("a", 9), ("a", 10), ("b", 1)]


def test_only_targeted_sessions_are_written_beside_what_remains(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sys.modules["fleet_triage.plans.triage"], "new_output_dir", lambda spark, name: f"{scratch_dir}/{name}")
    plans.triage(edge_sessions(spark, copies=3), f"{scratch_dir}/run", "app", 3600)
    (beside,) = [f for f in os.listdir(scratch_dir) if f != "run"]
    assert spark.read.parquet(f"{scratch_dir}/{beside}").count() == len(TARGETS)
