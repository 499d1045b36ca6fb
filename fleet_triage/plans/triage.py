"""End-to-end session triage over a snapshot archive.

The run follows the manual routine an operator applies to one server (look,
rank, narrow to one account's long-idle sessions, write the commands, see what
is left) across a whole fleet's stored snapshots, in one pass:

1. validate the never-null columns, remove copies (combined map-side) and
   write every distinct session once: those that remain as the run's output,
   the targeted ones under the shared checkpoint folder;
2. write the activity report from both, and the idle report from the targeted
   ones, longest first, and the kill scripts from it.

A session is targeted exactly when it passes the idle-report condition, and
copies of a row are identical, so the remaining sessions are the rows that fail
that condition; no join against the targets is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_triage.operators.filters import idle_predicate
from fleet_triage.operators.projections import activity_columns, idle_columns
from fleet_triage.operators.snapshots import distinct_sessions
from fleet_triage.plans.reports import report_order
from fleet_triage.schema import SESSION_COLUMNS
from fleet_triage.sources.processlist import never_null_guard, read_processlist
from fleet_triage.sources.scripts import write_kill_scripts
from fleet_triage.sources.storage import new_output_dir


@dataclass(frozen=True)
class TriageOutputs:
    """Folders a triage run wrote under its output folder."""

    activity_report: str
    idle_report: str
    kill_scripts: str
    remaining_sessions: str


def outputs_under(out_dir: str) -> TriageOutputs:
    base = out_dir.rstrip("/")
    return TriageOutputs(f"{base}/activity_report", f"{base}/idle_report",
                         f"{base}/kill_scripts", f"{base}/remaining_sessions")


def triage(
    df: DataFrame, out_dir: str, user: str, over_seconds: int | None = 3600, exact: bool = False
) -> TriageOutputs:
    """Run the triage over session rows ``df`` and write its outputs under ``out_dir``."""
    spark = df.sparkSession
    path = new_output_dir(spark, "targeted_sessions")
    out = outputs_under(out_dir)
    valid = never_null_guard(df)
    targeted = F.coalesce(idle_predicate(valid, user, over_seconds, exact), F.lit(False))
    remaining = distinct_sessions(valid.where(~targeted)).select(*SESSION_COLUMNS)
    remaining.write.mode("errorifexists").option("compression", "zstd").parquet(out.remaining_sessions)
    distinct_sessions(valid.where(targeted)).write.option("compression", "zstd").parquet(path)
    targets = read_processlist(spark, path, check=False)
    sessions = remaining_sessions(spark, out).unionByName(targets)
    activity = activity_columns(sessions).orderBy(*report_order())
    activity.write.mode("errorifexists").option("compression", "zstd").parquet(out.activity_report)
    idle = idle_columns(targets)
    idle.orderBy(*report_order()).write.mode("errorifexists").option("compression", "zstd").parquet(out.idle_report)
    write_kill_scripts(idle, out.kill_scripts)
    return out


def remaining_sessions(spark: SparkSession, outputs: TriageOutputs) -> DataFrame:
    """The sessions a triage run left, read back from its output folder."""
    return read_processlist(spark, outputs.remaining_sessions, check=False)
