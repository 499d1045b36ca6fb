"""Run one triage job from the command line, for ``spark-submit`` or ``python -m``.

    python -m fleet_triage idle_report_over_threshold /data/fleet --out /data/out/idle --user svc_checkout
    python -m fleet_triage lock_blocker_candidates /data/fleet --show 20

The job reads the tables in the given folder and its result is written as
Parquet to ``--out`` (a new folder), or its first ``--show`` rows are printed.
``--user``, ``--over-seconds`` and ``--cluster`` are passed to jobs that take
them. The Spark session comes from the environment (``spark-submit`` settings
or a local session); set ``spark.checkpoint.dir`` to a shared folder on a
cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleet_triage import jobs

PASSED_THROUGH = {"user": "user", "over_seconds": "over_seconds", "cluster": "cluster"}


def job_names() -> list[str]:
    """Every public job of ``fleet_triage.jobs`` that takes (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleet_triage", description="Run one session-triage job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the tables, one <name>.parquet each")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="new folder to write the result to, as Parquet")
    target.add_argument("--show", type=int, metavar="N", help="print the first N rows instead")
    parser.add_argument("--user", help="account for single-account jobs")
    parser.add_argument("--over-seconds", type=int, help="idle threshold in seconds (strict)")
    parser.add_argument("--cluster", help="cluster for the per-cluster report")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    options = {param: getattr(args, attr) for attr, param in PASSED_THROUGH.items()
               if getattr(args, attr) is not None and param in accepted}
    ignored = [attr for attr, param in PASSED_THROUGH.items()
               if getattr(args, attr) is not None and param not in accepted]
    if ignored:
        parser.error(f"{args.job} does not take: {', '.join(ignored)}")

    # A batch run needs no web page; stage times go to the event log if one is configured.
    spark = (SparkSession.builder.appName(f"fleet_triage {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = fn(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
