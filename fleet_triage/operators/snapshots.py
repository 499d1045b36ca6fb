"""Snapshot-level operators: deduplication and each server's latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from fleet_triage.schema import KEY


def distinct_sessions(df: DataFrame) -> DataFrame:
    """One copy of each session row.

    Rows equal in (server_id, captured_at, id) are whole copies, so a distinct
    over all columns equals a deduplication on the key; unlike
    ``dropDuplicates`` on the key it plans as a hash aggregate rather than a
    sort aggregate.
    """
    return df.distinct()


def latest_snapshot_keys(df: DataFrame) -> DataFrame:
    """(server_id, captured_at) of each server's most recent snapshot.

    Reads only the two key columns and aggregates map-side, so the shuffle
    carries one row per server and task.
    """
    return df.groupBy("server_id").agg(F.max("captured_at").alias("captured_at"))


def in_latest_snapshots(
    df: DataFrame, all_rows: DataFrame | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows of ``df`` that belong to their server's latest snapshot.

    The latest snapshot is taken over ``all_rows`` (default ``df``), so that a
    filter applied to ``df`` does not change which snapshot counts as latest.
    The per-server table holds one row per server; it is broadcast when its
    checked size allows, so the session table is filtered where it is read.
    """
    latest = bounded_broadcast(latest_snapshot_keys(all_rows if all_rows is not None else df),
                               max_rows)
    return df.join(latest, on=KEY, how="left_semi")


def next_snapshot_after(df: DataFrame, probes: DataFrame, at: str) -> DataFrame:
    """``probes`` with ``next_captured_at``: the server's first snapshot taken strictly after ``at``.

    ``probes`` has a ``server_id`` column and a timestamp column ``at``; the
    snapshots are the distinct (server_id, captured_at) of ``df``. The result is
    NULL when the server has no later snapshot, and every probe row is kept.

    An as-of lookup from windows over the narrow snapshot keys. Snapshots and
    probes are bucketed by server and day, so one busy server is spread over
    many window partitions. Within a bucket, rows in descending time order
    carry a running minimum of snapshot times (a probe sorts before a snapshot
    of the same instant, which therefore does not count as after it). A probe
    with no later snapshot in its own bucket takes the first snapshot of the
    server's next day that has one, from a table of one row per server and day.
    """
    snaps = df.select(df["server_id"], df["captured_at"]).distinct()
    marks = snaps.select(
        snaps["server_id"], F.to_date(snaps["captured_at"]).alias("_day"),
        snaps["captured_at"].alias("_t"), F.lit(1).alias("_kind"),
        snaps["captured_at"].alias("_snap"), F.lit(None).cast(probes.schema).alias("_probe"),
    ).unionByName(probes.select(
        probes["server_id"], F.to_date(probes[at]).alias("_day"),
        probes[at].cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_snap"),
        F.struct(*[probes[c] for c in probes.columns]).alias("_probe"),
    ))
    newest_first = (Window.partitionBy("server_id", "_day")
                    .orderBy(F.col("_t").desc(), F.col("_kind").asc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_day = (marks.withColumn("_in_day", F.min("_snap").over(newest_first))
              .where(F.col("_kind") == 0)
              .select("_day", "_in_day", "_probe"))

    days = (snaps.select(snaps["server_id"], F.to_date(snaps["captured_at"]).alias("_day"),
                         snaps["captured_at"].alias("_first"))
            .unionByName(probes.select(probes["server_id"], F.to_date(probes[at]).alias("_day"),
                                       F.lit(None).cast("timestamp_ntz").alias("_first")))
            .groupBy("server_id", "_day").agg(F.min("_first").alias("_first")))
    later_days = (Window.partitionBy("server_id").orderBy(F.col("_day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    next_day = bounded_broadcast(
        days.select("server_id", "_day", F.min("_first").over(later_days).alias("_later")))

    flat = in_day.select("_day", "_in_day", "_probe.*")
    joined = flat.join(next_day, on=["server_id", "_day"], how="left")
    return joined.select(
        *[joined[c] for c in probes.columns],
        F.coalesce(joined["_in_day"], joined["_later"]).alias("next_captured_at"),
    )
