"""Connection lifetimes: how long each connection stays visible across a server's snapshots.

A connection is named by its server, connection id and account. Its observed
life is a run of consecutive snapshots of its server in which it appears; a
snapshot without it ends the run, so an id reused after a restart or a
reconnect starts a new one. Long runs of idle connections are what an idle
threshold is tuned against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.operators.filters import is_sleeping
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.schema import KEY
from fleet_triage.sources.storage import ensure_checkpoint_dir

CONNECTION = ["server_id", "id", "user"]
LIFETIME_COLUMNS = ["server_id", "id", "user", "first_seen", "last_seen", "snapshots",
                    "last_command", "last_seconds"]


def snapshot_ordinals(df: DataFrame) -> DataFrame:
    """(server_id, captured_at, ordinal): each snapshot's 1-based position among its server's.

    Positions are numbered within (server, day) windows and offset by the
    number of the server's snapshots on earlier days, taken from a table of
    one row per server and day; so a server with many snapshots is spread over
    its days rather than sorted in one task.
    """
    snaps = df.select(df["server_id"], df["captured_at"]).distinct().withColumn(
        "_day", F.to_date("captured_at"))
    in_day = snaps.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("server_id", "_day").orderBy("captured_at")))
    per_day = snaps.groupBy("server_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("server_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded_broadcast(per_day.select(
        "server_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    numbered = in_day.join(offsets, on=["server_id", "_day"], how="inner")
    return numbered.select("server_id", "captured_at",
                           (numbered["_before"] + numbered["_pos"]).cast("bigint").alias("ordinal"))


def idle_connection_runs(df: DataFrame, exact: bool = False) -> DataFrame:
    """Runs of consecutive snapshots in which a connection was sleeping, longest first.

    The same runs as ``session_lifetimes`` over idle rows only: a snapshot in
    which the connection runs a statement, or is absent, ends the run. A long
    run is a connection left open and idle, which is what idle kill scripts
    target. ``last_seconds`` is the idle time at the last sighting.
    """
    return session_lifetimes(df.where(is_sleeping(df, exact)), numbered_over=df)


def session_lifetimes(df: DataFrame, numbered_over: DataFrame | None = None) -> DataFrame:
    """One row per observed life of a connection, longest-lived first.

    Columns: server_id, id, user, first_seen and last_seen (capture times of
    the first and last snapshot of the run), snapshots (how many consecutive
    snapshots), last_command and last_seconds (command and seconds in state at
    the last sighting). Copies of a row count once. Sorted by snapshots
    descending, then server_id, id and first_seen.

    Snapshots are numbered over ``numbered_over`` (default ``df``), so when
    ``df`` is a filtered subset, a snapshot whose rows were all filtered out
    still breaks a run. The distinct rows, numbered by snapshot, are written once to the
    session's checkpoint folder. A row opens a run when its connection is absent from the server's previous
    snapshot and closes one when absent from the next; both are anti joins on
    (connection, ordinal), a key unique per distinct row, so a connection seen
    in a huge number of snapshots never lands in one task. Only run starts and
    ends are then paired, by a window per connection over two rows per run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(*KEY, df["id"], df["user"], df["command"], df["time"]).distinct()
    ordinals = bounded_broadcast(snapshot_ordinals(numbered_over if numbered_over is not None else df))
    # Both boundary joins read the numbered rows twice; materialising them once
    # keeps the table from being scanned and deduplicated four times, and cuts
    # the lineage the joins would otherwise recompute after a lost executor.
    seen = rows.join(ordinals, on=KEY, how="inner").checkpoint(eager=True)
    presence = seen.select(*CONNECTION, "ordinal")

    def shifted(step: int) -> DataFrame:
        return presence.select(*CONNECTION, (presence["ordinal"] + step).alias("ordinal"))

    starts = seen.join(shifted(1), on=[*CONNECTION, "ordinal"], how="left_anti").withColumn("_end", F.lit(0))
    ends = seen.join(shifted(-1), on=[*CONNECTION, "ordinal"], how="left_anti").withColumn("_end", F.lit(1))
    bounds = starts.unionByName(ends)
    along = Window.partitionBy(*CONNECTION).orderBy("ordinal", "_end")
    paired = bounds.select(
        *CONNECTION, "_end", "ordinal", "captured_at",
        F.lead("ordinal").over(along).alias("_last_ordinal"),
        F.lead("captured_at").over(along).alias("last_seen"),
        F.lead("command").over(along).alias("last_command"),
        F.lead("time").over(along).alias("last_seconds"),
    ).where(F.col("_end") == 0)
    runs = paired.select(
        *CONNECTION, paired["captured_at"].alias("first_seen"), "last_seen",
        (paired["_last_ordinal"] - paired["ordinal"] + 1).cast("bigint").alias("snapshots"),
        "last_command", "last_seconds",
    )
    return runs.orderBy(F.col("snapshots").desc(), "server_id", "id", "first_seen")
