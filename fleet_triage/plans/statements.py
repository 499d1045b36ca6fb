"""What loads the fleet: captured statements by shape, lock queues by table, and overload incidents.

All three read statements through their digest (``functions.statements``), so
one code path counts as one statement whatever its literals. Sessions are
reduced to narrow rows (key, seconds, digest) before anything is shuffled: the
statement texts, which make up most of the table, stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.functions.commands import kill_command
from fleet_triage.functions.statements import named_tables, shape_text, statement_digest, statement_shape
from fleet_triage.functions.text import normalized
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.plans.lifetimes import snapshot_ordinals
from fleet_triage.schema import KEY, ROW_KEY
from fleet_triage.sources.storage import ensure_checkpoint_dir

TABLE = ["server_id", "table_schema", "table_name"]
OVERLOAD_FACTOR = 1.5
RUNAWAY_FACTOR = 10
RUNAWAY_SECONDS = 60


def snapshots_per_server(df: DataFrame) -> DataFrame:
    """(server_id, snapshots): how many snapshots each server has, whoever is connected in them."""
    return df.select(*KEY).distinct().groupBy("server_id").agg(F.count("*").alias("snapshots"))


def waits_for_lock(df: DataFrame) -> Column:
    """True where the state names a lock that the session waits for; NULL state is False."""
    state = normalized(df["state"])
    return F.coalesce(state.startswith("waiting for ") & state.endswith(" lock"), F.lit(False))


def statement_digest_report(df: DataFrame) -> DataFrame:
    """One row per statement shape, the one that most sessions run at a time first.

    ``load`` is the average number of sessions running the shape in a snapshot,
    added up over the servers. ``example`` is the whole statement of the session
    that had run longest (ties: least server, capture time and id); only these
    winning sessions are looked up in the table again.
    """
    running = df.where(df["info"].isNotNull())
    sessions = running.select(*ROW_KEY, "time", statement_digest(running["info"]).alias("digest")).distinct()
    longest = F.struct((-F.col("time").cast("long")).alias("before"), *ROW_KEY)
    on_server = sessions.groupBy("digest", "server_id").agg(
        F.count("*").alias("sessions"), F.min("captured_at").alias("first_seen"),
        F.max("time").alias("longest_seconds"), F.min(longest).alias("longest"))
    # Summed as decimals, so that the order of servers cannot change the last digits.
    share = (F.col("sessions") / F.col("snapshots")).cast("decimal(38,18)")
    shapes = on_server.join(bounded_broadcast(snapshots_per_server(df)), "server_id").groupBy("digest").agg(
        F.sum(share).cast("double").alias("load"), F.count("*").alias("servers"),
        F.min("first_seen").alias("first_seen"), F.max("longest_seconds").alias("longest_seconds"),
        F.min("longest").alias("longest"))
    shapes = bounded_broadcast(shapes.select(
        "digest", "load", "servers", "first_seen", "longest_seconds", *[F.col("longest")[c].alias(c) for c in ROW_KEY]))
    found = running.select(*ROW_KEY, F.col("info").alias("example")).join(shapes, ROW_KEY)
    return (found.select("digest", "load", "servers", "first_seen", "longest_seconds", "example").distinct()
            .orderBy(F.desc("load"), "digest"))


def runaway_statements(df: DataFrame, factor: float = RUNAWAY_FACTOR, over_seconds: int = RUNAWAY_SECONDS) -> DataFrame:
    """Sessions that ran over ``factor`` times as long as their statement's shape usually does, worst first.

    ``usual_seconds`` is the median over all sessions of the shape, at least 1.
    Equal times are counted before the median is taken, so a shape that fills
    much of the table costs no more than its different times. Only sessions over
    ``over_seconds`` are read with their texts.
    """
    running = df.where(df["info"].isNotNull())
    times = running.select(*ROW_KEY, "time", statement_digest(running["info"]).alias("digest")).distinct().groupBy(
        "digest", "time").agg(F.count("*").alias("n"))
    usual = times.groupBy("digest").agg(
        F.greatest(F.percentile("time", F.lit(0.5), F.col("n")), F.lit(1.0)).alias("usual_seconds"))
    long = running.where(running["time"] > over_seconds)
    found = long.withColumn("digest", statement_digest(long["info"])).join(
        bounded_broadcast(usual), "digest").where(F.col("time") > factor * F.col("usual_seconds"))
    return found.select(
        *KEY, kill_command(found["id"]), "id", found["user"], F.col("time").alias("running_seconds"), "usual_seconds",
        (F.col("time") / F.col("usual_seconds")).alias("times_usual"), "state", F.col("info").alias("query"),
    ).distinct().orderBy(F.desc("times_usual"), *ROW_KEY)


def table_sessions(df: DataFrame) -> DataFrame:
    """One row per session and table that its statement names: key, table, digest, ``waiting`` and ``time``."""
    running = df.where(df["info"].isNotNull())
    shaped = running.select(*ROW_KEY, "time", "db", waits_for_lock(running).alias("waiting"),
                            statement_shape(running["info"]).alias("shape"))
    named = shaped.select(*ROW_KEY, "time", "waiting", shape_text(F.col("shape")).alias("digest"),
                          F.inline(named_tables(F.col("shape"), F.col("db"))))
    return named.distinct()


def lock_contention_by_table(df: DataFrame) -> DataFrame:
    """Each table that lock-waiting statements name: how often and how long, and what runs on it meanwhile.

    ``running_digest`` is the shape that most sessions run on the table without
    waiting, in the snapshots in which others wait for it (ties: the least by
    code point). Sessions are first counted by snapshot, table and shape; what
    is then looked at together is one snapshot's shapes on one table, however
    busy the table is.
    """
    counted = table_sessions(df).groupBy(*TABLE, "captured_at", "digest").agg(
        F.count_if("waiting").alias("waits"), F.count_if(~F.col("waiting")).alias("runs"),
        F.max(F.when(F.col("waiting"), F.col("time"))).alias("wait"))
    snapshot = Window.partitionBy(*TABLE, "captured_at")
    queued = counted.select(
        *TABLE, "digest", "runs", "wait", F.sum("waits").over(snapshot).alias("waiting"),
        (F.min("digest").over(snapshot) == F.col("digest")).alias("first")).where("waiting > 0")
    by_digest = queued.groupBy(*TABLE, "digest").agg(
        F.sum("runs").alias("runs"), F.count_if("first").alias("snapshots"), F.max("waiting").alias("peak"),
        F.max("wait").alias("wait"))
    most = F.min(F.when(F.col("runs") > 0, F.struct((-F.col("runs")).alias("fewer"), F.col("digest").alias("digest"))))
    return by_digest.groupBy(*TABLE).agg(
        F.sum("snapshots").alias("snapshots_waiting"), F.max("peak").alias("peak_waiting"),
        F.max("wait").alias("longest_wait"), most["digest"].alias("running_digest"))


def quiet_hours_by_table(df: DataFrame) -> DataFrame:
    """Per table that statements name, the hour of day in which fewest sessions use it.

    A table's load in an hour is its number of sessions in an average snapshot
    of that hour, 0 where none names it; hours without a snapshot of the server
    do not count. Equally quiet hours are told apart by all statements that the
    server runs then, then by the clock. ``longest_seconds`` is the longest that
    a statement on the table had run in the quiet hour. Sessions are counted by
    table and hour first, which leaves at most 24 numbers to compare per table.
    """
    hour = F.hour("captured_at").alias("hour")
    snapshots = df.select(*ROW_KEY, df["info"].isNotNull().alias("busy")).distinct().groupBy(*KEY).agg(
        F.count_if("busy").alias("running"))
    observed = snapshots.groupBy("server_id", hour).agg(F.count("*").alias("snapshots"), F.sum("running").alias("running"))
    hours = observed.groupBy("server_id").agg(F.collect_list(F.struct("hour", "snapshots", "running")).alias("hours"))
    used = table_sessions(df).groupBy(*TABLE, hour).agg(F.count("*").alias("n"), F.max("time").alias("longest"))
    tables = used.groupBy(*TABLE).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n", "longest")))).alias("used"))

    def load(h: Column) -> Column:
        here = F.element_at("used", h["hour"])
        return F.struct((F.coalesce(here["n"], F.lit(0)) / h["snapshots"]).alias("load"),
                        (h["running"] / h["snapshots"]).alias("running"), h["hour"].alias("hour"),
                        here["longest"].alias("longest"))

    loads = tables.join(bounded_broadcast(hours), "server_id").select(*TABLE, F.transform("hours", load).alias("loads"))
    quiet = F.array_min("loads")
    return loads.select(
        *TABLE, quiet["hour"].alias("quiet_hour"), quiet["load"].alias("quiet_load"),
        F.array_max("loads")["load"].alias("busy_load"), quiet["longest"].alias("longest_seconds"))


def overload_incidents(df: DataFrame, factor: float = OVERLOAD_FACTOR) -> DataFrame:
    """Unbroken runs of snapshots in which a server ran over ``factor`` times its usual number of statements.

    The usual number is the median over all of the server's snapshots, at least
    1. ``main_digest`` is the shape of most sessions over the whole incident.

    An incident is found by numbers alone: a snapshot's position among all of
    its server's, less its position among the overloaded ones, stays the same
    within an unbroken run. Positions are counted day by day, so a server with
    many snapshots is not sorted in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sessions = df.select(*ROW_KEY, df["info"].isNotNull().alias("busy")).distinct()
    snapshots = sessions.groupBy(*KEY).agg(F.count_if("busy").alias("running")).checkpoint()
    usual = snapshots.groupBy("server_id").agg(F.greatest(F.median("running"), F.lit(1.0)).alias("usual_running"))
    over = snapshots.join(bounded_broadcast(usual), "server_id").where(
        F.col("running") > factor * F.col("usual_running")).checkpoint()
    among_over = snapshot_ordinals(over).withColumnRenamed("ordinal", "place")
    numbered = over.join(bounded_broadcast(snapshot_ordinals(snapshots)), KEY).join(among_over, KEY).withColumn(
        "incident", F.col("ordinal") - F.col("place"))
    numbered = numbered.select(*KEY, "usual_running", "running", "incident").checkpoint()
    incidents = numbered.groupBy("server_id", "incident").agg(
        F.min("captured_at").alias("started_at"), F.max("captured_at").alias("ended_at"),
        F.count("*").alias("snapshots"), F.max("usual_running").alias("usual_running"),
        F.max("running").alias("peak_running"))
    busy = df.where(df["info"].isNotNull()).join(bounded_broadcast(numbered.select(*KEY, "incident")), KEY)
    shapes = (busy.select(*ROW_KEY, "incident", statement_digest(busy["info"]).alias("digest")).distinct()
              .groupBy("server_id", "incident", "digest").agg(F.count("*").alias("n")))
    main = shapes.groupBy("server_id", "incident").agg(
        F.min(F.struct((-F.col("n")).alias("fewer"), F.col("digest").alias("digest")))["digest"].alias("main_digest"))
    return incidents.join(main, ["server_id", "incident"], "left").select(
        "server_id", "started_at", "ended_at", "snapshots", "usual_running", "peak_running", "main_digest")
