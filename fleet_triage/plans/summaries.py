"""Fleet summaries that tell an operator where to triage first.

Both are aggregations whose groups can be hot (one account or one server may
hold a large share of the rows), so each is built from partial aggregates:
Spark combines rows map-side before every shuffle, and no task ever receives
a hot group's rows, only one partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_triage.functions.text import normalized
from fleet_triage.operators.filters import idle_predicate
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.plans.checks import stored_row_counts
from fleet_triage.schema import KEY


def connection_pressure(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Each stored snapshot's distinct sessions against its server's connection limit.

    Columns: server_id, captured_at, cluster, sessions, max_connections and
    usage (sessions / max_connections). cluster, max_connections and usage are
    NULL for servers missing from the inventory; usage is NULL when the limit
    is unknown or zero. Sorted by usage (highest first, NULLs last), then key.
    The inventory has one row per server and is broadcast behind a size check.
    """
    counts = stored_row_counts(df).withColumnRenamed("rows_stored", "sessions")
    return pressure_from_counts(counts, servers)


def pressure_from_counts(counts: DataFrame, servers: DataFrame) -> DataFrame:
    """``connection_pressure`` from per-snapshot session counts (key and ``sessions``)."""
    inventory = bounded_broadcast(servers.select("server_id", "cluster", "max_connections"))
    joined = counts.join(inventory, on="server_id", how="left")
    limit = joined["max_connections"]
    usage = F.when(limit > 0, joined["sessions"] / limit)
    return joined.select(
        *[joined[c] for c in KEY], joined["cluster"], joined["sessions"].cast("bigint").alias("sessions"),
        limit, usage.cast("double").alias("usage"),
    ).orderBy(F.col("usage").desc_nulls_last(), *KEY)


def idle_sessions_by_account(df: DataFrame, servers: DataFrame, over_seconds: int | None = 3600) -> DataFrame:
    """Per account and cluster: distinct sessions idle over ``over_seconds``, servers, longest idle.

    Accounts are grouped by their matched form (trailing spaces removed, lower
    case), so ``APP `` and ``app`` are one account. A connection (server, id and
    account) counts once, however many snapshots list it. cluster is NULL for
    servers missing from the inventory. Sightings are combined map-side per
    connection, which spreads a hot account evenly; the counts are then taken
    per server and per cluster with map-side partial aggregation.
    Sorted by idle sessions (most first), then account and cluster.
    """
    idle = df.where(idle_predicate(df, None, over_seconds))
    rows = idle.groupBy("server_id", "id", normalized(idle["user"]).alias("account")).agg(F.max("time").alias("time"))
    inventory = bounded_broadcast(servers.select("server_id", "cluster"))
    located = rows.join(inventory, on="server_id", how="left")
    per_server = located.groupBy("account", "cluster", "server_id").agg(
        F.count(F.lit(1)).alias("_sessions"), F.max("time").alias("_longest"))
    summary = per_server.groupBy("account", "cluster").agg(
        F.sum("_sessions").cast("bigint").alias("idle_sessions"),
        F.count(F.lit(1)).cast("bigint").alias("servers"),
        F.max("_longest").alias("longest_idle_seconds"),
    )
    return summary.orderBy(F.col("idle_sessions").desc(), F.col("account").asc(),
                           F.col("cluster").asc_nulls_last())


CLIENT_PORT = r":[0-9]+$"
"""A trailing port on a client ``host`` value (``ip:port``), removed to name the client machine."""


def client_host(host: Column) -> Column:
    """The client machine of a ``host`` value: the text before a trailing ``:port``."""
    return F.regexp_replace(host, CLIENT_PORT, "")


def idle_sessions_by_client(df: DataFrame, over_seconds: int | None = 3600) -> DataFrame:
    """Per client machine: connections idle over ``over_seconds``, servers, accounts, longest idle.

    An application host whose pool leaves connections open and idle shows up
    with many idle sessions across servers. Engine threads have an empty host
    and appear under ``""``. Accounts count by their matched form. A connection
    counts once, however many snapshots list it; counts are then taken per
    (client, server, account) with map-side partial aggregation, so a client
    holding a large share of the rows never lands whole in one task.
    Sorted by idle sessions (most first), then client.
    """
    idle = df.where(idle_predicate(df, None, over_seconds))
    rows = idle.groupBy("server_id", "id", client_host(idle["host"]).alias("client_host"),
                        normalized(idle["user"]).alias("account")).agg(F.max("time").alias("time"))
    per_server = rows.groupBy("client_host", "server_id", "account").agg(
        F.count(F.lit(1)).alias("_sessions"), F.max("time").alias("_longest"))
    summary = per_server.groupBy("client_host").agg(
        F.sum("_sessions").cast("bigint").alias("idle_sessions"),
        F.countDistinct("server_id").cast("bigint").alias("servers"),
        F.countDistinct("account").cast("bigint").alias("accounts"),
        F.max("_longest").alias("longest_idle_seconds"),
    )
    return summary.orderBy(F.col("idle_sessions").desc(), F.col("client_host").asc_nulls_last())
