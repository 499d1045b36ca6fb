"""How connection counts develop from snapshot to snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.functions.text import normalized
from fleet_triage.functions.times import utc_instant
from fleet_triage.operators.filters import is_sleeping
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.schema import KEY, ROW_KEY

MICROS_PER_DAY = 86_400_000_000


def connection_leak_trends(df: DataFrame) -> DataFrame:
    """Per server and account, how fast its idle connections grow, fastest first.

    ``growth_per_day`` is the slope of the least-squares line through the
    account's number of idle connections in every snapshot of the server. The
    line follows from sums alone: a snapshot without the account adds nothing to
    the sums over its counts, and the sums over all snapshots are the server's.
    So no rows are made for snapshots in which the account has no idle
    connection.
    """
    snapshots = df.select(*KEY).distinct()
    first = bounded_broadcast(snapshots.groupBy("server_id").agg(F.min("captured_at").alias("first")))
    day = (F.unix_micros(utc_instant(F.col("captured_at"))) - F.unix_micros(utc_instant(F.col("first")))
           ) / MICROS_PER_DAY
    servers = bounded_broadcast(snapshots.join(first, "server_id").withColumn("day", day).groupBy("server_id").agg(
        F.count("*").alias("snapshots"), F.min("first").alias("first"), F.sum("day").alias("days"),
        F.sum(F.col("day") * F.col("day")).alias("squares")))
    idle = df.where(is_sleeping(df)).select(*ROW_KEY, normalized(df["user"]).alias("account")).distinct()
    counts = idle.groupBy(*KEY, "account").agg(F.count("*").alias("idle"))
    sums = counts.join(servers, "server_id").withColumn("day", day).groupBy("server_id", "account").agg(
        F.first("snapshots").alias("snapshots"), F.first("days").alias("days"), F.first("squares").alias("squares"),
        F.sum("idle").alias("idle"), F.max("idle").alias("peak_idle"), F.count("*").alias("seen"),
        F.min("idle").alias("least"), F.sum(F.col("idle") * F.col("day")).alias("products"))
    steady = (F.col("seen") == F.col("snapshots")) & (F.col("least") == F.col("peak_idle"))
    slope = ((F.col("snapshots") * F.col("products") - F.col("days") * F.col("idle"))
             / (F.col("snapshots") * F.col("squares") - F.col("days") * F.col("days")))
    growth = F.when(F.col("snapshots") > 1, F.when(steady, F.lit(0.0)).otherwise(F.round(slope, 4) + F.lit(0.0)))
    return sums.select(
        "server_id", "account", "snapshots", (F.col("idle") / F.col("snapshots")).alias("average_idle"), "peak_idle",
        growth.alias("growth_per_day")).orderBy(F.desc_nulls_last("growth_per_day"), "server_id", "account")
