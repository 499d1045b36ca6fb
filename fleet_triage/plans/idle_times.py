"""How long connections sit idle, per account, and what an idle limit would do to them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_triage.functions.text import normalized
from fleet_triage.functions.times import utc_instant
from fleet_triage.operators.filters import is_sleeping
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.plans.statements import snapshots_per_server
from fleet_triage.schema import ROW_KEY

IDLE_LIMITS = (60, 600, 3600, 28800)
SKETCH_SIZE = 4000
"""Size of a day's quantile sketch: ranks are off by about 0.0013, and exact up to this many sessions."""
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_idle_summaries(df: DataFrame) -> DataFrame:
    """One row per account and day with idle sessions: ``sessions`` and a quantile ``sketch`` of their seconds.

    A sketch takes a few tens of kilobytes at most, however many sessions it
    covers. Summaries of further days can be appended to those already written.
    """
    idle = df.where(is_sleeping(df)).select(*ROW_KEY, normalized(df["user"]).alias("account"), "time").distinct()
    return idle.groupBy("account", F.to_date("captured_at").alias("day")).agg(
        F.count("*").alias("sessions"), F.kll_sketch_agg_bigint(F.col("time").cast("bigint"), SKETCH_SIZE).alias("sketch"))


def _merged(summaries: DataFrame, *groups: str | Column) -> DataFrame:
    merged = summaries.groupBy(*groups).agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    percentiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name)
                   for name, share in PERCENTILES.items()]
    return merged.select(*[c for c in merged.columns if c != "sketch"], *percentiles)


def idle_percentiles_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per account, idle sessions and percentiles of their seconds from day ``first`` to ``last``, both included."""
    return _merged(summaries.where(F.col("day").between(F.lit(first), F.lit(last))), "account")


def idle_time_percentiles(summaries: DataFrame) -> DataFrame:
    """The same per account for every day and every week from Monday, from daily summaries alone."""
    monday = F.date_sub("day", F.weekday("day"))
    periods = F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("starts_on")),
                      F.struct(F.lit("week").alias("period"), monday.alias("starts_on")))
    return _merged(summaries.select("account", "sessions", "sketch", F.inline(periods)), "account", "period", "starts_on")


def idle_timeout_effects(df: DataFrame, limits: Sequence[int] = IDLE_LIMITS) -> DataFrame:
    """Per account and idle limit, the connections it would close and those that were used again afterwards.

    A connection was still needed if it began something new after the first
    snapshot that saw it idle for longer than the limit. That first snapshot and
    the connection's latest beginning decide it, so each connection is
    aggregated once for all limits and its sessions are never paired.
    ``average_freed`` is the number of idle sessions over the limit in an
    average snapshot, summed over the servers.
    """
    rows = df.select(*ROW_KEY, normalized(df["user"]).alias("account"), "time", is_sleeping(df).alias("idle")).distinct()
    seen = F.unix_micros(utc_instant(F.col("captured_at")))
    begun = F.least(seen, seen - F.col("time").cast("bigint") * 1_000_000)
    rows = rows.select("server_id", "id", "account", "time", "idle", seen.alias("seen"), begun.alias("begun"))

    def over(limit: int) -> Column:
        return F.col("idle") & (F.col("time") > limit)

    connections = rows.groupBy("server_id", "id", "account").agg(
        F.max("begun").alias("begun"), F.max("idle").alias("idle"),
        *[F.min(F.when(over(limit), F.col("seen"))).alias(f"closed_{limit}") for limit in limits],
        *[F.count_if(over(limit)).alias(f"freed_{limit}") for limit in limits]).where("idle")
    on_server = connections.groupBy("server_id", "account").agg(
        F.count("*").alias("connections"),
        *[F.count(f"closed_{limit}").alias(f"closed_{limit}") for limit in limits],
        *[F.count_if(F.col("begun") > F.col(f"closed_{limit}")).alias(f"needed_{limit}") for limit in limits],
        *[F.sum(f"freed_{limit}").alias(f"freed_{limit}") for limit in limits])
    effects = F.array(*[F.struct(
        F.lit(limit).alias("limit_seconds"), F.col(f"closed_{limit}").alias("closed"),
        F.col(f"needed_{limit}").alias("needed"),
        # Summed as decimals, so that the order of servers cannot change the last digits.
        (F.col(f"freed_{limit}") / F.col("snapshots")).cast("decimal(38,18)").alias("freed")) for limit in limits])
    return on_server.join(bounded_broadcast(snapshots_per_server(df)), "server_id").select(
        "account", "connections", F.inline(effects)).groupBy("account", "limit_seconds").agg(
        F.sum("connections").alias("connections"), F.sum("closed").alias("closed"), F.sum("needed").alias("needed"),
        F.sum("freed").cast("double").alias("average_freed"))
