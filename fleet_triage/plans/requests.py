"""Applying the operators' termination-request log to the stored snapshots.

A request names a session by (server_id, captured_at, id). Requests naming no
stored row (unknown id, another capture time, unknown server) and repeated
requests remove nothing. The distinct request targets are broadcast when their
checked size allows, so the session table is joined where it is read;
otherwise copies of session rows are removed first (combined map-side) and
Spark shuffles both sides on the session key, which is then unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.operators.joins import distinct_matching_sessions, distinct_sessions_without
from fleet_triage.operators.snapshots import next_snapshot_after
from fleet_triage.schema import ROW_KEY


def request_targets(requests: DataFrame) -> DataFrame:
    """The distinct session keys named by the request log."""
    return requests.select(*ROW_KEY).distinct()


def apply_kill_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct session rows left once every logged request is applied."""
    return distinct_sessions_without(df, request_targets(requests))


def matched_kill_targets(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct session rows named by at least one request, once each.

    Together with ``apply_kill_requests`` it partitions the distinct rows.
    """
    return distinct_matching_sessions(df, request_targets(requests))


def kill_request_outcome(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with whether it names a stored session, and whose session it is.

    Only the session rows named by some request are kept (a semi join on the
    targets, broadcast when their checked size allows), deduplicated, and
    joined back to the request log; the session table is read as five columns.
    """
    named = (distinct_matching_sessions(df.select(*ROW_KEY, "user", "command"), request_targets(requests))
             .withColumn("_matched", F.lit(True)))
    joined = requests.join(named, on=ROW_KEY, how="left")
    return joined.select(
        joined["request_id"], *[joined[c] for c in ROW_KEY], joined["requested_by"],
        F.coalesce(joined["_matched"], F.lit(False)).alias("matched"),
        joined["user"].alias("target_user"), joined["command"].alias("target_command"),
    )


def kill_request_followup(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with its server's next snapshot after the request and whether the id was still there.

    Columns: request_id, server_id, captured_at, id, requested_at,
    next_captured_at (the first snapshot of the server taken strictly after
    requested_at; NULL when there is none) and still_present (whether that
    snapshot holds a session with the requested id; NULL when there is no later
    snapshot). A request whose session is still present did not take effect, or
    the id was reused at once. Only the session keys the requests point at are
    looked up, by a semi join against their list (broadcast when its checked
    size allows), so the session table is read as three key columns.
    """
    probes = requests.select(requests["request_id"], *[requests[c] for c in ROW_KEY],
                             requests["requested_at"])
    located = next_snapshot_after(df, probes, "requested_at")
    wanted = (located.where(located["next_captured_at"].isNotNull())
              .select("server_id", F.col("next_captured_at").alias("captured_at"), "id"))
    present = (distinct_matching_sessions(df.select(*ROW_KEY), wanted)
               .withColumnRenamed("captured_at", "next_captured_at")
               .withColumn("_present", F.lit(True)))
    joined = located.join(present, on=["server_id", "next_captured_at", "id"], how="left")
    return joined.select(
        joined["request_id"], *[joined[c] for c in ROW_KEY], joined["requested_at"],
        joined["next_captured_at"],
        F.when(joined["next_captured_at"].isNotNull(), F.coalesce(joined["_present"], F.lit(False)))
        .alias("still_present"),
    )


def kill_requests_by_operator(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requester: requests, those naming a stored session, those followed up, those still present.

    ``followed_up`` counts requests whose server has a later snapshot;
    ``still_present`` counts those whose session id was still listed there,
    that is requests that did not take effect (or whose id was reused at
    once). Built from ``kill_request_outcome`` and ``kill_request_followup``,
    one row per request each, joined on the request id; the counts combine
    map-side. Sorted by requests (most first), then requester.
    """
    outcome = kill_request_outcome(df, requests).select("request_id", "requested_by", "matched")
    followup = kill_request_followup(df, requests).select("request_id", "next_captured_at", "still_present")
    joined = outcome.join(followup, on="request_id", how="inner")
    return joined.groupBy("requested_by").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count(F.when(joined["matched"], F.lit(1))).cast("bigint").alias("matched"),
        F.count(joined["next_captured_at"]).cast("bigint").alias("followed_up"),
        F.count(F.when(joined["still_present"], F.lit(1))).cast("bigint").alias("still_present"),
    ).orderBy(F.col("requests").desc(), F.col("requested_by").asc())
