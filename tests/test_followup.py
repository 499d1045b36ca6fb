"""The next-snapshot lookup behind the request follow-up, on a small made-up fleet.

Snapshot times sit around midnight and leave a day with no snapshot, so the
lookup must cross day buckets; requests fall exactly on a snapshot, before the
first, between two, after the last, and on an unknown server.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from fixtures import session_rows
from fleet_triage import operators as ops
from fleet_triage import plans
from fleet_triage.schema import SESSION_SCHEMA

D = dt.datetime
SNAPSHOTS = {
    "a": [D(2024, 1, 1, 23, 0), D(2024, 1, 2, 1, 0), D(2024, 1, 4, 10, 0)],
    "b": [D(2024, 1, 1, 12, 0), D(2024, 1, 1, 13, 0)],
}
# Sessions per (server, snapshot index): the ids present in that snapshot.
IDS = {("a", 0): [1, 2], ("a", 1): [2], ("a", 2): [2, 3], ("b", 0): [7, 8], ("b", 1): [8]}

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
# (request_id, server, id, requested_at)
REQUESTS = [
    (1, "a", 1, D(2024, 1, 1, 23, 0)),    # exactly at a snapshot: the next one, after midnight
    (2, "a", 2, D(2024, 1, 1, 22, 0)),    # before the first snapshot, same day
    (3, "a", 2, D(2024, 1, 3, 12, 0)),    # on a day with no snapshot
    (4, "a", 3, D(2024, 1, 5, 0, 0)),     # after the last snapshot
    (5, "z", 1, D(2024, 1, 1, 0, 0)),     # unknown server
    (6, "b", 8, D(2024, 1, 1, 12, 30)),   # still there in the next snapshot
    (7, "b", 7, D(2024, 1, 1, 12, 30)),   # gone from the next snapshot
    (8, "b", 7, D(2024, 1, 1, 12, 30)),   # the same target requested again
]


def fleet_rows() -> list[tuple]:
    rows = []
    for (server, k), ids in IDS.items():
        for i in ids:
            rows += session_rows([(server, i, "app", "Sleep", 100, "", None)], SNAPSHOTS[server][k])
    return rows


def brute_force(requests: list[tuple]) -> dict[int, tuple]:
    """request_id -> (next snapshot, still present), by scanning every snapshot."""
    out = {}
    for rid, server, i, at in requests:
        later = [t for t in SNAPSHOTS.get(server, []) if t > at]
        if not later:
            out[rid] = (None, None)
            continue
        k = SNAPSHOTS[server].index(min(later))
        out[rid] = (min(later), i in IDS[(server, k)])
    return out


@pytest.fixture(scope="module", params=[1, 2], ids=["once", "stored-twice"])
def fleet(request, spark):
    return spark.createDataFrame(fleet_rows() * request.param, SESSION_SCHEMA)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(rid, s, D(2024, 1, 1), i, at) for rid, s, i, at in REQUESTS], REQUEST_SCHEMA)


def test_next_snapshot_after_matches_a_scan(fleet, requests):
    probes = requests.select("request_id", "server_id", "requested_at")
    got = {r["request_id"]: r["next_captured_at"]
           for r in ops.next_snapshot_after(fleet, probes, "requested_at").collect()}
    assert got == {rid: nxt for rid, (nxt, _) in brute_force(REQUESTS).items()}


def test_followup_keeps_every_request(fleet, requests):
    result = plans.kill_request_followup(fleet, requests)
    assert result.columns == ["request_id", "server_id", "captured_at", "id", "requested_at",
                              "next_captured_at", "still_present"]
    got = {r["request_id"]: (r["next_captured_at"], r["still_present"]) for r in result.collect()}
    assert got == brute_force(REQUESTS)
    assert result.count() == len(REQUESTS)
