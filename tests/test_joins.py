"""Joins against target lists: the broadcast and the shuffle strategy give the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, rows_of
from fixtures import CAPTURED, edge_sessions
from fleet_triage.operators.joins import checked_broadcast, distinct_matching_sessions, distinct_sessions_without

TARGETS_SCHEMA = "server_id STRING, captured_at TIMESTAMP_NTZ, id BIGINT"


@pytest.fixture(scope="module")
def targets(spark):
    # Made-up requests: two known sessions (one named twice), an unknown id,
    # a known id at another capture time and an unknown server.
    return spark.createDataFrame([("a", CAPTURED, 1), ("a", CAPTURED, 1), ("b", CAPTURED, 5000000000),
                                  ("a", CAPTURED, 99), ("a", CAPTURED + dt.timedelta(seconds=1), 2),
                                  ("z", CAPTURED, 1)], TARGETS_SCHEMA)


@pytest.mark.parametrize("max_rows", [1_000_000, 0], ids=["broadcast", "shuffle"])
def test_remaining_and_matched_rows_split_the_distinct_rows(spark, targets, max_rows):
    sessions = edge_sessions(spark, copies=3)
    left = rows_of(distinct_sessions_without(sessions, targets, max_rows))
    named = rows_of(distinct_matching_sessions(sessions, targets, max_rows))
    assert sorted((r[0], r[2]) for r in named) == [("a", 1), ("b", 5000000000)]
    assert len(left) == 10
    assert_same_rows(left + named, rows_of(edge_sessions(spark)))


def test_the_size_check_decides_the_broadcast(spark, targets):
    assert checked_broadcast(targets, 6)[1] is True
    assert checked_broadcast(targets, 5)[1] is False
