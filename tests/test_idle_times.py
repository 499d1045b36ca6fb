"""Percentiles of idle time from daily summaries, and the effects of idle limits. All sessions are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from conftest import rows_of
from fleet_triage import jobs, plans
from fleet_triage.schema import SESSION_SCHEMA

MONDAY = dt.datetime(2024, 1, 1)
SHARES = (0.5, 0.9, 0.99)


def _idle(server, hour, id, seconds, user="app", command="Sleep"):
    return (server, MONDAY + dt.timedelta(hours=hour), id, user, "10.0.0.1:1", None, command, seconds, "", None)


def _assert_right(times: list[int], percentiles) -> None:
    """Each percentile may be off by half a hundredth of the sessions."""
    for share, value in zip(SHARES, percentiles, strict=True):
        assert sum(t <= value for t in times) >= (share - 0.005) * len(times)
        assert sum(t < value for t in times) <= (share + 0.005) * len(times)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_percentiles_of_stored_snapshots(spark, data_dir, scale):
    times = defaultdict(list)
    stored = spark.read.parquet(f"{data_dir}/{scale}/proc_snapshots.parquet").distinct()
    for row in stored.select("captured_at", "user", "command", "time").collect():
        if row.command.rstrip(" ").lower() == "sleep":
            day = row.captured_at.date()
            for period, first in (("day", day), ("week", day - dt.timedelta(days=day.weekday()))):
                times[row.user.rstrip(" ").lower(), period, first].append(row.time)
    found = rows_of(jobs.idle_time_percentiles(spark, f"{data_dir}/{scale}"))
    assert sorted(r[:3] for r in found) == sorted(times)
    for row in found:
        assert row[3] == len(times[row[:3]])
        _assert_right(times[row[:3]], row[4:])


def test_any_range_of_days_follows_from_bounded_summaries(spark):
    rng = random.Random(5)
    seconds = [int(rng.paretovariate(0.7)) for _ in range(60_000)]
    rows = [_idle("a", 24 * (i % 3), i, s, rng.choice(["app", "APP "])) for i, s in enumerate(seconds)]
    summaries = plans.daily_idle_summaries(spark.createDataFrame(rows + rows[:99], SESSION_SCHEMA)).cache()
    assert max(len(r.sketch) for r in summaries.collect()) < 200_000
    found = plans.idle_percentiles_between(summaries, MONDAY.date(), dt.date(2024, 1, 2)).collect()
    covered = [s for i, s in enumerate(seconds) if i % 3 < 2]
    assert [(r.account, r.sessions) for r in found] == [("app", len(covered))]
    _assert_right(covered, found[0][2:])


def test_a_closed_connection_was_needed_if_it_began_something_later(spark):
    rows = [
        _idle("a", 0, 1, 700), _idle("a", 1, 1, 4300),               # idle all along
        _idle("a", 0, 2, 700), _idle("a", 1, 2, 5, command="Query"),  # used again
        _idle("a", 0, 3, 5, command="Query"), _idle("a", 1, 3, 601),  # used before, not after
        _idle("a", 1, 4, 600), _idle("b", 0, 1, 601, "App "), _idle("b", 0, 9, 9999, "etl", "Query")]
    found = plans.idle_timeout_effects(spark.createDataFrame(rows * 2, SESSION_SCHEMA), (600, 3600)).collect()
    assert sorted(map(tuple, found)) == [("app", 600, 5, 4, 1, 3.0), ("app", 3600, 5, 1, 0, 0.5)]
