"""Connection lifetimes on random snapshot series, against a brute-force walk in Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleet_triage import plans
from fleet_triage.schema import SESSION_SCHEMA

START = dt.datetime(2024, 6, 1, 22, 0)

# A made-up series: per server, a few snapshot times (some past midnight), and
# per snapshot which (id, user, command) sessions it lists.
session = st.tuples(st.integers(1, 3), st.sampled_from(["app", "etl"]), st.sampled_from(["Sleep", "Query"]))
snapshot = st.tuples(st.integers(0, 240), st.lists(session, max_size=4))
series = st.dictionaries(st.sampled_from(["a", "b"]), st.lists(snapshot, min_size=1, max_size=6, unique_by=lambda s: s[0]), min_size=1)


def _rows(generated):
    rows = []
    for server, snaps in generated.items():
        for minutes, sessions in snaps:
            at = START + dt.timedelta(minutes=minutes * 7)
            seen = set()
            for i, user, command in sessions:
                if i in seen:  # one row per connection id per snapshot
                    continue
                seen.add(i)
                rows.append((server, at, i, user, "h:1", None, command, minutes, "", None))
    return rows


def _brute_force(rows, idle_only):
    runs = []
    for server in sorted({r[0] for r in rows}):
        times = sorted({r[1] for r in rows if r[0] == server})
        listed = {(r[2], r[3]): {} for r in rows if r[0] == server}
        for r in rows:
            if r[0] == server and (not idle_only or r[6] == "Sleep"):
                listed[(r[2], r[3])][r[1]] = r
        for (i, user), by_time in listed.items():
            current = []
            for at in times + [None]:
                if at in by_time:
                    current.append(by_time[at])
                    continue
                if current:
                    last = current[-1]
                    runs.append((server, i, user, current[0][1], last[1], len(current), last[6], last[7]))
                    current = []
    return sorted(runs, key=lambda r: (-r[5], r[0], r[1], r[3]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(generated=series, idle_only=st.booleans())
def test_runs_equal_a_brute_force_walk(spark, generated, idle_only):
    rows = _rows(generated)
    df = spark.createDataFrame(rows * 2, SESSION_SCHEMA)
    result = plans.idle_connection_runs(df) if idle_only else plans.session_lifetimes(df)
    assert [tuple(r) for r in result.collect()] == _brute_force(rows, idle_only)
