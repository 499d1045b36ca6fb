"""The fleet-wide top sessions against a brute-force ranking, with heavily copied rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from fleet_triage.operators.ordering import nth_distinct_key, top_distinct
from fleet_triage.schema import SESSION_SCHEMA

KEY_COLS = ["time", "server_id", "captured_at", "id"]
NARROW = ["server_id", "captured_at", "id", "time", "state", "info"]


def _rows():
    # Made-up sessions: the longest row is stored 5000 times, so the raw top rows
    # hold a single distinct session; ties on seconds span servers and times;
    # a few rows have no seconds at all.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("s1", t0, 1, "app", "h:1", None, "Sleep", 999_999, "", None)] * 5000
    rows += [(f"s{i % 7}", t0 + dt.timedelta(minutes=i % 60), i, "app", "h:1", "shop", "Query",
              i % 500, "executing", f"SELECT {i}") for i in range(3000)]
    rows += [("s9", t0 + dt.timedelta(days=1), 77, "app", "h:1", None, "Query", None, None, None)] * 3
    return rows


def _brute_force(rows, n):
    frame = pd.DataFrame(rows, columns=SESSION_SCHEMA.fieldNames())[NARROW].drop_duplicates()
    frame = frame.sort_values(KEY_COLS, ascending=[False, True, True, True], na_position="last").head(n)
    return [(k + 1, r.server_id, r.captured_at.to_pydatetime(), r.id,
             None if pd.isna(r.time) else int(r.time)) for k, r in enumerate(frame.itertuples())]


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(_rows(), SESSION_SCHEMA).repartition(6).select(*NARROW)


@pytest.mark.parametrize("where", [None, "time IS NULL OR time > 495 OR id = 1"],
                         ids=["many", "fewer-than-n-with-seconds"])
def test_top_rows_equal_a_brute_force_ranking(sessions, where):
    df = sessions if where is None else sessions.where(where)
    expected = _brute_force([r for r in _rows() if where is None or r[7] is None or r[7] > 495 or r[2] == 1],
                            100)
    top = top_distinct(df, 100).orderBy("rank")
    actual = [(r["rank"], r["server_id"], r["captured_at"], r["id"], r["time"]) for r in top.collect()]
    assert actual == expected


def test_nth_key_of_heavily_copied_rows(sessions):
    assert nth_distinct_key(sessions, 1) == (999_999, "s1", dt.datetime(2024, 1, 1), 1)
    assert nth_distinct_key(sessions, 2)[0] == 499


def test_empty_input_has_no_top_rows(sessions):
    assert nth_distinct_key(sessions.limit(0), 100) is None
    assert top_distinct(sessions.limit(0), 100).count() == 0
