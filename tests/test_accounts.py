"""Sessions of locked accounts on the edge-case process list."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import edge_sessions, labels
from fleet_triage import plans
from fleet_triage.plans.reports import LOCKED_ACCOUNT_COLUMNS

ACCOUNTS_SCHEMA = "user STRING, team STRING, kind STRING, created_at TIMESTAMP_NTZ, locked BOOLEAN"
CREATED = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def accounts(spark):
    # Made-up inventory: app is locked, etl is not, and whether "system user" is locked is unknown.
    return spark.createDataFrame([("app", "shop", "service", CREATED, True),
                                  ("etl", "data", "service", CREATED, False),
                                  ("system user", "platform", "system", CREATED, None)], ACCOUNTS_SCHEMA)


@pytest.mark.parametrize("copies", [1, 2])
def test_every_session_of_a_locked_account(spark, accounts, copies):
    report = plans.locked_account_sessions(edge_sessions(spark, copies), accounts)
    assert report.columns == LOCKED_ACCOUNT_COLUMNS
    # Sleeping or not, under "app" or "APP ", longest first; etl and "system user" are absent.
    assert labels(report) == "a:6 a:1 a:8 b:5000000000 a:3 a:4 a:2 b:1 a:5".split()
    assert {r["account"] for r in report.collect()} == {"app"}


def test_exact_matching_keeps_the_variant_spelling_out(spark, accounts):
    report = plans.locked_account_sessions(edge_sessions(spark), accounts, exact=True)
    assert "a:8" not in labels(report)
