"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleet-triage-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleet_triage_tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="fleet-triage-out-")


TABLES = ["proc_snapshots", "proc_snapshot_lines", "db_servers", "db_accounts",
          "kill_requests", "collector_runs"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if ordered:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert a == e, f"row {i}: {a!r} != {e!r}"
    else:
        sa, se = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
        for a, e in zip(sa, se):
            assert a == e, f"{a!r} != {e!r}"
