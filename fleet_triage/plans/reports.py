"""Triage reports: ranked, deduplicated session listings with termination commands.

Every report counts repeated copies of a stored row once, ranks longest first
(seconds in state descending, then server, capture time and id ascending) and
leads with the snapshot key, so restricting a report to one snapshot gives the
listing a single server would return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.functions.commands import kill_command
from fleet_triage.functions.text import normalized
from fleet_triage.operators.filters import for_user, idle_predicate
from fleet_triage.operators.joins import bounded_broadcast
from fleet_triage.operators.ordering import longest_first_order, ranked_distinct, top_distinct
from fleet_triage.operators.projections import activity_columns, idle_columns
from fleet_triage.operators.snapshots import in_latest_snapshots
from fleet_triage.schema import IDLE_COLUMNS, KEY



def report_order() -> list:
    """Longest first by ``running_seconds``, ties by server, capture time and id."""
    return longest_first_order("running_seconds")


def activity_report(df: DataFrame, user: str | None = None, exact: bool = False) -> DataFrame:
    """Every distinct session (idle ones too), or one account's, longest first.

    Columns: key, kill_cmd, id, running_seconds, state, query. The account is
    not part of the output.
    """
    rows = df if user is None else for_user(df, user, exact)
    return ranked_distinct(activity_columns(rows), report_order())


def idle_report(
    df: DataFrame, user: str, over_seconds: int | None = None, exact: bool = False
) -> DataFrame:
    """One account's sleeping sessions, longest idle first.

    With no threshold a session idle for 0 seconds (or a negative value) is
    listed; ``over_seconds`` keeps only sessions idle strictly longer.
    Columns: key, kill_cmd, id, user as stored, running_seconds.
    """
    rows = df.where(idle_predicate(df, user, over_seconds, exact))
    return ranked_distinct(idle_columns(rows), report_order())


def latest_activity_report(df: DataFrame) -> DataFrame:
    """The activity report over each server's most recent snapshot only."""
    return ranked_distinct(activity_columns(in_latest_snapshots(df)), report_order())


def latest_idle_report(
    df: DataFrame, user: str, over_seconds: int | None = 3600, exact: bool = False
) -> DataFrame:
    """One account's long-idle sessions in each server's most recent snapshot.

    The latest snapshot is decided over all rows, before the idle filter.
    """
    rows = df.where(idle_predicate(df, user, over_seconds, exact))
    return ranked_distinct(idle_columns(in_latest_snapshots(rows, all_rows=df)), report_order())


def activity_report_for_cluster(df: DataFrame, servers: DataFrame, cluster: str) -> DataFrame:
    """The activity report for the servers the inventory lists under ``cluster``.

    Servers missing from the inventory are left out; retirement is ignored.
    The server list is small and broadcast behind a size check, so sessions
    are filtered where they are read.
    """
    members = bounded_broadcast(
        servers.where(servers["cluster"] == F.lit(cluster)).select("server_id").distinct()
    )
    rows = df.join(members, on="server_id", how="left_semi")
    return ranked_distinct(activity_columns(rows), report_order())


def idle_report_per_account(
    df: DataFrame, accounts: DataFrame, over_seconds: int | None = 3600, exact: bool = False
) -> DataFrame:
    """For every listed account, its sleeping sessions idle longer than ``over_seconds``.

    A session whose account name matches two listed accounts appears under
    each; sessions of unlisted accounts are absent. The account list is joined
    by broadcast behind a size check, so a hot account never concentrates in one
    shuffle partition. Sorted by account, then longest first.
    """
    match = (lambda c: c) if exact else normalized
    listed = bounded_broadcast(
        accounts.select(accounts["user"].alias("account"), match(accounts["user"]).alias("_match"))
    )
    rows = idle_columns(df.where(idle_predicate(df, None, over_seconds, exact)))
    rows = rows.withColumn("_match", match(rows["user"]))
    joined = rows.join(listed, on="_match", how="inner").select("account", *IDLE_COLUMNS)
    return ranked_distinct(joined, [F.col("account").asc()] + report_order())


def longest_sessions(df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` distinct sessions with the most seconds in state across all snapshots.

    Any command and account. Columns: rank (1-based), then the activity columns.
    """
    narrow = df.select(*KEY, "id", "time", "state", "info")
    top = top_distinct(narrow, n)
    return top.select(
        top["rank"], *[top[c] for c in KEY], kill_command(top["id"]), top["id"],
        top["time"].alias("running_seconds"), top["state"], top["info"].alias("query"),
    ).orderBy("rank")


LOCKED_ACCOUNT_COLUMNS = ["account"] + KEY + ["kill_cmd", "id", "user", "command", "running_seconds"]


def locked_account_sessions(df: DataFrame, accounts: DataFrame, exact: bool = False) -> DataFrame:
    """Every distinct session of an account the inventory lists as locked, longest first.

    Locking an account refuses new logins but leaves its open sessions
    running, so they have to be ended by hand. An account whose ``locked`` is
    NULL is not treated as locked. Matching of the session's account to the
    listed name is default matching unless ``exact``. Columns: account (the
    listed name), key, kill_cmd, id, user as stored, command, running_seconds.
    The locked-account list is broadcast behind a size check.
    """
    match = (lambda c: c) if exact else normalized
    locked = accounts.where(accounts["locked"] == F.lit(True))
    listed = bounded_broadcast(
        locked.select(locked["user"].alias("account"), match(locked["user"]).alias("_match")))
    rows = df.select(*[df[c] for c in KEY], kill_command(df["id"]), df["id"], df["user"], df["command"],
                     df["time"].alias("running_seconds"), match(df["user"]).alias("_match"))
    joined = rows.join(listed, on="_match", how="inner").select(*LOCKED_ACCOUNT_COLUMNS)
    return ranked_distinct(joined, report_order() + [F.col("account").asc()])


RETIRED_SERVER_COLUMNS = KEY + ["retired_at", "kill_cmd", "id", "user", "command", "running_seconds"]


def retired_server_sessions(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Every distinct session captured after its server's retirement date, longest first.

    A retired server should hold no sessions: these are to be ended, or the
    inventory corrected. Servers missing from the inventory or not retired are
    left out. The retired servers are few and broadcast behind a size check.
    """
    retired = bounded_broadcast(
        servers.where(servers["retired_at"].isNotNull()).select("server_id", "retired_at"))
    joined = df.join(retired, on="server_id", how="inner")
    late = joined.where(joined["captured_at"] > joined["retired_at"])
    rows = late.select(*[late[c] for c in KEY], late["retired_at"], kill_command(late["id"]), late["id"],
                       late["user"], late["command"], late["time"].alias("running_seconds"))
    return ranked_distinct(rows, report_order())
