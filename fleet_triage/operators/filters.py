"""Row filters over session rows. Each keeps every column and every copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_triage.functions.text import matches, normalized

IDLE_COMMAND = "Sleep"
"""The process-list command of an idle connection."""

LOCK_WAIT_STATE = "waiting for %lock"
LOCKED_STATE = "locked"
"""Thread states of a session blocked on a lock, in matched (lower-case) form:
the ``Waiting for ... lock`` family (table metadata, table level, row, global
read, commit) and the older ``Locked``."""

SERVER_THREAD_COMMANDS = ["Daemon", "Binlog Dump", "Binlog Dump GTID"]
"""Commands of the server's own threads (event scheduler, replication senders),
which hold no table or row locks and are never termination candidates."""

REPLICATION_USER = "system user"
"""The account name of replication threads, whatever their command; ending one breaks a replica."""


def is_sleeping(df: DataFrame, exact: bool = False) -> Column:
    return matches(df["command"], IDLE_COMMAND, exact)


def is_user(df: DataFrame, user: str, exact: bool = False) -> Column:
    # df["user"] rather than F.col("user"): with no such column, the latter
    # silently resolves to current_user() and the filter matches nothing.
    return matches(df["user"], user, exact)


def is_lock_wait(df: DataFrame) -> Column:
    """True where the thread state says the session waits for a lock; NULL state is False."""
    state = normalized(df["state"])
    return F.coalesce(state.like(LOCK_WAIT_STATE) | (state == F.lit(LOCKED_STATE)), F.lit(False))


def is_server_thread(df: DataFrame) -> Column:
    """True where the command or the account is that of a server's own thread, by default matching."""
    command = normalized(df["command"])
    return command.isin(*[c.lower() for c in SERVER_THREAD_COMMANDS]) | matches(df["user"], REPLICATION_USER, False)


def is_longer_than(df: DataFrame, seconds: int) -> Column:
    return df["time"] > F.lit(int(seconds))


def sleeping(df: DataFrame, exact: bool = False) -> DataFrame:
    """Sessions whose command means idle (``Sleep``, also ``sleep``/``Sleep `` by default)."""
    return df.where(is_sleeping(df, exact))


def for_user(df: DataFrame, user: str, exact: bool = False) -> DataFrame:
    """One account's sessions."""
    return df.where(is_user(df, user, exact))


def longer_than(df: DataFrame, seconds: int = 3600) -> DataFrame:
    """Sessions in their current state for strictly more than ``seconds``."""
    return df.where(is_longer_than(df, seconds))


def idle_predicate(
    df: DataFrame, user: str | None, over_seconds: int | None = None, exact: bool = False
) -> Column:
    """The idle-report condition: sleeping, optionally one account, optionally over a threshold.

    ``over_seconds=0`` is a real threshold (drops 0 and negative values), unlike ``None``.
    """
    cond = is_sleeping(df, exact)
    if user is not None:
        cond = cond & is_user(df, user, exact)
    if over_seconds is not None:
        cond = cond & is_longer_than(df, over_seconds)
    return cond
