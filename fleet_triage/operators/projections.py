"""The column sets the triage reports return. Every report leads with the snapshot key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleet_triage.functions.commands import kill_command
from fleet_triage.schema import KEY, SESSION_COLUMNS


def full_processlist(df: DataFrame) -> DataFrame:
    """All ten session columns in their fixed order, values unchanged."""
    return df.select(*[df[c] for c in SESSION_COLUMNS])


def activity_columns(df: DataFrame) -> DataFrame:
    """Termination command, id, seconds in state, state and statement text."""
    return df.select(
        *[df[c] for c in KEY],
        kill_command(df["id"]),
        df["id"],
        df["time"].alias("running_seconds"),
        df["state"],
        df["info"].alias("query"),
    )


def idle_columns(df: DataFrame) -> DataFrame:
    """Termination command, id, account as stored and seconds idle."""
    return df.select(
        *[df[c] for c in KEY],
        kill_command(df["id"]),
        df["id"],
        df["user"],
        df["time"].alias("running_seconds"),
    )


def with_kill_command(df: DataFrame) -> DataFrame:
    """Key, id and the termination command for every row."""
    return df.select(*[df[c] for c in KEY], df["id"], kill_command(df["id"]))
