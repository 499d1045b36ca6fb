"""Joins on the session key, and a broadcast that is taken only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.schema import ROW_KEY

DEFAULT_BROADCAST_ROWS = 1_000_000
"""Largest small side broadcast by ``bounded_broadcast``; above it joins shuffle."""


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df`` materialised, marked for broadcast if it has at most ``max_rows`` rows; and whether it is.

    The small side is first materialised with ``checkpoint()`` into the
    session's checkpoint folder, which cuts its lineage and lets the row count
    be taken from the written data. Beyond the bound the frame is returned
    unhinted, so the join falls back to a shuffle join (with AQE's skew
    handling) instead of sending an unbounded table to every executor.
    """
    from fleet_triage.sources.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised), True
    return materialised, False


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only if it has at most ``max_rows`` rows (see ``checked_broadcast``)."""
    return checked_broadcast(df, max_rows)[0]


def without_sessions(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Session rows of ``df`` whose (server_id, captured_at, id) is not in ``targets``.

    This is the effect a termination has on the process list. Unknown targets,
    repeated targets and targets from another snapshot remove nothing. Spark
    picks the join strategy from the target list's size.
    """
    return df.join(targets.select(*ROW_KEY), on=ROW_KEY, how="left_anti")


def matching_sessions(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Session rows of ``df`` named by at least one row of ``targets``, each copy once."""
    return df.join(targets.select(*ROW_KEY), on=ROW_KEY, how="left_semi")


def _distinct_joined(df: DataFrame, targets: DataFrame, how: str, max_rows: int) -> DataFrame:
    keys, broadcast = checked_broadcast(targets.select(*ROW_KEY).distinct(), max_rows)
    if broadcast:
        # The join filters where the table is read; only its output is deduplicated.
        return df.join(keys, on=ROW_KEY, how=how).distinct()
    # A shuffle join would send every copy of a row to one task; remove the
    # copies first (combined map-side), so the join shuffles unique keys.
    return df.distinct().join(keys, on=ROW_KEY, how=how)


def distinct_sessions_without(df: DataFrame, targets: DataFrame,
                              max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct rows of ``df`` whose (server_id, captured_at, id) is not in ``targets``.

    With a target list small enough to broadcast, rows are filtered as they
    are read and the rest deduplicated; with a larger one, copies are removed
    before the shuffle join, so a row stored many times never gathers in one
    task.
    """
    return _distinct_joined(df, targets, "left_anti", max_rows)


def distinct_matching_sessions(df: DataFrame, targets: DataFrame,
                               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct rows of ``df`` named by at least one row of ``targets``; as ``distinct_sessions_without``."""
    return _distinct_joined(df, targets, "left_semi", max_rows)
