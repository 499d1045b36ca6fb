"""A session history table kept current by upserting ingested collector lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.schema import ROW_KEY, SESSION_COLUMNS


def latest_line_per_session(valid: DataFrame) -> DataFrame:
    """One valid line per session key: the latest received, then the larger line number.

    The winner is the maximum of (received_at, line_no, values) per key, an
    aggregate that Spark combines map-side, so a key with many lines sends one
    partial row per task to the shuffle instead of all of its lines.
    """
    values = [c for c in SESSION_COLUMNS if c not in ROW_KEY]
    winner = F.max(F.struct(valid["received_at"], valid["line_no"], *[valid[c] for c in values]))
    picked = valid.groupBy(*ROW_KEY).agg(winner.alias("_pick"))
    return picked.select(*[picked[c] if c in ROW_KEY else picked["_pick"][c].alias(c)
                           for c in SESSION_COLUMNS])


def merge_history(history: DataFrame, valid: DataFrame) -> DataFrame:
    """``history`` with each session key in ``valid`` replaced by its winning line, or inserted.

    ``valid`` holds typed rows of valid lines with ``received_at`` and
    ``line_no``. The result has one row per key. Merging the same lines again
    into the result leaves it unchanged, since every replaced row already
    carries the winning line's values.

    Stored rows and lines meet in one aggregate per key, so each is shuffled
    once, and copies are combined map-side. A key with a null names no session:
    its rows are neither replaced nor lost.
    """
    values = [c for c in SESSION_COLUMNS if c not in ROW_KEY]
    stored = history.select(*ROW_KEY, F.struct(*values).alias("_stored"))
    lines = valid.select(*ROW_KEY, F.struct("received_at", "line_no", F.struct(*values).alias("row")).alias("_line"))
    merged = stored.unionByName(lines, allowMissingColumns=True).groupBy(*ROW_KEY).agg(
        F.collect_set("_stored").alias("_stored"), F.max("_line").alias("_line"))
    named = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ROW_KEY])
    line = F.array(F.col("_line.row"))
    rows = (F.when(F.col("_line").isNull(), F.col("_stored")).when(named, line)
            .otherwise(F.concat("_stored", line)))
    return merged.select(*ROW_KEY, F.inline(rows)).select(*SESSION_COLUMNS)
