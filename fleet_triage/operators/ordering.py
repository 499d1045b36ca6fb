"""Longest-first ordering, deduplicated rankings and the fleet-wide top sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_first_order(seconds: str = "time") -> list[Column]:
    """Seconds in state descending (negative values last, NULLs last), ties by key ascending."""
    return [F.col(seconds).desc_nulls_last(), F.col("server_id").asc(),
            F.col("captured_at").asc(), F.col("id").asc()]


def longest_first(df: DataFrame) -> DataFrame:
    """All rows, copies included, sorted longest first with no limit."""
    return df.orderBy(*longest_first_order())


def ranked_distinct(df: DataFrame, order: list[Column]) -> DataFrame:
    """Distinct rows of ``df`` sorted by ``order``.

    Copies are removed first, by an aggregate that Spark combines map-side:
    each task sends at most one copy of a row to the shuffle, so a row stored
    a huge number of times never gathers in one task. The distinct rows are
    then range-partitioned and sorted. ``order`` must end in the row key, so
    sort keys are unique per distinct row and a heavy tie on seconds (or one
    account holding a large share of rows) still splits evenly across range
    partitions.
    """
    return df.distinct().orderBy(*order)


def _local_top_keys(n: int, key_cols: list[str]):
    """A ``mapInPandas`` function yielding each partition's ``n`` highest distinct keys.

    ``key_cols`` are the longest-first sort columns: seconds (descending, NULLs
    last), then server, capture time and id (ascending). Batches are folded into
    a running top ``n``; once it is full, a batch's rows below the ``n``-th
    seconds value are dropped before the sort, so most batches cost one
    vectorised comparison.
    """
    import pandas as pd

    seconds = key_cols[0]
    ascending = [False] + [True] * (len(key_cols) - 1)

    def run(batches):
        best = None
        for batch in batches:
            if best is not None and len(best) >= n and not pd.isna(best[seconds].iloc[-1]):
                batch = batch[batch[seconds].isna() | (batch[seconds] >= best[seconds].iloc[-1])]
            frame = batch if best is None else pd.concat([best, batch], ignore_index=True)
            best = (frame.drop_duplicates()
                    .sort_values(key_cols, ascending=ascending, na_position="last", kind="stable")
                    .head(n))
        if best is not None and len(best):
            yield best

    return run


def nth_distinct_key(df: DataFrame, n: int, seconds: str = "time") -> tuple | None:
    """The ``n``-th distinct (seconds, server_id, captured_at, id) in longest-first order.

    Returns the last distinct key when there are fewer than ``n``, and None
    when ``df`` is empty. The fast path takes the raw top ``4n`` rows of the
    narrow key columns (per-partition heaps in the JVM, no shuffle of the
    table); when copies of the highest rows leave fewer than ``n`` distinct
    keys among them, every partition computes its own ``n`` highest distinct
    keys, whose union holds the global ``n`` highest. Either way at most
    ``4n`` or ``n`` keys per partition leave the executors, however many
    copies a row has.
    """
    order = longest_first_order(seconds)
    key_cols = [seconds, "server_id", "captured_at", "id"]
    keys = df.select(*key_cols)
    k = 4 * n
    head = [tuple(r) for r in keys.orderBy(*order).limit(k).collect()]
    distinct_keys = [r for i, r in enumerate(head) if i == 0 or r != head[i - 1]]
    if len(distinct_keys) < n and len(head) == k:
        local = keys.mapInPandas(_local_top_keys(n, key_cols), keys.schema)
        distinct_keys = [tuple(r) for r in local.distinct().orderBy(*order).limit(n).collect()]
    if not distinct_keys:
        return None
    return distinct_keys[min(n, len(distinct_keys)) - 1]


def top_distinct(df: DataFrame, n: int, seconds: str = "time") -> DataFrame:
    """The ``n`` highest-ranked distinct rows by longest-first order, with a 1-based ``rank``.

    The ``n``-th distinct sort key is found first (``nth_distinct_key``). Only
    rows at or above it are then deduplicated and ranked; the seconds bound
    reaches the Parquet scan as a pushed filter, and the set holds at most
    ``n`` distinct rows, so the final single-partition ranking is bounded by
    ``n`` whatever the table's size.
    """
    order = longest_first_order(seconds)
    threshold = nth_distinct_key(df, n, seconds)
    if threshold is None:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    t_sec, t_sid, t_cap, t_id = threshold
    s, sid, cap, i = F.col(seconds), F.col("server_id"), F.col("captured_at"), F.col("id")
    # Rebuild the timestamp from text so no session time zone shifts it.
    t_cap_lit = F.lit(t_cap.isoformat(sep=" ")).cast("timestamp_ntz")
    key_at_or_before = (sid < t_sid) | ((sid == t_sid) & ((cap < t_cap_lit) | ((cap == t_cap_lit) & (i <= t_id))))
    if t_sec is None:
        # Fewer than n distinct rows have seconds: all of those rank, then the
        # NULL-seconds rows up to the threshold key.
        candidates = df.where(s.isNotNull() | key_at_or_before)
    else:
        candidates = df.where((s >= t_sec) & ((s > t_sec) | key_at_or_before))
    ranked = candidates.distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n)
