"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source whose target is at least
its own size first gives each document its certain whole copies; the rest of
the target is a fixed-size sample of whole documents, drawn with unequal
probabilities: documents are ranked by the odds of a random number divided by
the odds of their inclusion probability, and the lowest ranks are taken until
the words reach the target. One document per source is then added or left out
where that brings the words closer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.llm.batches import broadcast_if_small, written
from fleet_triage.llm.words import word_count

RANK_BUCKETS = 65_536
HALF_LIKELY_WORDS = 50
ORDER = ["rank", "doc_id", "size"]


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: float) -> DataFrame:
    """Target words per source, from (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``max_copies`` times its source;
    what is cut off is shared again by weight among the others. The window
    orders one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn(
        "_weight", F.element_at(shares, (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ).withColumn("_limit", max_copies * F.col("source_size") / F.col("_weight"))
    filling = Window.orderBy("_limit", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighted.withColumn(
        "_level",
        (F.sum("source_size").over(everything)
         - max_copies * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        / F.sum("_weight").over(later))
    open_level = F.min_by(F.when(F.col("_level") <= F.col("_limit"), F.col("_level")),
                          F.when(F.col("_level") <= F.col("_limit"), F.col("_limit"))).over(everything)
    return levels.withColumn(
        "target", F.least(F.lit(float(max_copies)) * F.col("source_size"),
                          F.coalesce(open_level, F.lit(0.0)) * F.col("_weight"))
    ).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3,
                seed: int = 17) -> DataFrame:
    """``docs`` with the number of ``copies`` of each document that the mix takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words of the source) and
    ``copies`` (0 to ``max_copies``), replacing columns of these names. Inclusion
    grows with a document's length: one of ``HALF_LIKELY_WORDS`` words is half as
    likely as a long one. The draw depends only on ``seed``, ``doc_id`` and the
    size, so reruns agree and repeated rows are taken together. Documents without
    words, null texts included, have size 0 and count for nothing; a null source
    is a source of its own; an empty table gives an empty result.

    Text is read once for the sizes. Ranks are found from word sums in
    ``RANK_BUCKETS`` intervals of the rank per source, so that a source with a
    third of all rows is never sorted in one task: only the interval in which
    the target is reached is ordered.
    """
    made = ["size", "source_size", "target", "copies"]
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row"))
    sized = written(rows.select("doc_id", "source", "size"), "document_sizes")
    return sampled_copies(sized, rows, weights, max_copies, seed).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in made], *made)


def sampled_copies(sized: DataFrame, rows: DataFrame | None = None, weights: Sequence[float] = (5, 2, 1),
                   max_copies: int = 3, seed: int = 17) -> DataFrame:
    """``rows`` with their source's plan and ``copies``, from the written ``sized`` (doc_id, source, size).

    ``rows`` are the same documents with further columns, or ``sized`` itself.
    """
    plan = written(_source_plan(sized, weights, max_copies), "source_plan")
    cuts = _cuts(_ranked(sized, plan, seed).where("need > 0 AND size > 0"))
    plan = written(plan.join(cuts, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left"), "source_cuts")
    swaps = _swaps(_ranked(sized, plan, seed).where("need > 0 AND size > 0"))
    plan = written(plan.join(swaps, F.col("plan_source").eqNullSafe(F.col("swap_source")), "left"), "source_swaps")
    swapped = F.coalesce(F.struct("doc_id", "size").eqNullSafe(F.col("swap")) & F.col("swap").isNotNull(), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + (_sampled() != swapped).cast("int")).otherwise(0)
    return _ranked(sized if rows is None else rows, plan, seed).withColumn("copies", copies.cast("int"))


def _swaps(drawn: DataFrame) -> DataFrame:
    """Per source, the one document to add to the sample, or to leave out, to bring it closest to the need."""
    taken = drawn.groupBy(F.col("plan_source").alias("taken_source")).agg(
        (F.first("need") - F.sum(F.when(_sampled(), F.col("size")).otherwise(0))).alias("missing"))
    missing = F.abs("missing")
    off = F.abs(F.col("size") - missing)
    return (
        drawn.join(broadcast_if_small(written(taken, "sampled_words")),
                   F.col("plan_source").eqNullSafe(F.col("taken_source")))
        .where((_sampled() == (F.col("missing") < 0)) & (off < missing))
        .groupBy(F.col("plan_source").alias("swap_source"))
        .agg(F.min(F.struct(off.alias("off"), "doc_id", "size")).alias("best"))
        .select("swap_source", F.struct("best.doc_id", "best.size").alias("swap")))


def _sampled() -> Column:
    return F.when(F.col("need") <= 0, False).when(
        F.col("last").isNull(), F.col("rank") < F.coalesce(F.col("floor"), F.lit(2.0))
    ).otherwise(F.struct(*ORDER) <= F.col("last"))


def _length_weight() -> Column:
    return F.col("size") / (F.col("size") + F.lit(float(HALF_LIKELY_WORDS)))


def _source_plan(sized: DataFrame, weights: Sequence[float], max_copies: float) -> DataFrame:
    """Per source: target, certain ``whole`` copies, and the words that the sample still ``need``s."""
    sums = written(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * _length_weight()).alias("weighted_size")),
        "source_sizes")
    targets = source_targets(sums.select("source", "source_size"), weights, max_copies)
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))).otherwise(0)
    return (
        targets.withColumnRenamed("source", "plan_source")
        .join(sums.select("source", "weighted_size"), F.col("source").eqNullSafe(F.col("plan_source")))
        .drop("source")
        .withColumn("whole", whole.cast("int"))
        .withColumn("need", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))


def _ranked(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Each document with its source's plan and its Pareto rank, mapped from (0, inf) to (0, 1)."""
    chance = F.try_divide(F.col("need") * _length_weight(), F.col("weighted_size"))
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), chance))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / F.lit(float(1 << 53))
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    return sized.join(
        broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("plan_source")), "left"
    ).withColumn("rank", F.coalesce(odds / (1 + odds), F.lit(1.0)))


def _cuts(drawn: DataFrame) -> DataFrame:
    """Per source, the ``last`` document in rank order that brings the words nearest to the need.

    Where even the first document of the deciding interval would overshoot,
    ``last`` is null and everything below rank ``floor`` is taken.
    """
    interval = F.floor(F.col("rank") * RANK_BUCKETS).cast("int")
    so_far = Window.partitionBy("plan_source").orderBy("interval")
    reached = written(
        drawn.groupBy("plan_source", interval.alias("interval"))
        .agg(F.sum("size").alias("words"), F.first("need").alias("needed"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before < needed AND before + words >= needed")
        .select(F.col("plan_source").alias("at_source"), F.col("interval").alias("at"), "before"),
        "reached_intervals")
    within = Window.partitionBy("plan_source").orderBy(*ORDER)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    return (
        drawn.join(broadcast_if_small(reached),
                   F.col("plan_source").eqNullSafe(F.col("at_source")) & (interval == F.col("at")))
        .withColumn("middle", middle)
        .groupBy(F.col("plan_source").alias("cut_source"))
        .agg(F.max(F.when(F.col("middle") <= F.col("need"), F.struct(*ORDER))).alias("last"),
             (F.first("at") / F.lit(float(RANK_BUCKETS))).alias("floor")))
