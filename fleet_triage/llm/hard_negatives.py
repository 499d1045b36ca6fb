"""Hard negatives for contrastive training: differently labelled rows that score close below a positive.

An anchor's positives are its best rows of the same label. Each positive opens a
window of scores, from a least to a greatest share of its own score, and wants
the best rows of other labels within it. The windows of one anchor overlap, so
they are not searched one by one: their upper limits cut all scores into
disjoint slots, and each slot keeps its ``k`` best rows. A window's answer is
the merge of its own slot and all lower ones, cut off at its lower limit.

Anchors and candidates meet block by block, so every pair is scored once for
the positives (only within a label) and once for the negatives, and at most
``k`` rows per anchor and slot leave a pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.llm.batches import written
from fleet_triage.llm.vectors import best_per_row, blocks, is_usable, matrix, scores

BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
NO_LIMIT = np.iinfo(np.int64).min

Found = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Row of the anchor, column of the candidate, and slot of each result of a pair of blocks."""


def _met(anchors: DataFrame, candidates: DataFrame, names: list[str],
         choose: Callable[[np.ndarray, dict, dict], Found]) -> DataFrame:
    """(anchor_id, slot, vec_id, score) that ``choose`` keeps of every anchor block against every candidate block.

    Both are written tables that tasks read for themselves; Spark sends the
    anchors to all tasks only while they are few.
    """
    anchors = written(anchors, "anchor_blocks")
    asked = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)}
                own = {c: np.frombuffer(row[c], np.int64) for c in ("vec_id", "label")}
                asking = {c: np.frombuffer(row[f"a_{c}"], np.int64) for c in names}
                n, m = len(asking["vec_id"]), len(own["vec_id"])
                found = scores(matrix(row["a_vectors"], row["a_width"], n), matrix(row["vectors"], row["width"], m))
                at, column, slot = choose(found, asking, own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asking["vec_id"][at]), pa.array(slot), pa.array(own["vec_id"][column]),
                     pa.array(found[at, column])], names=["anchor_id", "slot", "vec_id", "score"])

    return candidates.crossJoin(asked).mapInArrow(search, "anchor_id long, slot long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor and slot; Spark cuts each task's rows down before it shuffles them."""
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10,
                   from_percent: int = 30, to_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, embedding, label); ``is_anchor`` is a condition on
    it. Scores are inner products of components in 256ths, rounded down. An
    anchor's ``positives`` best other rows of its label each get the
    ``negatives`` best rows of other labels whose score is from ``from_percent``
    to ``to_percent`` of theirs. Higher scores come first, ties by smaller
    ``vec_id``. A positive with a negative score, or whose window is empty, has
    no negatives and no row.

    Rows without an id or label, and those whose vector is null or holds null or
    non-finite components, take no part. Of anchor rows that repeat an id the one
    with the smallest label, then vector, is asked; repeated candidates each
    count, but a row with the anchor's own id is never its positive.
    """
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(is_usable()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    candidates = written(blocks(usable, ["vec_id", "label"], BLOCK_ROWS), "candidate_blocks")
    anchors = written(usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                      .select("vec_id", "row.*"), "anchors")

    def same_label(found: np.ndarray, asking: dict, own: dict) -> Found:
        same = (asking["label"][:, None] == own["label"]) & (asking["vec_id"][:, None] != own["vec_id"])
        at, column = best_per_row(found, same, own["vec_id"], positives)
        return at, column, np.zeros(len(at), np.int64)

    chosen = written(_best(_met(blocks(anchors, ["vec_id", "label"], ANCHOR_ROWS), candidates, ["vec_id", "label"],
                                same_label), positives).select("anchor_id", "vec_id", "score"), "positives")
    share = F.col("score").cast("decimal(20,0)") / 100
    chosen = chosen.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(share * from_percent).cast("long").alias("least"), F.floor(share * to_percent).cast("long").alias("most"))
    limits = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_set("most"), False).alias("limits"))
    names = [f"limit{i}" for i in range(positives)]
    searching = anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "embedding", *[F.coalesce(F.try_element_at("limits", F.lit(i + 1)), F.lit(int(NO_LIMIT))).alias(c)
                                          for i, c in enumerate(names)])

    def other_label(found: np.ndarray, asking: dict, own: dict) -> Found:
        other = asking["label"][:, None] != own["label"]
        results = []
        for i, name in enumerate(names):
            inside = other & (found <= asking[name][:, None])
            if i + 1 < len(names):
                inside &= found > asking[names[i + 1]][:, None]
            at, column = best_per_row(found, inside, own["vec_id"], negatives)
            results.append((at, column, np.full(len(at), i)))
        return tuple(np.concatenate(x) for x in zip(*results, strict=True))

    slots = _best(_met(blocks(searching, ["vec_id", "label", *names], ANCHOR_ROWS), candidates,
                       ["vec_id", "label", *names], other_label), negatives)
    # At most positives * negatives rows an anchor: its slots, best first.
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id")))).alias("merged"))
    top = F.slice(F.filter("merged", lambda x: -x["below"] <= F.col("most")), 1, negatives)
    within = F.filter(top, lambda x: -x["below"] >= F.col("least"))
    return chosen.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(within).alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id", "positive_score",
        (-F.col("negative.below")).alias("negative_score"))
