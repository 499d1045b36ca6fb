"""Exact top-k search by inner product, with pivots to rule candidates out.

Distances from every vector to a few dozen pivots are computed once. By the
triangle inequality the largest difference between a query's and a candidate's
distance to the same pivot bounds their distance from below, and so their inner
product from above. Candidates are scored in the order of that bound, until the
bound of the next one is below the k-th best score: the rest cannot matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.llm.batches import written
from fleet_triage.llm.vectors import exact_in_floats, matrix, scores, stored, whole_numbers

PIVOTS = 32
BLOCK_ROWS = 4096
FIRST_LOOK = 64


def _blocks(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors in blocks of up to ``BLOCK_ROWS``: ids, values and distances to the pivots as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(at, BLOCK_ROWS)
                values, usable = whole_numbers(piece.column(1))
                ids = np.array(piece.column(0).to_pylist(), dtype=np.int64)[usable]
                if len(ids):
                    away = np.stack([np.sqrt(_squares(_minus(values, p))) for p in pivots], axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([values.shape[1]]), pa.array([ids.tobytes()], pa.binary()),
                         pa.array([stored(values)], pa.binary()),
                         pa.array([away.tobytes()], pa.binary())], names=["width", "ids", "vectors", "away"])

    return vectors.mapInArrow(collect, "width long, ids binary, vectors binary, away binary")


def _minus(values: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    width = max(values.shape[1], len(pivot))
    return (np.pad(values, ((0, 0), (0, width - values.shape[1])))
            - np.pad(pivot, (0, width - len(pivot)))).astype(float)


def _squares(values: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", values.astype(float), values.astype(float))


def best_in_block(query: np.ndarray, query_id: int, away: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  squares: np.ndarray, pivot_distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one block for one query.

    Floating-point ``vectors`` are whole numbers whose products are exact.
    """
    gap = np.abs(pivot_distances - away).max(axis=1)
    bound = (float(_squares(query[None])[0]) + squares - gap * gap) / 2
    bound += 1e-6 * (np.abs(bound) + squares + 1)
    bound[ids == query_id] = -np.inf
    order = np.argsort(-bound)
    order = order[:np.searchsorted(-bound[order], np.inf)]
    kept_ids, kept = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, FIRST_LOOK
    while at < len(order):
        if len(kept) == k and bound[order[at]] < kept[-1]:
            break
        look = order[at:at + step]
        if len(kept) == k:
            look = look[bound[look] >= kept[-1]]
        kept_ids = np.concatenate([kept_ids, ids[look]])
        found = vectors[look] @ query if vectors.dtype == float else scores(vectors[look], query[None])[:, 0]
        kept = np.concatenate([kept, found.astype(np.int64)])
        best = np.lexsort((kept_ids, -kept))[:k]
        kept_ids, kept = kept_ids[best], kept[best]
        at, step = at + step, step * 4
    return kept_ids, kept


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring other vectors of every query: (query_id, rank, vec_id, score).

    ``vectors`` has (vec_id, embedding); ``is_query`` is a condition on it.
    Ties go to the smaller ``vec_id``. Rows without an id take no part. Of usable
    query vectors that repeat an id the smallest is asked; repeated candidates
    each count.

    Every block of queries meets every block of candidates, never single rows,
    and at most ``k`` results per query leave a pair of blocks. Both kinds are
    written tables that tasks read for themselves; Spark sends the queries to
    all tasks only while they are few.
    """
    usable = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    near = usable.where("embedding IS NOT NULL").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots, _ = whole_numbers(near.column(1).combine_chunks()) if near.num_rows else (np.zeros((1, 1), np.int64), None)
    if not len(pivots):
        pivots = np.zeros((1, 1), np.int64)
    blocks = written(_blocks(usable, pivots), "vector_blocks")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    asked = usable.where(is_query).where(finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n = asked.count()
    asked = written(_blocks(asked.repartition(max(1, n // BLOCK_ROWS)), pivots), "query_blocks").select(
        F.col("width").alias("q_width"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
        F.col("away").alias("q_away"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {c: batch.column(i)[row].as_py() for i, c in enumerate(batch.schema.names)}
                ids, query_ids = (np.frombuffer(cell[c], np.int64) for c in ("ids", "q_ids"))
                own = matrix(cell["vectors"], cell["width"], len(ids))
                asked_for = matrix(cell["q_vectors"], cell["q_width"], len(query_ids))
                width = max(own.shape[1], asked_for.shape[1])
                own, asked_for = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (own, asked_for))
                away = np.frombuffer(cell["away"]).reshape(len(ids), -1)
                q_away = np.frombuffer(cell["q_away"]).reshape(len(query_ids), -1)
                squares = _squares(own)
                if exact_in_floats(own, asked_for):
                    own, asked_for = own.astype(float), asked_for.astype(float)
                found = [best_in_block(q, i, a, ids, own, squares, away, k)
                         for q, i, a in zip(asked_for, query_ids, q_away, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    names=["query_id", "vec_id", "score"])

    found = blocks.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
