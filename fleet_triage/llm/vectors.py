"""Vectors in whole numbers: exact scores, blocks for block-by-block search, and the best of each row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = (1 << 63) - 1
LEAST = -MOST


def whole_numbers(column: pa.Array, scale: float = 256.0) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of every usable vector as one padded matrix, and which rows are usable.

    Null vectors and those with null or non-finite components are not; shorter
    vectors are filled with zeros. Components are held within 64 bits.
    """
    rows = column.cast(pa.list_(pa.float64()))
    lengths = np.array([len(x) if x is not None else -1 for x in rows.to_numpy(zero_copy_only=False)], dtype=np.int64)
    used = np.maximum(lengths, 0)
    out = np.zeros((len(rows), int(used.max(initial=0))), dtype=np.float64)
    out[np.arange(out.shape[1]) < used[:, None]] = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    usable = (lengths >= 0) & np.isfinite(out).all(axis=1)
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * out[usable])
    inside = np.abs(scaled) < 2.0 ** 63
    return np.where(inside, np.where(inside, scaled, 0).astype(np.int64), np.where(scaled > 0, MOST, LEAST)), usable


def _product_bound(a: np.ndarray, b: np.ndarray) -> float:
    """No partial sum of an inner product of a row of ``a`` and one of ``b`` is larger."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    return largest[0] * largest[1] * max(a.shape[1], b.shape[1])


def exact_in_floats(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether floating point holds all inner products of whole-numbered ``a`` and ``b`` exactly."""
    return _product_bound(a, b) < 2.0 ** 53


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``, held within 64 bits.

    Computed in floating point while every partial sum is exact there, which is
    by far the fastest; otherwise in 64 bits, and beyond those with Python's numbers.
    """
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    bound = _product_bound(a, b)
    if bound < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if bound < 2.0 ** 62:
        return a @ b.T
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, LEAST, MOST).astype(np.int64)


def best_per_row(found: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of every row; ties go to the smaller id."""
    if not found.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranked = np.where(allowed, found, LEAST)
    if ranked.shape[1] > k:
        least = np.partition(ranked, ranked.shape[1] - k, axis=1)[:, ranked.shape[1] - k]
        allowed = allowed & (ranked >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], ~found[row, column], row))  # ~x falls as x rises, without overflow
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row, side="left")
    return row[place < k], column[place < k]


def blocks(vectors: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """Usable rows of ``vectors`` in blocks of up to ``rows``: the vectors as whole numbers and ``columns`` as numbers.

    ``vectors`` has ``embedding`` and the long ``columns``. Blocks are made
    where the rows are read; each becomes one row of (width, values, and each of
    ``columns``), all binary but ``width``.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                piece = batch.slice(at, rows)
                values, usable = whole_numbers(piece.column(0))
                if len(values):
                    numbers = [np.array(c.to_pylist(), dtype=np.int64)[usable].tobytes() for c in piece.columns[1:]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([values.shape[1]]), pa.array([stored(values)], pa.binary()),
                         *[pa.array([n], pa.binary()) for n in numbers]], names=["width", "vectors", *columns])

    return vectors.select("embedding", *columns).mapInArrow(
        collect, ", ".join(["width long", "vectors binary", *[f"{c} binary" for c in columns]]))


def stored(values: np.ndarray) -> bytes:
    """A block's vectors in 32 bits a number if all fit, else in 64."""
    return values.astype(np.int32 if np.abs(values).max(initial=0) < 1 << 31 else np.int64).tobytes()


def matrix(data: bytes, width: int, rows: int) -> np.ndarray:
    """The vectors that ``stored`` wrote."""
    kind = np.int64 if len(data) == 8 * width * rows and width * rows else np.int32
    return np.frombuffer(data, kind).reshape(rows, width).astype(np.int64)


def is_usable(vector: str = "embedding") -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
