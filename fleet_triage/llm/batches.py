"""Arrow helpers shared by the text operators: bounded slices and raw text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.sources.storage import new_output_dir

SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared checkpoint folder and read back.

    Later steps read only the columns they need, and a lost executor costs one
    file read instead of recomputing everything before it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A written table marked for broadcast if it has at most ``max_rows`` (narrow) rows, else as it is."""
    return F.broadcast(df) if df.count() <= max_rows else df


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of ``batch`` whose ``column`` holds about ``max_bytes``; a longer text comes alone.

    A column of whole numbers gives the sizes themselves.
    """
    if batch.num_rows == 0:
        return
    sizes = batch.column(batch.schema.get_field_index(column))
    if not pa.types.is_integer(sizes.type):
        sizes = pc.binary_length(sizes)
    ends = np.cumsum(np.asarray(pc.fill_null(sizes, 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of ``column`` in one array, and each text's offsets; null is empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    first = int(bounds[0]) if len(bounds) else 0
    last = int(bounds[-1]) if len(bounds) else 0
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - first


def text_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts of ``column`` in one array, and each text's offsets; null is empty."""
    raw, offsets = text_buffer(column)
    codes = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80, dtype=np.int64)])
    return codes, before[offsets]


def arrow_rows(batch: pa.RecordBatch, names: list[str], new: dict[str, object], types: dict[str, pa.DataType]
               ) -> pa.RecordBatch:
    """``names`` of ``batch`` followed by the arrays of ``new``."""
    kept = [batch.column(batch.schema.get_field_index(c)) for c in names]
    made = [v if isinstance(v, pa.Array) else pa.array(v, types[k]) for k, v in new.items()]
    return pa.RecordBatch.from_arrays(kept + made, names=[*names, *new])
