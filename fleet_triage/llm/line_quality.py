"""Document quality from a conditional random field that labels every line good or bad.

A line is described by what its bytes are (letters, capitals, digits, symbols,
repeated letters and words) together with the same description of the lines before and after it.
The forward-backward probabilities of "good", weighted by line length, make
the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.llm.batches import arrow_rows, broadcast_if_small, slices, text_buffer, written
from fleet_triage.llm.crf import Chains, LinearChainCRF
from fleet_triage.llm.words import word_bounds, word_hashes

LABELLED_DOCUMENTS = 6000
LEVELS = 10
_BYTES = np.arange(256)
CLASSES = {
    "capital": (_BYTES >= 65) & (_BYTES <= 90),
    "small": (_BYTES >= 97) & (_BYTES <= 122),
    "beyond_ascii": _BYTES >= 128,
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": np.isin(_BYTES, [9, 32]),
    "stop": np.isin(_BYTES, [44, 46]),
    "shout": np.isin(_BYTES, [33, 63]),
    "bar": np.isin(_BYTES, [45, 61, 95, 124]),
}
CLASSES["symbol"] = ~np.any(list(CLASSES.values()), axis=0)
STATS = len(CLASSES) + 4


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels (0 to ``LEVELS`` - 1) of every line's statistics, line lengths, and lines per text.

    Empty lines are left out; a text with no other line counts as one empty line.
    """
    raw, offsets = text_buffer(texts)
    n = len(offsets) - 1
    breaks = np.flatnonzero(raw == 10)
    begin = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begin = begin[begin < len(raw)]
    end = np.minimum(np.append(breaks, len(raw))[np.searchsorted(breaks, begin)],
                     offsets[np.searchsorted(offsets, begin, side="right").clip(max=n)])
    begin, end = begin[end > begin], end[end > begin]
    doc = np.searchsorted(offsets, begin, side="right") - 1
    length = end - begin
    levels = np.zeros((len(begin), STATS), dtype=np.uint8)

    def level(part: np.ndarray) -> np.ndarray:
        return np.clip(np.ceil(np.log2(np.maximum(part, 1e-9) * 512)), 0, LEVELS - 1)

    if len(begin):
        edges = np.column_stack([begin, end]).ravel()
        closed = edges if edges[-1] < len(raw) else edges[:-1]
        same = np.zeros(len(raw), dtype=np.uint8)
        same[1:] = raw[1:] == raw[:-1]

        def total(flags: np.ndarray) -> np.ndarray:
            return np.add.reduceat(flags, closed, dtype=np.int64)[::2]

        for k, members in enumerate(CLASSES.values()):
            levels[:, k] = level(total(members.astype(np.uint8)[raw]) / length)
        levels[:, -3] = level(total(same) / length)
        at, until, _ = word_bounds(raw, offsets)
        line = np.searchsorted(begin, at, side="right") - 1
        words = word_hashes(raw, at, until)
        again = np.flatnonzero((words[1:] == words[:-1]) & (line[1:] == line[:-1]))
        levels[:, -4] = level(np.bincount(line[again], minlength=len(begin))
                              / np.maximum(np.bincount(line, minlength=len(begin)), 1))
        spaces = total(CLASSES["space"].astype(np.uint8)[raw])
        levels[:, -2] = np.clip((length - spaces) / (spaces + 1), 0, 27) // 3
        levels[:, -1] = np.clip(np.log2(length), 0, LEVELS - 1)
    empty = np.setdiff1d(np.arange(n), doc)
    order = np.argsort(np.concatenate([doc, empty]), kind="stable")
    levels = np.concatenate([levels, np.zeros((len(empty), STATS), np.uint8)])[order]
    length = np.concatenate([length, np.ones(len(empty), np.int64)])[order]
    return levels, length, np.bincount(np.concatenate([doc, empty]), minlength=n)


def with_neighbours(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's levels, then those of the line before and after it (``LEVELS`` where there is none)."""
    missing = np.full((1, STATS), LEVELS, dtype=levels.dtype)
    before = np.concatenate([missing, levels[:-1]])
    after = np.concatenate([levels[1:], missing])
    last = np.cumsum(counts) - 1
    before[last - counts + 1] = LEVELS
    after[last] = LEVELS
    return np.concatenate([levels, before, after], axis=1)


def train(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_DOCUMENTS) -> LinearChainCRF:
    """Learn from ``labels`` (doc_id, quality 0 or 1): every line takes its document's label.

    About ``limit`` labelled documents are used, chosen by a hash of ``doc_id``.
    Only their line statistics reach the driver. Labels other than 0 and 1 are
    ignored; without labels every score is 0.5.
    """
    model = LinearChainCRF([LEVELS + 1] * (3 * STATS), 2)
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("labelled"), "quality")
    n = known.count()
    if not n:
        return model
    chosen = F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, limit / n))
    sample = broadcast_if_small(written(known.where(chosen), "quality_labels"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                levels, _, counts = describe(piece.column(1))
                ends = np.cumsum(counts)
                packed = [levels[b - c:b].tobytes() for b, c in zip(ends, counts, strict=True)]
                yield arrow_rows(piece, ["quality"], {"lines": packed}, {"lines": pa.binary()})

    rows = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled")).select(
        F.col("quality").cast("int").alias("quality"), "text").mapInArrow(lines, "quality int, lines binary").collect()
    if not rows:
        return model
    levels = np.frombuffer(b"".join(r["lines"] for r in rows), dtype=np.uint8).reshape(-1, STATS)
    counts = np.array([len(r["lines"]) // STATS for r in rows])
    return model.fit(with_neighbours(levels, counts), np.repeat([r["quality"] for r in rows], counts), counts)


def score(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better), replacing a column of that name.

    Null and empty texts are scored as one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "quality_score"]
    schema = docs.select(*kept).schema.add("quality_score", "double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                levels, length, counts = describe(piece.column(piece.schema.get_field_index("text")))
                good = shared.value.marginals(with_neighbours(levels, counts), Chains(counts))[:, 1]
                first = np.cumsum(counts) - counts
                value = np.add.reduceat(good * length, first) / np.add.reduceat(length, first)
                yield arrow_rows(piece, kept, {"quality_score": value.clip(0, 1)}, {"quality_score": pa.float64()})

    return docs.select(*kept).mapInArrow(judge, schema)
