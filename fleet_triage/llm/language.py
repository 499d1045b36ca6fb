"""Language identification with n-gram Bloom filters whose cells are bit masks of languages.

Each language's most frequent character n-grams are put into one filter: every
cell holds one bit per language. Looking an n-gram up ANDs its cells and gives
all languages that contain it at once. A text's n-grams are counted per
language, the counts corrected by the filter's false positives, and the
highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_triage.llm.batches import arrow_rows, broadcast_if_small, slices, text_codes, written

GRAM = 4
GRAMS_PER_LANGUAGE = 4000
DOCUMENTS_PER_LANGUAGE = 4000
CELL_BITS = 18
HASHES = 3
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams, each text's offsets in them, and whether it has a letter.

    Anything but letters counts as a space, also before and after a text;
    n-grams with more than half spaces are left out.
    """
    codes, offsets = text_codes(texts)
    n = len(offsets) - 1
    pad = GRAM - 1
    padded = np.full(len(codes) + pad * (n + 1), 32, dtype=np.uint32)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    plain = _letters()[codes]
    letters = np.concatenate([[0], np.cumsum(plain != 32)])[offsets]
    padded[np.arange(len(codes)) + pad * (doc + 1)] = plain
    bounds = offsets + pad * np.arange(n + 1)
    count = max(len(padded) - pad, 0)
    out = np.zeros(count, dtype=np.uint64)
    spaces = np.zeros(count, dtype=np.uint8)
    for k in range(GRAM):
        part = padded[k:k + count]
        out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        spaces += part == 32
    used = np.flatnonzero(spaces <= GRAM // 2)
    at = np.searchsorted(used, bounds)
    return out[used], at, np.diff(letters) > 0


def _cells(hashes: np.ndarray, k: int) -> np.ndarray:
    return ((hashes >> np.uint64(k * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``planes`` hold 64 languages each; ``chance`` is each language's false-positive rate."""

    languages: list[str]
    planes: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[str, int]]) -> LanguageFilter:
        """From (language, n-gram hash as signed 64-bit) pairs."""
        languages = sorted({lang for lang, _ in rows})
        planes = [np.zeros(1 << CELL_BITS, np.uint64) for _ in range(0, len(languages), 64)]
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            hashes = np.array([g for lang, g in rows if lang == language], dtype=np.int64).view(np.uint64)
            bit = np.uint64(1 << (i % 64))
            for k in range(HASHES):
                planes[i // 64][_cells(hashes, k)] |= bit
            chance[i] = np.mean(planes[i // 64] & bit != 0) ** HASHES
        if len(languages) <= 8:
            planes = [p.astype(np.uint8) for p in planes]
        return cls(languages, planes, chance)

    def shares(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of its n-grams that the language contains."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        n = np.maximum(np.diff(offsets), 1)
        for p, plane in enumerate(self.planes):
            masks = plane[_cells(hashes, 0)]
            for k in range(1, HASHES):
                masks &= plane[_cells(hashes, k)]
            for i in range(p * 64, min(p * 64 + 64, len(self.languages))):
                hits = np.concatenate([[0], np.cumsum(masks >> masks.dtype.type(i % 64) & masks.dtype.type(1),
                                                      dtype=np.int64)])
                share = np.diff(hits[offsets]) / n
                out[:, i] = np.maximum(0, (share - self.chance[i]) / (1 - self.chance[i]))
        return out


def train(labelled: DataFrame) -> LanguageFilter:
    """Learn the filter from (doc_id, text, lang).

    Rows without a language are ignored. About ``DOCUMENTS_PER_LANGUAGE``
    documents of each language are used, chosen by a hash of ``doc_id``; the
    filter keeps the ``GRAMS_PER_LANGUAGE`` most frequent n-grams of each, so
    what reaches the driver is bounded by the number of languages.
    """
    known = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    part = written(known.groupBy(F.col("lang").alias("of")).agg(
        (F.lit(float(DOCUMENTS_PER_LANGUAGE)) / F.count("*")).alias("part")), "language_sizes")
    chosen = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))) < F.col("part")
    sample = known.join(broadcast_if_small(part), F.col("lang") == F.col("of")).where(chosen).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, offsets, _ = grams(piece.column(1))
                names, code = np.unique(np.array(piece.column(0).to_pylist(), dtype=object).astype(str),
                                        return_inverse=True)
                of = np.repeat(code, np.diff(offsets))
                for i, name in enumerate(names):
                    found, n = np.unique(hashes[of == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)),
                         pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= GRAMS_PER_LANGUAGE).select("lang", "gram")
    return LanguageFilter.build([tuple(r) for r in top.collect()])


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text of ``docs``.

    ``score`` is the language's share among all languages' corrected shares.
    A null text or one without letters is ``und`` with score 0, as is every
    text if no language was learned; a text none of whose n-grams is known
    gets the first language with score 0. Ties go to the first language in
    code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for piece in slices(batch):
                hashes, offsets, lettered = grams(piece.column(1))
                shares = known.shares(hashes, offsets)
                best = np.full(len(shares), len(known.languages))
                score = np.zeros(len(shares))
                if known.languages:
                    best = np.where(lettered, shares.argmax(1), best)
                    score = np.where(lettered, shares.max(1) / np.maximum(shares.sum(1), 1e-300), 0.0)
                yield arrow_rows(piece, ["doc_id"], {"lang_pred": names[best].tolist(), "score": score},
                                 {"lang_pred": pa.string(), "score": pa.float64()})

    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts, by the CRC of its id; a null id does not."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == fold, F.lit(False))
