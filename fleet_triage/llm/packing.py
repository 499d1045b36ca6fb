"""Pack tokenised examples into training sequences under several limits at once.

Every sequence has a limit on tokens, on segments (pieces of examples) and on
loss-bearing tokens. Examples are placed by the dot-product heuristic of vector
bin packing: the next piece for a sequence is the one whose needs, relative to
the limits, point most in the direction of what the sequence has left.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from fleet_triage.llm.batches import slices

END_ID = 1
WAITING = 2048
KNOWN_WORDS = 200_000
LONGEST_KNOWN = 32
MARKS = 1 << 23
"""Bytes that mark, by hash, which words were tokenised before."""
LATIN_END = "\u0250"
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
"""Bytes that byte-level vocabularies write as the character of that number; the rest follow from 256 on."""
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
SEQUENCE_BITS = 33


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens of one sequence."""

    tokens: int = 2048
    segments: int = 256
    loss: int = 2048


class Piece(NamedTuple):
    """``length`` ids of example ``owner`` from ``start``, in sequence ``sequence`` at ``offset``."""

    owner: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Places examples one after another; at most ``WAITING`` shorter ones wait for a fitting sequence.

    Examples may be cut anywhere. The first ``quiet`` ids of an example bear no loss.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss], dtype=float)
        self.sequence = 0
        self.waiting: list[list[int]] = []

    def add(self, owner: int, length: int, quiet: int = 0) -> Iterator[Piece]:
        """Take an example of ``length`` ids; yields the pieces placed meanwhile."""
        start = 0
        while length - start >= self.limits.tokens or length - max(start, quiet) > self.limits.loss:
            stop = self._reach([owner, start, length, quiet], self.limits.tokens, self.limits.loss)
            yield Piece(owner, start, stop - start, self.sequence, 0)
            self.sequence += 1
            start = stop
        if length > start:
            self.waiting.append([owner, start, length, quiet])
            if len(self.waiting) >= WAITING:
                yield from self._fill(WAITING // 2)

    def finish(self) -> Iterator[Piece]:
        yield from self._fill(0)

    @staticmethod
    def _reach(example: list[int], tokens: float, loss: float) -> int:
        """The furthest end of the example's next piece within both limits."""
        _, start, length, quiet = example
        return min(start + int(tokens), max(start, quiet) + int(loss), length)

    @staticmethod
    def _need(example: list[int]) -> list[int]:
        _, start, length, quiet = example
        return [length - start, 1, max(0, length - max(start, quiet))]

    def _fill(self, leave: int) -> Iterator[Piece]:
        """Complete sequences until ``leave`` examples wait."""
        needs = np.array([self._need(x) for x in self.waiting], dtype=float).reshape(-1, 3)
        free = np.ones(len(needs), bool)
        count = len(needs)
        while count > leave:
            left, offset = self.most.copy(), 0
            while count and left[0] > 0 and left[1] > 0:
                fits = free & (needs <= left).all(axis=1)
                if fits.any():
                    i = int(np.argmax(np.where(fits, (needs / self.most) @ (left / self.most), -1.0)))
                    stop = self.waiting[i][2]
                else:  # nothing fits whole: cut the longest to fill the sequence
                    i = int(np.argmax(np.where(free, needs[:, 0], -1.0)))
                    stop = self._reach(self.waiting[i], left[0], left[2])
                example = self.waiting[i]
                owner, start = example[:2]
                if stop == start:
                    break
                yield Piece(owner, start, stop - start, self.sequence, offset)
                offset += stop - start
                example[1] = stop
                left -= needs[i]
                needs[i] = self._need(example)
                left += [needs[i][0], 0, needs[i][2]]
                if stop == example[2]:
                    free[i] = False
                    count -= 1
            self.sequence += 1
        self.waiting = [w for w, f in zip(self.waiting, free, strict=True) if f]


class WordEncoder(dict):
    """Ids of whole texts by a tokenizer that is byte-level and ignores ASCII case.

    It must never join words across white space, always part a letter from a
    full stop or comma after it, and take a run of Latin letters as one word. Words are remembered from the
    second time they are tokenised, up to ``KNOWN_WORDS`` of at most ``LONGEST_KNOWN`` characters, since most distinct
    words of a corpus, and whole sentences without spaces, come only once.
    Texts that hold a special token, in whatever case, are tokenised whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.met = bytearray(MARKS)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)", re.IGNORECASE)

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1]
        if word[-1:] in (".", ",") and stem[-1:].isalpha():
            return self[stem] + self[word[-1]]
        if word.isalpha() and (word.isascii() or max(word) < LATIN_END) and word == word.lower():
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        mark = hash(word) % len(self.met)
        if self.met[mark] and len(word) <= LONGEST_KNOWN:
            self[word] = ids
        self.met[mark] = 1
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.met = bytearray(MARKS)
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        words = text.encode().lower().decode().replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process, so that its known words serve all of a worker's tasks."""
    return WordEncoder(path)


def pack(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), loss_from: str | None = None) -> DataFrame:
    """One row per placed piece: where it comes from, where it goes, and a checksum of its ids.

    A document's ids are its text's, then ``END_ID``; a null text is empty.
    Every id lies in exactly one piece. ``loss_from`` may name a column with the
    number of ids at a document's start that bear no loss, such as an
    instruction's prompt (null or absent: all ids bear loss).

    Each task packs its own input split as it reads it and shuffles nothing; a
    split leaves at most its last few sequences partly filled. ``sequence_id``
    holds the split's number above ``SEQUENCE_BITS`` bits, so rerun tasks agree.
    """
    id_type = docs.schema["doc_id"].dataType
    id_arrow = to_arrow_type(id_type)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField("doc_id", id_type), *[T.StructField(n, T.LongType()) for n in names]])
    columns = ["doc_id", "text", *([loss_from] if loss_from else [])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_path), Packer(limits)
        split = TaskContext.get().partitionId() << SEQUENCE_BITS
        open_docs: dict[int, list] = {}
        seen = 0
        rows: list[tuple] = []

        def note(pieces: Iterator[Piece]) -> None:
            for p in pieces:
                doc = open_docs[p.owner]
                ids = doc[1][p.start - doc[2]:p.start - doc[2] + p.length]
                rows.append((doc[0], p.start, p.length, zlib.crc32(ids.tobytes()), doc[3], split + p.sequence, p.offset))
                if p.start + p.length == doc[3]:
                    del open_docs[p.owner]
                else:  # what waits is the end of a document: keep no more than that
                    doc[1:3] = doc[1][p.start + p.length - doc[2]:], p.start + p.length

        def made() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            out = pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_arrow), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                names=["doc_id", *names])
            rows.clear()
            return out

        for batch in batches:
            for piece in slices(batch):
                texts = [t or "" for t in piece.column(1).to_pylist()]
                silent = piece.column(2).to_pylist() if loss_from else [0] * len(texts)
                for doc_id, ids, quiet in zip(piece.column(0).to_pylist(), map(encoder.encode, texts), silent,
                                               strict=True):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    open_docs[seen] = [doc_id, ids, 0, len(ids)]
                    note(packer.add(seen, len(ids), max(quiet or 0, 0)))
                    if seen in open_docs:
                        open_docs[seen][1] = open_docs[seen][1].copy()
                    seen += 1
                yield made()
        note(packer.finish())
        yield made()

    return docs.select(*columns).mapInArrow(place, schema)
