"""Token ids of a whole corpus in files that give any token without decoding its neighbours.

``write_tokens`` puts documents in ascending order of ``doc_id`` and writes
their ids as directly addressable codes (``addressable``), one file after
another. Each file ends with a footer: where its sections lie, its documents'
ids and where each document begins. A small index beside the files holds the
number of tokens before each of them, so ``TokenFolder`` finds the token at any
place of the corpus with a few short reads, and ``read_tokens`` returns the
documents with their places.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from tokenizers import Tokenizer

from fleet_triage.llm.addressable import packed, unpacked
from fleet_triage.llm.batches import slices
from fleet_triage.llm.files import opened

SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
INDEX = "tokens.index.json"
FILE_TOKENS = 16 << 20
"""A file is closed once it holds this many tokens; a document is never cut."""
READ_TOKENS = 2 << 20
KNOWN_PIECES = 400_000
LONGEST_KNOWN = 32
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
"""Bytes that byte-level vocabularies write as the character of that number; the rest follow from 256 on."""
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
SPACE_LETTER = chr(BYTE_LETTERS[ord(" ")])
PIECES = re.compile(r" ?\S+|\s+(?=\s\S)|\s+")
"""A run of anything but white space with the one space before it, or white space up to there."""
UNUSUAL_SPACE = re.compile("[\x1c-\x1f]")


class PieceEncoder(dict):
    """Ids of whole texts by a byte-level tokenizer that joins at most one space to the word after it.

    Such a tokenizer never joins characters across the pieces that ``PIECES``
    cuts, nor a letter with the full stop or comma after it. Each distinct piece
    is tokenised when first met and then remembered, up to ``KNOWN_PIECES`` of at
    most ``LONGEST_KNOWN`` characters: longer ones, such as whole sentences
    without spaces, hardly come again. Texts with special tokens or rare separators are tokenised whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([UNUSUAL_SPACE.pattern, *map(re.escape, special)]))

    def __missing__(self, piece: str) -> bytes:
        if piece.lstrip(" ").isalpha():
            letters = (piece.replace(" ", SPACE_LETTER) if piece.isascii()
                       else piece.encode().decode("latin-1").translate(BYTE_LETTERS))
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        elif piece[-1] in ".," and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        else:
            ids = self._tokenised(piece)
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = ids
        return ids

    def _tokenised(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if len(self) > KNOWN_PIECES:
            self.clear()
        if self.whole.search(text):
            return self._tokenised(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per process, so that its known pieces serve all of a worker's tasks."""
    return PieceEncoder(path)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each text's ids followed by ``end_id``, as binary; a null text is empty."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            for piece in slices(batch):
                ids = [encoder.encode(text or "") + end for text in piece.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def in_order(docs: DataFrame) -> DataFrame:
    """(doc_id, text) in ascending order of ``doc_id`` over all partitions, null first; equal ids by their texts."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    return (keyed.repartitionByRange(parts, "doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
            .select("doc_id", "text"))


@dataclass
class _Written(WriterCommitMessage):
    files: list[tuple[str, int]]


class TokenWriter(DataSourceArrowWriter):
    """Each task writes hidden files named by its place; the index that a commit writes makes them count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, root = opened(self.path)
        fs.create_dir(root, recursive=True)
        files: list[tuple[str, int]] = []
        ids, sizes = bytearray(), array("q")
        docs: list[int | None] = []
        size = 0

        def close() -> None:
            nonlocal ids, sizes
            name = f"{TaskContext.get().partitionId():06}-{len(files):06}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                for part in _file_parts(docs, ids, sizes):
                    out.write(part)
            files.append((name, size))
            ids, sizes = bytearray(), array("q")
            docs.clear()

        for piece in (piece for batch in iterator for piece in slices(batch, "ids")):
            for doc, tokens in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                docs.append(doc)
                ids += tokens or b""
                sizes.append(len(tokens or b"") // 4)
                size += sizes[-1]
                if size >= FILE_TOKENS:
                    close()
                    size = 0
        if docs:
            close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = opened(self.path)
        fs.create_dir(root, recursive=True)
        files = sorted(f for m in messages if m for f in m.files)
        with fs.open_output_stream(f"{root}/{INDEX}", compression=None) as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = opened(self.path)
        for name, _ in (f for m in messages if m for f in m.files):
            fs.delete_file(f"{root}/{name}")


def _file_parts(docs: list[int | None], ids: bytearray, sizes: array) -> Iterator[bytes]:
    """One file: the codes, then document ids (and which are null) and ends, then the footer and its size."""
    parts, sections = packed(np.frombuffer(ids, "<u4"))
    yield from parts
    yield np.array([d or 0 for d in docs], "<i8").tobytes()
    yield np.cumsum([0, *sizes]).astype("<i8").tobytes()
    yield np.array([d is None for d in docs], np.uint8).tobytes()
    footer = json.dumps({"sections": sections, "docs": len(docs)}).encode()
    yield footer + struct.pack("<I", len(footer))


class TokenFile:
    """One opened file: its documents, and the ids at any place."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        end = stream.size()
        length = struct.unpack("<I", self.read(end - 4, 4))[0]
        footer = json.loads(self.read(end - 4 - length, length))
        self.sections, self.docs = footer["sections"], footer["docs"]
        self.table = self.sections[-1][2]

    def read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        return unpacked(self.read, self.sections, start, stop)

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document ids, where each begins (and the last ends), and which ids are null."""
        raw = self.read(self.table, 17 * self.docs + 8)
        cut, end = 8 * self.docs, 16 * self.docs + 8
        return np.frombuffer(raw[:cut], "<i8"), np.frombuffer(raw[cut:end], "<i8"), np.frombuffer(raw[end:], np.uint8)


class TokenFolder:
    """Random access to a written corpus: ``folder[i]`` is its token at place ``i``."""

    def __init__(self, path: str):
        self.fs, self.root = opened(path)
        with self.fs.open_input_file(f"{self.root}/{INDEX}") as stream:
            self.files = json.loads(stream.read())
        self.starts = np.concatenate([[0], np.cumsum([n for _, n in self.files], dtype=np.int64)]).tolist()

    def __len__(self) -> int:
        return self.starts[-1]

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        number = bisect_right(self.starts, place) - 1
        with self.fs.open_input_file(f"{self.root}/{self.files[number][0]}") as stream:
            at = place - self.starts[number]
            return int(TokenFile(stream).ids(at, at + 1)[0])


@dataclass
class _File(InputPartition):
    name: str
    start: int


class TokenReader(DataSourceReader):
    """One partition per file; ids are unpacked only if the read schema asks for them."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def partitions(self) -> list[InputPartition]:
        folder = TokenFolder(self.path)
        return [_File(name, start) for (name, _), start in zip(folder.files, folder.starts, strict=False)] or [_File("", 0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        fs, root = opened(self.path)
        with fs.open_input_file(f"{root}/{partition.name}") as stream:
            file = TokenFile(stream)
            docs, bounds, unknown = file.documents()
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + READ_TOKENS, side="right")) - 1)
                at = bounds[first:last + 1]
                made = {"doc_id": lambda: pa.array(docs[first:last], mask=unknown[first:last].astype(bool)),
                        "start": lambda: pa.array(at[:-1] + partition.start), "n_tokens": lambda: pa.array(np.diff(at)),
                        "ids": lambda: _cut(file.ids(int(at[0]), int(at[-1])), at - at[0])}
                yield pa.RecordBatch.from_arrays([made[c]() for c in self.columns], names=self.columns)
                first = last


def _cut(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    raw = ids.tobytes()
    return pa.array([raw[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())


class TokenDataSource(DataSource):
    """The ``tokens`` format; option ``path`` names the folder."""

    @classmethod
    def name(cls) -> str:
        return "tokens"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> TokenReader:
        return TokenReader(self.options["path"], schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options["path"])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenise ``docs`` (doc_id, text) and write them to the new folder ``path`` in ascending order of ``doc_id``.

    Null and empty texts have only ``end_id``. Rows that repeat an id follow
    each other, rows without one come first; other columns are left out. An
    empty table gives a folder without files. Each task holds at most one
    file's tokens.
    """
    docs.sparkSession.dataSource.register(TokenDataSource)
    fs, root = opened(path)
    if fs.get_file_info(f"{root}/{INDEX}").is_file:
        raise FileExistsError(f"{path} already holds tokens")
    tokenised(in_order(docs), tokenizer_path, end_id).write.format("tokens").mode("append").save(path)


def read_tokens(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The documents of a folder: ``start`` counts the tokens of all documents before; ``ids`` are 32-bit numbers.

    Leave ``ids`` out of ``columns`` to read only where documents lie.
    """
    spark.dataSource.register(TokenDataSource)
    return spark.read.format("tokens").schema(columns).load(path)
