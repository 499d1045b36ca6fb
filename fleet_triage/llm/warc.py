"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Archives hold one gzip member per record, with the members' lengths in the
gzip header (the standard's ``sl`` field), so a reader jumps over records it
does not want. Predicates on header columns are pushed down to the reader: it
unpacks the first bytes of a record, parses the headers, and unpacks the
payload only if the record passes and the read schema asks for ``payload``.

Files are read and written through pyarrow's file systems, so paths may be
local, HDFS or object-store URIs that every executor reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from fleet_triage.llm.batches import broadcast_if_small, written

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
ARROW = {"payload_bytes": pa.int64(), "payload": pa.binary()}
FILE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
HEAD_BYTES = 8192
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _member(record: bytes) -> bytes:
    """One gzip member whose header tells its packed and unpacked length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    extra = struct.pack("<2sHII", b"sl", 8, 24 + len(body) + 8, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _record(row: dict) -> bytes:
    payload = row.get("payload")
    size = len(payload) if payload is not None else row.get("payload_bytes") or 0
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    block += payload or b""
    values = {k: row.get(k) for k in HEADERS}
    digest = values["payload_digest"] or payload_digest(payload or b"")
    values |= {"payload_digest": f"sha1:{digest}", "date": values["date"] or UNKNOWN_DATE,
               "record_id": f"<{values['record_id']}>",
               "refers_to": f"<{values['refers_to']}>" if values["refers_to"] is not None else None}
    lines = ["WARC/1.1", *(f"{HEADERS[k]}: {re.sub(r'[\r\n]+', ' ', v)}" for k, v in values.items() if v is not None)]
    if values["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes hidden files of about ``FILE_BYTES``; they get their names when the job commits."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, root = _opened(self.path)
        fs.create_dir(root, recursive=True)
        files: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or size >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = fs.open_output_stream(f"{root}/.{files[-1]}", compression=None), 0
                row = {name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)}
                size += out.write(member := _member(_record(row))) or len(member)
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = _opened(self.path)
        fs.create_dir(root, recursive=True)
        for name in (f for m in messages if m for f in m.files):
            fs.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = _opened(self.path)
        for name in (f for m in messages if m for f in m.files):
            fs.delete_file(f"{root}/.{name}")


@dataclass
class _Files(InputPartition):
    files: list[str]


def _passes(values: dict, wanted: list[tuple[str, str, object]]) -> bool:
    """Whether a record's header values meet every pushed predicate (a missing value meets none)."""
    for column, kind, value in wanted:
        found = values.get(column)
        if found is None or (kind == "in" and found not in value) or (
                kind == "starts" and not found.startswith(value)):
            return False
    return True


class WarcReader(DataSourceReader):
    """One partition for each large file, or for small files of about ``FILE_BYTES`` together."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.wanted.append((column, "in", {f.value}))
            elif isinstance(f, In):
                self.wanted.append((column, "in", set(f.value)))
            elif isinstance(f, StringStartsWith):
                self.wanted.append((column, "starts", f.value))
            elif isinstance(f, IsNotNull):
                self.wanted.append((column, "known", None))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        fs, root = _opened(self.path)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and not f.base_name.startswith((".", "_")))
        parts, size = [], FILE_BYTES
        for path, n in files:
            if size + n > FILE_BYTES:
                parts.append(_Files([]))
                size = 0
            parts[-1].files.append(path)
            size += n
        return parts or [_Files([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = _opened(self.path)
        schema = pa.schema([(c, ARROW.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.files:
            with fs.open_input_file(path) as stream:
                for row in self._records(stream):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def _records(self, stream: pa.NativeFile) -> Iterator[dict]:
        at, end = 0, stream.size()
        while at < end:
            stream.seek(at)
            first = stream.read(HEAD_BYTES)
            length = (struct.unpack_from("<I", first, 16)[0]
                      if len(first) > 24 and first[3] == 4 and first[12:14] == b"sl" else None)
            unpacker = zlib.decompressobj(31)
            data = unpacker.decompress(first, 0 if length is None else HEAD_BYTES)
            if length is None:  # written by another program: its end is known only by unpacking it
                packed = len(first)
                while not unpacker.eof and (more := stream.read(1 << 20)):
                    data += unpacker.decompress(more)
                    packed += len(more)
                length = packed - len(unpacker.unused_data)
            rest = unpacker.unconsumed_tail
            while data.count(b"\r\n\r\n") < 2 and not unpacker.eof:
                rest = rest or stream.read(HEAD_BYTES)
                if not rest:
                    raise ValueError(f"a record at byte {at} ends early")
                data += unpacker.decompress(rest, HEAD_BYTES)
                rest = unpacker.unconsumed_tail
            row = self._parsed(data)
            if _passes(row, self.wanted):
                if "payload" in self.columns and row["record_type"] != "revisit":
                    if not unpacker.eof:
                        stream.seek(at)
                        data = zlib.decompress(stream.read(length), 31)
                    row["payload"] = self._payload(data, row)
                yield row
            at += length

    @staticmethod
    def _parsed(data: bytes) -> dict:
        head, _, block = data.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        headers = {k.strip().lower(): v.strip() for k, _, v in pairs}
        row = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c][1:-1] if row[c] is not None else None
        if row["payload_digest"]:
            row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", block.partition(b"\r\n\r\n")[0])
        row["payload_bytes"] = int(length[1]) if length else None
        return row

    @staticmethod
    def _payload(data: bytes, row: dict) -> bytes:
        block = data.partition(b"\r\n\r\n")[2]
        payload = block.partition(b"\r\n\r\n")[2][:-4]
        if row["payload_digest"] and payload_digest(payload) != row["payload_digest"]:
            raise ValueError(f"the payload of {row['record_id']} does not match its digest")
        return payload


class WarcDataSource(DataSource):
    """The ``warc`` format; option ``path`` names the folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; append or choose a new folder")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of the archives in folder ``path``; leave ``payload`` out of ``columns`` to skip unpacking it.

    Turns on the session's pushdown to Python data sources, which the reader needs.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Append ``records`` (any columns of ``SCHEMA``, ``record_id`` and ``record_type`` at least) to ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def archive_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html), equal payloads of a minimum size stored once.

    The page with the largest ``page_id`` among equal payloads keeps the
    payload as a ``response``; the others are ``revisit`` records that refer to
    it. A null html is an empty payload; rows that repeat the largest page_id
    are all responses; pages whose page_id is null never hold others' payload
    unless all are null. Digests are found first in narrow rows, so only pages
    and the list of repeated payloads are joined; html is shuffled only if that
    list is too long to broadcast.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha1(html)
    repeated = written(
        pages.groupBy(digest.alias("shared"))
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
        .where("n > 1").select("shared", "keeper"), "repeated_payloads")
    rows = pages.select("page_id", "url", html.alias("payload"), digest.alias("digest"),
                        F.length(html).cast("long").alias("payload_bytes"))
    revisit = ((F.col("payload_bytes") >= min_revisit_bytes) & F.col("keeper").isNotNull()
               & ~F.col("keeper").eqNullSafe(F.col("page_id")))
    return rows.join(broadcast_if_small(repeated), F.col("digest") == F.col("shared"), "left").select(
        _page_urn(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), base32_digest("digest").alias("payload_digest"),
        F.when(revisit, _page_urn(F.col("keeper"))).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def _page_urn(page_id):
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


@F.arrow_udf(T.StringType())
def base32_digest(hexes: pa.Array) -> pa.Array:
    """Hexadecimal digests as the upper-case base32 that WARC headers use."""
    return pa.array([base64.b32encode(bytes.fromhex(x)).decode() for x in hexes.to_pylist()], pa.string())
