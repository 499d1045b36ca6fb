"""Document fingerprints that turn edit distance into Hamming distance.

All texts are read by the same random walk: at every step the current character
and the step's number decide, by a shared random table, whether the reader
moves on. Two texts that differ by few edits fall back into step after each
edit, so the sequences of characters read differ in few places. A fingerprint
samples fixed places of that sequence; bands of samples find similar documents,
and the share of equal samples verifies them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.llm.batches import broadcast_if_small, slices, written
from fleet_triage.llm.components import connected

SAMPLES = 32
BLOCKS = 30
LEAST_LIKENESS = 0.8
BANDS = np.array([[*range(3 * i, 3 * i + 3), SAMPLES] for i in range(8)] + [[*range(24, 28)], [*range(28, 32)]])
"""Samples of each of a block's ten bands; ``SAMPLES`` stands for none.

Texts as alike as ``LEAST_LIKENESS`` differ in too few samples to differ in
every band of the last three blocks that they reach, so they share a band.
"""
SIGNS = [f"s{i}" for i in range(4)]
FEW = 64
"""Documents of a band up to which all its pairs are compared."""
CHOICES = 8
"""Different representatives that the bands of one large group have, for each turn."""
TURNS = 3
"""Representatives of a band's largest group that each document outside it is compared with."""
CROWD_BLOCK = 2048
"""Members of a large band that one task compares with those still outside the band's largest group."""
SLICE_CHARS = 12 << 20
_random = np.random.default_rng(20240229)
MOVES = (_random.random((4096, 256)) < 0.5).astype(np.uint8)
"""Whether the reader moves on, by step (repeating) and character class; never past a text's end."""
MOVES[:, 0] = 0
WIDTHS = np.array([SAMPLES, *(SAMPLES << i for i in range(BLOCKS - 1))], dtype=float)
"""Block 0 covers the first steps; each later block covers as many steps as all before it."""
PLACES = np.concatenate([np.arange(SAMPLES)] + [
    np.sort(_random.choice(min(SAMPLES << i, 1 << 20), SAMPLES, replace=False)
            * max(1, (SAMPLES << i) >> 20) + (SAMPLES << i)) for i in range(BLOCKS - 1)])


def samples(texts: Sequence[str]) -> np.ndarray:
    """Sampled values of each text's whole walk, shaped (text, block, sample); 0 stands for "past the end"."""
    joined = "\0".join([t.replace("\0", "\1") for t in texts]) + "\0\0\0"
    wide = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(wide == 0, 0, wide % 255 + 1).astype(np.uint8)
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    at = (np.cumsum(lengths + 1) - lengths - 1)[order]
    seen = np.zeros((len(PLACES), len(texts)), dtype=np.int64)
    seen[:] = (at + lengths[order])
    places = iter(enumerate(PLACES.tolist()))
    k, place = next(places)
    active, step = len(at), 0
    while active:
        row = codes[at[:active]]
        if step == place:
            seen[k, :active] = at[:active]
            k, place = next(places, (k, -1))
        at[:active] += MOVES[step & 4095][row]
        step += 1
        if not step & 127:
            going = np.flatnonzero(codes[at[:active]])
            active = int(going[-1]) + 1 if len(going) else 0
    second = codes[np.minimum(seen + 1, len(codes) - 1)]
    third = np.where(second == 0, 0, codes[np.minimum(seen + 2, len(codes) - 1)])
    mixed = codes[seen] * np.int64(7919) + second * np.int64(104729) + third * np.int64(1299709)
    values = np.where(codes[seen] == 0, 0, (mixed >> 5) % 255 + 1).astype(np.uint8)
    out = np.zeros((len(texts), BLOCKS, SAMPLES), dtype=np.uint8)
    out[order] = values.T.reshape(len(texts), BLOCKS, SAMPLES)
    return out


def _top(found: np.ndarray) -> np.ndarray:
    """The last block that each text reaches (0 for an empty text)."""
    return np.where(found.any(axis=2), np.arange(BLOCKS), 0).max(axis=1)


def fingerprints(found: np.ndarray) -> list[str]:
    """Samples as text: all blocks that a text reaches, in hexadecimal."""
    return [sample[:top + 1].tobytes().hex() for top, sample in zip(_top(found).tolist(), found, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, each block weighted by the steps it covers; 1 for two empty texts."""
    used = (a > 0) | (b > 0)
    weight = (used.sum(axis=2) * WIDTHS).sum(axis=1)
    equal = ((used & (a == b)).sum(axis=2) * WIDTHS).sum(axis=1)
    return np.where(weight > 0, equal / np.maximum(weight, 1), 1.0)


def _parsed(prints: Sequence[str]) -> np.ndarray:
    """Samples from fingerprints, the inverse of ``fingerprints``."""
    out = np.zeros((len(prints), BLOCKS, SAMPLES), dtype=np.uint8)
    for i, text in enumerate(prints):
        blocks = np.frombuffer(bytes.fromhex(text), dtype=np.uint8).reshape(-1, SAMPLES)
        out[i, :len(blocks)] = blocks
    return out


@F.arrow_udf(T.DoubleType())
def print_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(likeness(_parsed(a.to_pylist()), _parsed(b.to_pylist())), pa.float64())


def band_rows(found: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Text number and columns of every band of the last three blocks that each text reaches.

    ``at`` is the band's place and samples. ``s0`` to ``s3`` hold two bits of each
    sample of the block before, its own and the next two; ``room`` is how much
    similar texts can differ there. Bands that a text ends in count only for
    texts that end in the first block.
    """
    top = _top(found)
    text, back = (x.ravel() for x in np.indices((len(found), 3)))
    text, back = text[back <= top[text]], back[back <= top[text]]
    block = top[text] - back
    padded = np.concatenate([found[text, block], np.zeros((len(text), 1), np.uint8)], axis=1)
    values = padded[:, BANDS]
    whole = (values > 0).sum(axis=2) == (BANDS < SAMPLES).sum(axis=1)
    begun = (values[:, :, 0] > 0) | (np.arange(len(BANDS)) == 0)
    row, band = np.nonzero(whole | (begun & (top[text] == 0)[:, None]))
    place = (block[row] * len(BANDS) + band).astype(np.int64) << 32
    low, high = (np.packbits(found >> i & 1, axis=2).view(">u4")[:, :, 0].astype(np.int64) for i in (0, 1))
    signs = high << 32 | low
    signs = np.pad(signs, ((0, 0), (1, 2)))
    weight = ((found > 0).sum(axis=2) * WIDTHS).sum(axis=1)
    room = 2 * (1 - LEAST_LIKENESS) * weight[text] / WIDTHS[block] * np.where(block == 0, 2, 1) + 1e-6
    return text[row], {"at": place | np.ascontiguousarray(values[row, band]).view("<u4")[:, 0],
                       **{name: signs[text, block + i][row] for i, name in enumerate(SIGNS)},
                       "room": np.floor(room).astype(np.int64)[row]}


def _bands(prints: DataFrame) -> DataFrame:
    """(key, at, s0, ..., room) for every band of (key, fingerprint)."""
    names = ["at", *SIGNS, "room"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "fingerprint"):
                text, columns = band_rows(_parsed(piece.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(pa.array(text)), *[pa.array(columns[c]) for c in names]], names=["key", *names])

    return prints.select("key", "fingerprint").mapInArrow(cut, "key long, " + ", ".join(f"{c} long" for c in names))


def _alike(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b: keys of fingerprints) that are alike enough."""
    pairs = written(pairs.distinct(), "fingerprint_pairs")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "paired_fingerprints")
    known = prints.join(broadcast_if_small(wanted), "key").select("key", "fingerprint").dropDuplicates(["key"])
    both = (pairs.join(known.select(F.col("key").alias("a"), F.col("fingerprint").alias("print_a")), "a")
            .join(known.select(F.col("key").alias("b"), F.col("fingerprint").alias("print_b")), "b"))
    return written(both.where(print_likeness("print_a", "print_b") >= LEAST_LIKENESS).select("a", "b"), "alike_pairs")


def _may_be_alike(a: str, b: str) -> Column:
    """Whether two bits of each sample leave it open that members ``a`` and ``b`` of a band are alike."""
    bits = [F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in SIGNS]
    differing = reduce(lambda x, y: x + y, [
        F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 32)).bitwiseAND(F.lit(0xFFFFFFFF))) * (1 << i)
        for i, x in enumerate(bits)])
    return differing <= F.greatest(f"{a}.room", f"{b}.room")


def _joined(roots: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``roots`` (node, root) after ``links`` (a, b) between their nodes."""
    return written(connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)), name)


def _representative(turn: int, columns: list[str]) -> Column:
    """One member of the aggregated ones; bands that share their members choose up to ``CHOICES`` different ones."""
    order = F.xxhash64("key", F.pmod("at", F.lit(CHOICES)), F.lit(turn))
    return F.min(F.struct(order.alias("order"), *columns))


def _placed(crowds: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, root, at, s0, ..., room): members of large bands with their group, which is looked up once per fingerprint."""
    return crowds.join(broadcast_if_small(roots), F.col("key") == F.col("node"), "left").select(
        "key", F.coalesce("root", "key").alias("root"), F.inline("bands"))


def _apart(placed: DataFrame, columns: list[str]) -> DataFrame:
    """(x, y): all pairs of members of a large band that may be alike and have different roots.

    Members outside the band's largest group meet all others. A band is dealt
    over tasks in blocks of about ``CROWD_BLOCK`` members.
    """
    groups = placed.groupBy("at", "root").agg(F.count("*").alias("n")).groupBy("at").agg(
        F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("n"))
    mixed = written(groups.where("groups > 1").select(
        F.col("at").alias("mixed"), F.col("largest.root").alias("of"), F.ceil(F.col("n") / CROWD_BLOCK).alias("blocks")),
        "mixed_bands")
    members = written(placed.join(broadcast_if_small(mixed), F.col("at") == F.col("mixed")).drop("mixed"), "mixed_members")
    outside = members.where("root <> of").select(
        "at", "root", F.struct(*columns).alias("x"), F.explode(F.sequence(F.lit(1).cast("long"), "blocks")).alias("block"))
    others = members.select("at", F.col("root").alias("other"), "of", F.struct(*columns).alias("y"),
                            (F.pmod(F.xxhash64("key"), F.col("blocks")) + 1).alias("block"))
    return outside.join(others, ["at", "block"]).where(
        (F.col("root") != F.col("other")) & ((F.col("other") == F.col("of")) | (F.col("x.key") < F.col("y.key")))
        & _may_be_alike("x", "y")).select("x", "y")


def near_copies(printed: DataFrame) -> DataFrame:
    """``printed`` (doc_id, fingerprint, ...) with ``near_group``: the smallest ``doc_id`` that links reach.

    Documents are linked if their fingerprints are alike by ``LEAST_LIKENESS``;
    all such pairs share a band. In a band of at most ``FEW`` documents every
    pair is compared. In a larger one all members are compared with one
    representative, and those still outside the band's largest group then with
    ``TURNS`` members of that group, which links nearly all of them. Last, every
    pair of the band that no links join yet is compared too, so none is missed.
    Two bits of each sample first rule out pairs that differ too much.
    ``printed`` is read several times, so it should be a written table.
    """
    prints = printed.select("doc_id", F.xxhash64("fingerprint").alias("key"), "fingerprint")
    columns = ["key", *SIGNS, "room"]
    bands = _bands(prints)
    shared = bands.groupBy("at").agg(F.min("key").alias("one"), F.max("key").alias("other"), F.count("*").alias("n"))
    shared = written(shared.where("one <> other").select(F.col("at").alias("shared"), (F.col("n") <= FEW).alias("few")),
                     "shared_bands")
    members = written(bands.join(broadcast_if_small(shared), F.col("at") == F.col("shared")).drop("shared"), "band_members")
    lists = members.where("few").groupBy("at").agg(F.collect_set(F.struct(*columns)).alias("all"))
    pairs = lists.select(F.posexplode("all").alias("i", "x"), "all").select(
        "x", F.explode(F.slice("all", F.col("i") + 2, FEW)).alias("y")).where(_may_be_alike("x", "y"))
    crowds = written(members.where("not few").groupBy("key").agg(
        F.collect_set(F.struct("at", *SIGNS, "room")).alias("bands")), "crowded_bands")
    crowded = crowds.select("key", F.inline("bands"))
    first = crowded.groupBy("at").agg(_representative(0, columns).alias("x"))
    star = crowded.select("at", F.struct(*columns).alias("y")).join(first, "at").where(
        (F.col("x.key") != F.col("y.key")) & _may_be_alike("x", "y"))
    ends = [F.col("x.key").alias("a"), F.col("y.key").alias("b")]
    links = _alike(pairs.select(*ends).union(star.select(*ends)), prints)
    roots = written(connected(links), "near_groups")
    placed = written(_placed(crowds, roots), "placed_members")
    chosen = F.array(*[_representative(turn + 1, columns) for turn in range(TURNS)]).alias("chosen")
    groups = placed.groupBy("at", "root").agg(F.count("*").alias("n"), chosen)
    largest = groups.groupBy("at").agg(F.max(F.struct("n", "root", "chosen")).alias("largest"), F.count("*").alias("groups"))
    outside = placed.select("at", "root", F.struct(*columns).alias("y")).join(
        largest.where("groups > 1").select("at", F.col("largest.root").alias("of"), "largest.chosen"), "at").where("root <> of")
    late = outside.select("y", F.explode("chosen").alias("x")).where(_may_be_alike("x", "y"))
    roots = _joined(roots, _alike(late.select(*ends), prints), "near_groups")
    roots = _joined(roots, _alike(_apart(_placed(crowds, roots), columns).select(*ends), prints), "near_groups")
    held = prints.groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    held = written(held.join(broadcast_if_small(roots), F.col("key") == F.col("node"), "left").select(
        "key", F.coalesce("root", "key").alias("root"), "least", "n"), "distinct_fingerprints")
    groups = held.groupBy("root").agg(F.min("least").alias("near_group"), F.sum("n").alias("n")).where("n > 1")
    groups = written(held.select("key", "root").join(groups, "root").select(F.col("key").alias("of"), "near_group"),
                     "groups_by_fingerprint")
    return printed.join(broadcast_if_small(groups), F.xxhash64("fingerprint") == F.col("of"), "left").select(
        *[printed[c] for c in printed.columns], F.coalesce(groups["near_group"], printed["doc_id"]).alias("near_group"))


@F.arrow_udf(T.BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """Each text's UTF-8 bytes, compressed more tightly than shuffled rows are."""
    return pa.array([None if t is None else zlib.compress(t.encode(), 1) for t in texts.to_pylist()], pa.binary())


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (stretch, doc_id, packed, size, ahead) laid out so that each document stands before the next one.

    ``packed`` is the compressed text and ``size`` its length in bytes before that.

    Documents are cut into stretches of ascending ``doc_id`` (null first, equal
    ids in one stretch); each stretch ends with a copy of the document after
    it, marked ``ahead``, and the last one with the first document. Only ids are
    read to plan this; texts are shuffled once, compressed.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    n = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")) * 2)
    bounds = docs.select(F.percentile_approx(place, [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>")
    stretch = F.size(F.filter(edges, lambda b: b <= place))
    ordered = Window.orderBy("stretch")
    starts = docs.groupBy(stretch.alias("stretch")).agg(F.min(place).alias("first"))
    before = F.coalesce(F.lag("stretch").over(ordered), F.max("stretch").over(Window.partitionBy()))
    starts = written(starts.select("stretch", "first", before.alias("before")), "stretch_starts")
    rows = docs.select("doc_id", "text", place.alias("place"), stretch.alias("own")).join(
        broadcast_if_small(starts.select("first", "before")), F.col("place") == F.col("first"), "left")
    copies = F.when(F.col("before").isNull(), F.array(F.struct(F.col("own").alias("stretch"), F.lit(False).alias("ahead")))
                    ).otherwise(F.array(F.struct(F.col("own").alias("stretch"), F.lit(False).alias("ahead")),
                                        F.struct(F.col("before").alias("stretch"), F.lit(True).alias("ahead"))))
    packed = rows.select("doc_id", compressed("text").alias("packed"), F.octet_length("text").alias("size"),
                         F.xxhash64("text").alias("hash"), "place", copies.alias("copies"))
    return (packed.select("doc_id", "packed", "size", "hash", "place", F.inline("copies"))
            .repartition("stretch")
            .sortWithinPartitions("stretch", "ahead", "place", "hash")
            .select("stretch", "doc_id", "packed", "size", "ahead"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited version of it, and how alike they are.

    The edited text ends with the beginning of the next document instead of its
    own last quarter. Null texts count as empty; of rows with equal ``doc_id``
    each is followed by the next one, in an order that depends on their texts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            for packed in slices(batch, "size", SLICE_CHARS):
                texts = [None if t is None else zlib.decompress(t).decode() for t in packed.column(2).to_pylist()]
                piece = pa.RecordBatch.from_arrays(
                    [packed.column(1), pa.array(texts, pa.string()), packed.column(4)], names=["doc_id", "text", "ahead"])
                joined = piece if held is None else pa.Table.from_batches([held, piece]).combine_chunks().to_batches()[0]
                held = joined.slice(joined.num_rows - 1)
                if joined.num_rows > 1:
                    yield _compared(joined, names)

    return with_next(docs).mapInArrow(
        compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _compared(rows: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """Results for all rows but the last, each of which has its next document in the row after it.

    In a stretch only the first copied row counts: a row marked ``ahead`` gives no result itself.
    """
    texts = [t or "" for t in rows.column(1).to_pylist()]
    edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:], strict=False)]
    own, changed = samples(texts), samples(edited)
    out = pa.RecordBatch.from_arrays([
        rows.column(0).slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(fingerprints(own[:-1])), pa.array(fingerprints(changed)),
        pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))], names=names)
    return out.filter(pa.array(~np.array(rows.column(2).to_pylist()[:-1], dtype=bool)))
