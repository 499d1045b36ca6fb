"""Exact join of documents whose sets of word shingles have a high Jaccard similarity.

Equal sets are joined first and continue as one. Of every other set only a
prefix in hash order is indexed: two sets as similar as asked share a shingle
of their prefixes. Where that shingle is rare, it alone is the index key. A
document with a frequent one (a passage or a large group of near copies) is
extended to its whole set, cut into classes of shingles: one more class than
two similar sets can differ in shingles, so at least one class is the same in
both, and that combination of shingles is the key. Long texts share single
shingles by chance with very many others, so large sets are indexed by their
classes alone, and the larger a set is, the more shingles a class needs to be
indexed. Pairs that meet under a key
are first tested by a bitmap that bounds their difference from below, then
verified on their whole sets.

Only links that connect something are needed. Each key's members are first
compared with one of them; then only pairs that are still apart are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.llm.batches import arrow_rows, broadcast_if_small, slices, written
from fleet_triage.llm.components import connected
from fleet_triage.llm.words import shingle_sets

RARE = 4
"""A prefix shingle in more distinct sets than this is frequent."""
BITMAP_WORDS = 8
BITMAP = [f"b{i}" for i in range(BITMAP_WORDS)]
FULL_BITMAP = 64 * BITMAP_WORDS * 0.3
"""Unlike sets of any size differ in nearly half of the bitmap; beyond this many bits it decides little."""
MANY_CLASSES = 64
"""Of so many classes the empty ones, which unlike sets have in common, are not indexed.

Similar sets then lack a common class only if their differences hit every
other one, which is less likely than two equal 64-bit hashes.
"""
SAME_HASH = 64 * np.log(2)
"""How unlikely two equal 64-bit hashes are, as a negative natural logarithm."""
MOST_SHINGLES = 1 << 40


class Likeness:
    """A least Jaccard similarity in percent, and what follows from it for sets of given sizes."""

    def __init__(self, percent: int):
        self.percent = percent
        ratio = 100 / percent * 1.000001
        self.levels = ratio ** np.arange(int(np.log(MOST_SHINGLES) / np.log(ratio)) + 3)
        self.large = int(FULL_BITMAP * (100 + percent) / (2 * (100 - percent))) if percent < 100 else MOST_SHINGLES
        """Sets from this size on may differ in so many shingles that the bitmap rules few out."""
        self.fullness = np.array([self._fullness(level) for level in range(len(self.levels) - 1)])
        """By size level, how many shingles an indexed class has at least."""

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """How many shingles of a set to index so that similar sets share one."""
        return sizes - -(-sizes * self.percent // 100) + 1

    def level(self, sizes: np.ndarray) -> np.ndarray:
        """Size level; the levels of two similar sets differ by at most one."""
        return np.searchsorted(self.levels, sizes, side="right") - 1

    def classes(self, level: np.ndarray) -> np.ndarray:
        """One more than the shingles in which similar sets of at most this level can differ."""
        largest = np.floor(self.levels[level + 1])
        return (2 * largest * (100 - self.percent) / (100 + self.percent)).astype(np.int64) + 1

    def _fullness(self, level: int) -> int:
        """The most shingles to ask of a class while similar sets still have such a class in common.

        Similar sets differ in fewer shingles than there are classes, so each
        class is the same in both with a chance of at least 1/e. Shingles in
        common fall into classes at random, ``shared`` on average or more.
        """
        count = int(self.classes(np.array([level]))[0])
        if count < MANY_CLASSES:
            return 0
        shared = self.levels[level] * self.percent / 100 / count
        least, chance = 1, np.exp(-shared) * shared
        fuller = 1 - np.exp(-shared) - chance
        while count * fuller / np.e >= SAME_HASH:
            least += 1
            chance *= shared / least
            fuller -= chance
        return least

    def can_link(self, n: Column, other: Column, difference: Column) -> Column:
        """Whether sets of these sizes that differ in at least ``difference`` shingles may be similar."""
        return ((F.least(n, other) * 100 >= F.greatest(n, other) * self.percent)
                & (difference * (100 + self.percent) <= (n + other) * (100 - self.percent)))


def _class_keys(hashes: np.ndarray, offsets: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all shingle classes of each set, for its own size level and the next, and their offsets."""
    sizes = np.diff(offsets)
    keys, owners = [], []
    doc = np.repeat(np.arange(len(sizes)), sizes)
    for up in (0, 1):
        level = like.level(np.maximum(sizes, 1)) + up
        count = np.where(sizes > 0, like.classes(level), 0)
        count[count == 1] = 0  # such sets are similar only if equal
        first = np.cumsum(count) - count
        used = count[doc] > 0
        own, part = doc[used], hashes[used]
        at = first[own] + ((part >> np.uint64(17)) % count[own].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(count.sum()), dtype=np.uint64)
        held = np.bincount(at, minlength=len(sums))
        mixed = part * np.uint64(0x9E3779B97F4A7C15)
        np.add.at(sums, at, mixed ^ (mixed >> np.uint64(32)))
        owner = np.repeat(np.arange(len(sizes)), count)
        place = np.arange(len(sums)) - first[owner]
        salt = (place * 1_000_003 + level[owner] * 7_919 + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        sums = (sums ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
        used = held >= like.fullness[level[owner]]
        keys.append((sums ^ (sums >> np.uint64(31)))[used])
        owners.append(owner[used])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _set_key(members: bytes) -> int:
    """A 64-bit name for a set from its ascending hashes."""
    return int.from_bytes(hashlib.md5(members).digest()[:8], "little", signed=True)


def describe_sets(docs: DataFrame, n: int, like: Likeness) -> DataFrame:
    """(doc_id, size, key, prefix, classes, b0, b1, ...) of every text's set; ``key`` is equal for equal sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, offsets = shingle_sets(piece.column(1), n)
                sizes = np.diff(offsets)
                raw = hashes.tobytes()
                keys = [_set_key(raw[8 * a:8 * b]) if b > a else None
                        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                doc = np.repeat(np.arange(len(sizes)), sizes)
                prefix = np.where(sizes > 0, like.prefix(sizes), 0)
                kept = np.arange(len(hashes)) - offsets[doc] < prefix[doc]
                bits = np.bincount(doc * (64 * BITMAP_WORDS) + (hashes >> np.uint64(7)).astype(np.int64)
                                   % (64 * BITMAP_WORDS), minlength=len(sizes) * 64 * BITMAP_WORDS) & 1
                packed = np.packbits(bits.astype(np.uint8)).view(np.int64).reshape(len(sizes), BITMAP_WORDS)
                yield arrow_rows(piece, ["doc_id"], {
                    "size": sizes, "key": pa.array(keys, pa.int64()),
                    "prefix": _lists(hashes[kept], np.concatenate([[0], np.cumsum(prefix)])),
                    "classes": _lists(*_class_keys(hashes, offsets, like)),
                    **{name: packed[:, i] for i, name in enumerate(BITMAP)}},
                    {"size": pa.int64()} | dict.fromkeys(BITMAP, pa.int64()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, size long, key long, prefix array<long>, classes array<long>, "
        + ", ".join(f"{name} long" for name in BITMAP))


@F.arrow_udf(T.LongType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of common values of two ascending lists of distinct 64-bit values."""
    out = []
    for x, y in zip(a, b, strict=True):
        both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
        both.sort(kind="stable")
        out.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(out, pa.int64())


def _verified(pairs: DataFrame, docs: DataFrame, holders: DataFrame, n: int, like: Likeness) -> DataFrame:
    """Those of ``pairs`` (a, b: set keys) whose whole sets are similar enough.

    Sets are made again from one holding document's text each, so only the
    documents that have a candidate are ever joined.
    """
    pairs = written(pairs.distinct(), "candidate_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(holders, "key")
    wanted = written(wanted.select("key", F.col("holder").alias("doc_id")), "candidate_documents")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, offsets = shingle_sets(piece.column(piece.schema.get_field_index("text")), n)
                raw = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                known = piece.column(0).to_pylist()
                same = pa.array([_set_key(r) == k for r, k in zip(raw, known, strict=True)])
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(raw, pa.binary())],
                                                 names=["key", "members"]).filter(same)

    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id").select("key", "text")
    made = texts.mapInArrow(sets, "key long, members binary").dropDuplicates(["key"])
    both = (pairs.join(made.select(F.col("key").alias("a"), F.col("members").alias("set_a")), "a")
            .join(made.select(F.col("key").alias("b"), F.col("members").alias("set_b")), "b")
            .withColumn("shared", _shared("set_a", "set_b")))
    union = (F.length("set_a") + F.length("set_b")) / 8 - F.col("shared")
    return written(both.where(F.col("shared") * 100 >= union * like.percent).select("a", "b"), "similar_pairs")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``n``-word shingles are similar by
    at least ``percent``; ``component_id`` is the smallest ``doc_id`` that links
    reach. Null texts and those without words have 0 shingles and are linked
    with nothing. Shingles and whole sets are told apart by 64-bit hashes.
    """
    like = Likeness(percent)
    described = written(describe_sets(docs, n, like), "shingle_sets")
    full = described.where("size > 0")
    holders = written(full.groupBy("key").agg(
        F.min("doc_id").alias("holder"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ["size", *BITMAP]]),
        "distinct_sets")
    copied = holders.where("n > 1").select(F.col("key").alias("copied"), F.col("holder").alias("keeper"))
    members = _members(full.join(broadcast_if_small(copied), F.col("key") == F.col("copied"), "left")
                       .where("keeper IS NULL OR keeper = doc_id"), like)
    columns = ["key", "size", *BITMAP]
    members = written(members.join(holders.select(*columns), "key"), "index_members")

    def differing(a: str, b: str) -> Column:
        return reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")))
                                           for c in BITMAP])

    def near(a: str, b: str) -> Column:
        return like.can_link(F.col(f"{a}.size"), F.col(f"{b}.size"), differing(a, b))

    first = members.groupBy("at").agg(F.min(F.struct(*columns)).alias("one"))
    first = first.select("at", "one.*").alias("x")
    star = members.alias("y").join(first, F.col("x.at") == F.col("y.at")).where(
        (F.col("x.key") != F.col("y.key")) & near("x", "y")).select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
    links = _verified(star, docs, holders, n, like)
    roots = written(connected(links), "first_groups")
    placed = members.join(roots, F.col("key") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "key")).drop("node")
    apart = placed.alias("x").join(placed.alias("y"), (F.col("x.at") == F.col("y.at")) & (F.col("x.key") < F.col("y.key"))
                                   & (F.col("x.root") != F.col("y.root")) & near("x", "y"))
    apart = written(apart.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")), "pairs_apart")
    if not apart.isEmpty():
        more = _verified(apart, docs, holders, n, like)
        joined = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
        roots = written(connected(joined), "set_groups")
    named = roots.join(holders, F.col("key") == F.col("node")).select("key", "root", "holder")
    names = named.groupBy("root").agg(F.min("holder").alias("component"))
    alone = holders.select("key", "holder")
    groups = written(alone.join(named.join(names, "root").select("key", "component"), "key", "left").select(
        F.col("key").alias("of"), F.coalesce("component", "holder").alias("component")), "groups_by_set")
    return described.select("doc_id", "size", "key").join(
        broadcast_if_small(groups), F.col("key") == F.col("of"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _members(full: DataFrame, like: Likeness) -> DataFrame:
    """(at, key): distinct sets under every index key that more than one of them has.

    Every set that may be similar to one without single shingles has its classes too.
    """
    singles = full.where(F.col("size") * like.percent <= like.large * 100).select("key", F.explode("prefix").alias("at"))
    counts = written(singles.groupBy("at").agg(F.count("*").alias("n")).where("n > 1"), "shared_shingles")
    shared = singles.join(broadcast_if_small(counts), "at")
    frequent = shared.where(F.col("n") > RARE).select(F.col("key").alias("hot")).distinct()
    frequent = written(frequent, "sets_with_frequent_shingles")
    combined = full.join(broadcast_if_small(frequent), F.col("key") == F.col("hot"), "left").where(
        F.col("hot").isNotNull() | (F.col("size") >= like.large)).select("key", F.explode("classes").alias("at"))
    met = combined.groupBy("at").agg(F.count("*").alias("n")).where("n > 1").select("at")
    return shared.where(F.col("n") <= RARE).select("at", "key").union(
        combined.join(broadcast_if_small(written(met, "shared_classes")), "at").select("at", "key"))
