"""Spelling variants and hard negatives against brute force, with ties, nulls, repeated rows and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_triage.llm import hard_negatives, spelling, vectors


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(words: list[str | None]) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghij", "aeéñ한😀z"])
def test_variants_equal_brute_force(spark, alphabet):
    rng = random.Random(alphabet)
    stems = ["".join(rng.choices(alphabet, k=rng.randint(6, 11))) for _ in range(60)]
    words: list[str | None] = [None, "", "x" * 3000, "x" * 3000, "x" * 2999 + "y", "x" * 2999 + "y", *stems[:5]]
    for i, stem in enumerate(stems):
        words += [stem] * (250 if i % 4 == 0 else 3)
        for _ in range(6):
            at, letter = rng.randrange(len(stem)), rng.choice(alphabet)
            edited = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
            words += [edited] * rng.choice([1, 2, 2, 20])
    table = spark.createDataFrame([(w,) for w in words], "word string").withColumn("n", F.lit("kept")).withColumn("key", F.lit(1))
    found = list(map(tuple, spelling.spelling_variants(table).collect()))
    assert len(found) == len(set(found)) and set(found) == brute_variants(words)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def brute_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = [(i, tuple(int(np.floor(256 * float(x))) for x in v), y) for i, v, y in rows
              if i is not None and y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, v, label in [r for r in usable if r[0] in anchors]:
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, y) for i, w, y in usable)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            inside = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(a, positive, r + 1, i, -s, -t) for r, (t, i, _) in enumerate(inside)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6, 1e15])
def test_negatives_equal_brute_force(spark, scale):
    rng = np.random.default_rng(11)
    made = np.round(rng.normal(size=(300, 6)) + 0.4, 1) * scale
    made[100:140] = made[100]
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 4))) for i, v in enumerate(made)]
    rows += [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 2), (904, [], 1),
             (905, [1.0] * 6, None), (None, [1.0] * 6, 1), (906, [1.0, 2.0], 0), (907, [0.0] * 6, 3), (250, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for name in ("score", "rank", "part", "slot", "width"):
        table = table.withColumn(name, F.lit("kept"))
    anchors = {*range(0, 300, 25), 904, 906, 907}
    found = hard_negatives.hard_negatives(table, F.col("vec_id").isin(*anchors))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_negatives(rows, anchors)
    most = vectors.MOST
    if max((abs(x) for r in expected for x in r[4:]), default=0) > most:
        found, expected = found.select("anchor_id").distinct(), sorted({r[:1] for r in expected})
        assert {tuple(r) for r in found.collect()} <= set(expected)
    else:
        assert expected and sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_anchors_are_not_copied_to_groups_of_candidates(spark, capsys):
    rows = [(i, [float(i % 7), float(i % 5), 1.0], i % 3) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    found.explain()
    assert "Generate explode" not in capsys.readouterr().out
    expected = sorted(map(tuple, found.collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many anchors
    try:
        again = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
        assert expected and sorted(map(tuple, again.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_scores_stay_exact_beyond_floating_point():
    a = np.array([[(1 << 40) + 1, 1], [MOST := vectors.MOST, 5]], dtype=np.int64)
    b = np.array([[(1 << 20) + 3, -1], [7, MOST]], dtype=np.int64)
    exact = a.astype(object) @ b.astype(object).T
    assert vectors.scores(a, b).tolist() == np.clip(exact, vectors.LEAST, MOST).tolist()
