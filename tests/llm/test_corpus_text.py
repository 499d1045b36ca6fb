"""Text operators on small made-up documents: nulls, empty and very long texts, repeated rows, clashing columns."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleet_triage.llm import (
    edit_fingerprint,
    language,
    line_quality,
    packing,
    personal_data,
    queries,
    shingle_join,
    source_mix,
)
from fleet_triage.llm.crf import Chains, LinearChainCRF
from fleet_triage.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", None, "b"), (4, "x" * 200_000, "en", "a"),
       (5, "one two three", "en", "a"), (5, "one two three", "en", "a"), (None, "no id here", "en", None)]


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    clashing = spark.createDataFrame(ODD, SCHEMA)
    for name in ("size", "rank", "key", "copies", "spans", "quality_score", "row"):
        clashing = clashing.withColumn(name, F.lit("kept"))
    return clashing


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = words(rng, rng.choice([5, 30, 120]))
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            texts.append(" ".join(copy))
    texts += ["a b", "A  B", "", None, " ".join(words(rng, 60)) + " " + texts[0]]
    rng.shuffle(texts)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             shingle_join.similar_groups(docs, 3, 90).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_groups_of_odd_rows(odd):
    found = sorted(map(tuple, shingle_join.similar_groups(odd).collect()), key=str)
    assert (1, 0, 1) in found and (5, 1, 5) in found and len(found) == len(ODD)
    assert shingle_join.similar_groups(odd.limit(0)).count() == 0


def test_shingle_hashes_do_not_depend_on_place():
    a, _ = shingle_sets(pa.array(["Alpha beta gamma-delta-epsilon zeta"]), 3)
    both, offsets = shingle_sets(pa.array(["x", "alpha\tBETA gamma-delta-epsilon  zeta"]), 3)
    assert a.tolist() == both[offsets[1]:].tolist()


def test_pattern_spans_equal_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("a1@.+- 2(5)3.-") for _ in range(40))
        plain = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text)
                       if personal_data._valid(k, m[0]))
        assert personal_data.pattern_spans(text) == plain


def test_tagger_adds_other_spellings_and_leaves_plain_numbers(odd):
    # The number and addresses are made up for the test.
    model = personal_data.train()
    texts = ["Ring (555) 010-7788 now", "write to bob (at) example (dot) com", "In 2024 it cost 1,299.00 at 10:30."]
    assert [[t[s:e] for s, _, e in spans] for t, (_, spans) in zip(texts, personal_data.find(texts, model))] == [
        ["(555) 010-7788"], ["bob (at) example (dot) com"], []]
    assert [r["spans"] for r in personal_data.tag(odd, model).collect()] == [""] * len(ODD)
    masked = personal_data.tag(odd.withColumn("text", F.lit("to a@b.example or 192.0.2.1")), model, mask=True)
    assert {r["text"] for r in masked.collect()} == {"to [email] or [ip]"} and masked.columns == odd.columns


def test_tagger_reads_whole_words_around_an_anchor():
    # The address is made up for the test.
    address = "a.very.long.name.that.goes.on.and.on.for.more.than.forty.characters(at)example.com"
    for text in (f"write to {address} now", address, f"{address} {'and so on ' * 9}{address}"):
        read = [w[0] for window in personal_data._windows(text) for w in window]
        assert "".join(read).count("a.very.long.name") == text.count("a.very.long.name")


def test_chain_probabilities_and_best_path_equal_enumeration():
    rng = np.random.default_rng(1)
    model = LinearChainCRF([3, 2], 3)
    model.weights[:], model.moves[:], model.start[:] = (rng.normal(size=s) for s in ((5, 3), (3, 3), 3))
    lengths = np.array([2, 4, 1])
    features = np.column_stack([rng.integers(0, 3, 7), rng.integers(0, 2, 7)])
    shares, path = model.marginals(features, Chains(lengths)), model.decode(features, Chains(lengths))
    scores, at = model.scores(features), 0
    for n in lengths:
        ways = np.array(np.meshgrid(*[range(3)] * n, indexing="ij")).reshape(n, -1).T
        value = np.array([model.start[w[0]] + sum(scores[at + i, w[i]] for i in range(n))
                          + sum(model.moves[w[i - 1], w[i]] for i in range(1, n)) for w in ways])
        assert path[at:at + n].tolist() == ways[value.argmax()].tolist()
        chance = np.exp(value) / np.exp(value).sum()
        for i in range(n):
            assert np.allclose(shares[at + i], [chance[ways[:, i] == k].sum() for k in range(3)])
        at += n


def test_quality_on_held_out_documents(spark, data_dir, odd):
    tables = f"{data_dir}/sf0.01"
    scored = queries.document_quality(spark, tables).where("held_out")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    right = scored.join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    unlearned = line_quality.train(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in line_quality.score(odd, unlearned).select("quality_score").collect()} == {0.5}


def test_language_on_held_out_documents(spark, data_dir, odd):
    tables = f"{data_dir}/sf0.01"
    found = queries.document_languages(spark, tables).where("held_out")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    assert found.join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = language.identify(odd, language.train(odd)).collect()
    assert [r["lang_pred"] for r in judged][:3] == ["und"] * 3
    assert {r["lang_pred"] for r in language.identify(odd, language.train(odd.limit(0))).collect()} == {"und"}


def test_texts_of_single_letters_get_a_learned_language(spark):
    texts = ["the cat sat on the mat " * 9, "die katze sitzt auf der matte " * 9, "a", "I. 5", "5 - ?", "", None]
    docs = spark.createDataFrame([(i, t, "en de".split()[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    languages = language.train(docs.where("doc_id < 2"))
    found = [r["lang_pred"] for r in language.identify(docs, languages).orderBy("doc_id").collect()]
    assert found[:2] == ["en", "de"] and set(found[2:4]) <= {"en", "de"} and found[4:] == ["und"] * 3


def test_fingerprints_follow_edits(spark, odd):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 300)) for _ in range(40)]
    edited = [t[:500] + "inserted" + t[500:] for t in texts]
    own, changed = edit_fingerprint.samples(texts), edit_fingerprint.samples(edited)
    assert edit_fingerprint.likeness(own, changed).mean() > 0.6
    assert edit_fingerprint.likeness(own[:-1], own[1:]).max() < 0.2
    assert (edit_fingerprint.samples(texts[::-1])[::-1] == own).all()
    assert (edit_fingerprint._parsed(edit_fingerprint.fingerprints(own)) == own).all()
    rows = edit_fingerprint.compare_with_edits(odd).collect()
    assert len(rows) == len(ODD) and all(0 <= r["near_edited"] <= 1 for r in rows)
    assert edit_fingerprint.compare_with_edits(odd.limit(0)).count() == 0


def test_texts_are_laid_out_compressed(spark):
    text = "the same words again " * 200
    docs = spark.createDataFrame([(i, text) for i in range(6)] + [(6, None)], "doc_id long, text string")
    rows = [r for r in edit_fingerprint.with_next(docs).collect() if not r["ahead"]]
    assert sorted(r["doc_id"] for r in rows) == [*range(7)]
    for r in rows:
        assert (r["packed"], r["size"]) == (None, None) if r["doc_id"] == 6 else (
            r["size"] == len(text) and len(r["packed"]) < len(text) / 10 and zlib.decompress(r["packed"]).decode() == text)


def test_fingerprints_cover_the_beginning():
    rng = random.Random(9)
    rest = " ".join(words(rng, 600))
    a, b = (edit_fingerprint.samples([" ".join(words(rng, 20))[:60] + rest]) for _ in range(2))
    assert edit_fingerprint.fingerprints(a) != edit_fingerprint.fingerprints(b)
    assert 0.8 < edit_fingerprint.likeness(a, b)[0] < 1


def test_links_within_large_bands_are_not_missed(spark, monkeypatch):
    for name, value in {"FEW": 1, "CHOICES": 1, "TURNS": 1, "CROWD_BLOCK": 16}.items():
        monkeypatch.setattr(edit_fingerprint, name, value, raising=False)
    rng = np.random.default_rng(3)
    # Samples of texts along several chains: each is alike to its neighbours only, and shares no small band with them.
    found = np.zeros((240, edit_fingerprint.BLOCKS, edit_fingerprint.SAMPLES), dtype=np.uint8)
    for i in range(len(found)):
        found[i, :3] = found[i - 1, :3] if i % 60 else rng.integers(1, 200, (3, edit_fingerprint.SAMPLES))
        found[i, 2, [*range(i % 3, 24, 3), 24 + i % 4, 28 + i % 4]] = rng.integers(1, 200, 10)
    group = np.arange(len(found))
    for i in range(len(found)):
        for j in np.flatnonzero(edit_fingerprint.likeness(found, found[i:i + 1]) >= edit_fingerprint.LEAST_LIKENESS):
            group[np.isin(group, [group[i], group[j]])] = min(group[i], group[j])
    prints = spark.createDataFrame(list(enumerate(edit_fingerprint.fingerprints(found))), "doc_id long, fingerprint string")
    near = {r["doc_id"]: r["near_group"] for r in edit_fingerprint.near_copies(prints).collect()}
    assert 1 < len(set(near.values())) < len(found) and near == dict(enumerate(group.tolist()))


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(10)
    opening = " ".join(words(rng, 12))
    texts = ["", "", None, "a", "ab", "abc", "abd"]
    for size in [1, 2, 3, 5, 9, 18, 19, 37, 73, 74, 150, 300] * 3:
        base = words(rng, size)
        for _ in range(6):
            copy = " ".join(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                at = rng.randrange(len(copy))
                copy = copy[:at] + rng.choice(["", "x", "new "]) + copy[at + 1:]
            texts.append(rng.choice(["", "", opening]) + copy + rng.choice(["", "", " and", " one more end"]))
    rng.shuffle(texts)
    found = edit_fingerprint.samples([t or "" for t in texts])
    group = np.arange(len(texts))
    for i in range(len(texts)):
        for j in np.flatnonzero(edit_fingerprint.likeness(found, found[i:i + 1]) >= edit_fingerprint.LEAST_LIKENESS):
            group[np.isin(group, [group[i], group[j]])] = min(group[i], group[j])
    prints = spark.createDataFrame(list(enumerate(edit_fingerprint.fingerprints(found))), "doc_id long, fingerprint string")
    near = {r["doc_id"]: r["near_group"] for r in edit_fingerprint.near_copies(prints).collect()}
    assert near == dict(enumerate(group.tolist()))
    assert edit_fingerprint.near_copies(prints.limit(0)).count() == 0


def test_mix_reaches_targets(spark, odd):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(300)), "en", rng.choice(["a", "a", "a", "b", "c", None]))
            for i in range(600)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA))
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias(
            "taken"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 0.01 * r["target"] + 1 and r["most"] <= 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix_sources(
        spark.createDataFrame(rows[::-1], SCHEMA)).collect()))
    assert source_mix.mix_sources(odd).count() == len(ODD)
    assert source_mix.mix_sources(odd.limit(0)).count() == 0


def test_source_targets_share_what_is_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 300.0, None: 670.0})


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=64, segments=3, loss=40)])
def test_packing_places_every_token_once(spark, limits):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, rng.choice([0, 1, 9, 80, 900]))) + ". It's ÉTÉ, ok!!", rng.randrange(30))
            for i in range(150)] + [(500, None, None), (501, "<|endoftext|>", 0),
                                                 (502, "A <|endoftext|> b", 0), (503, "<|ENDOFTEXT|> b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quiet int")
    placed = packing.pack(docs, queries.tokenizer_file(), limits, loss_from="quiet").collect()
    tokenizer = packing.Tokenizer.from_file(queries.tokenizer_file())
    sequences: dict[int, list] = {}
    for doc_id, text, quiet in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        at = 0
        for p in sorted((p for p in placed if p["doc_id"] == doc_id), key=lambda p: p["start"]):
            end = at + p["length"]
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at:end].tobytes())
            sequences.setdefault(p["sequence_id"], []).append(
                (p["offset"], p["length"], max(0, end - max(at, quiet or 0))))
            at = end
        assert at == len(ids)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _, _ in pieces] == [sum(n for _, n, _ in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) <= limits.tokens and len(pieces) <= limits.segments
        assert sum(loss for _, _, loss in pieces) <= limits.loss


def test_encoder_remembers_only_words_that_come_again():
    encoder = packing.WordEncoder(queries.tokenizer_file())
    first = encoder.encode("three rare words")
    assert len(encoder) == 0
    assert (encoder.encode("three rare words") == first).all() and len(encoder) == 3
    assert (encoder.encode("three rare words") == first).all()


def test_long_texts_that_share_a_passage_never_meet(spark):
    rng = random.Random(12)
    passage = words(rng, 300)
    sizes = [350, 500, 560, 700, 2600] * 3
    texts = [words(rng, n) + passage for n in sizes]
    texts += [[*t[:50], "edited", *t[51:], *words(rng, len(t) // 8)] for t in texts[:5]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_groups(docs).collect()}
    assert found == {i: i % 15 for i in range(20)}
    like = shingle_join.Likeness(80)
    sets = shingle_join.describe_sets(docs.where("doc_id % 5 = 4"), 5, like)
    assert shingle_join._members(sets, like).select("key").distinct().count() == 2


def test_long_texts_do_not_meet_by_one_common_sentence(spark):
    words = np.random.default_rng(7).integers(0, 10**9, (400, 1500)).astype(str)
    texts = [" ".join(w) + " a sentence that all of them end with" for w in words]
    texts.append(" ".join(texts[0].split()[:1350]) + " and another end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    like = shingle_join.Likeness(80)
    sets = shingle_join.describe_sets(docs, 5, like).cache()
    met = shingle_join._members(sets, like).select("key").distinct().join(sets, "key")
    assert sorted(r["doc_id"] for r in met.select("doc_id").collect()) == [0, 400]
