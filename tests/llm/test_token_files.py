"""Directly addressable codes and token files: exact round trips, also token by token."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleet_triage.llm import packing, queries, token_files
from fleet_triage.llm.addressable import packed, unpacked

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_codes_give_every_number_and_range(size):
    rng = np.random.default_rng(size)
    numbers = (rng.integers(0, 1 << 32, size, dtype=np.uint64) >> rng.integers(0, 32, size).astype(np.uint64)).astype("<u4")
    parts, sections = packed(numbers)
    data = b"".join(parts)

    def read(at: int, n: int) -> bytes:
        return data[at:at + n]

    for i in range(size):
        assert unpacked(read, sections, i, i + 1)[0] == numbers[i]
    for _ in range(200):
        a, b = sorted(rng.integers(0, size + 1, 2).tolist())
        assert np.array_equal(unpacked(read, sections, a, b), numbers[a:b])


# Made-up texts with every kind of white space, punctuation and special tokens.
TEXTS = ["", " ", "\n", "a\n b", "a \n  b\t", "it's I'll 'tis x's.", "word. word, (word) 12,5 é.è, 한글. 😀 ", "a b  c\x1cd \x1f e",
         "<|endoftext|> x <|endoftext|>", "x<|endoftext|", "\r\n\r\n  \r\nq", "tail  ", "\x85 x　", "ª², Ⅷ. ٣. ́a. ß,"]


def test_encoder_equals_the_tokenizer():
    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), token_files.PieceEncoder(TOKENIZER)
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "word", "W", ".", ",", "'s", "é", "12", "-", " ", " ", "한", "😀", "\x1d", "'"]
    for text in TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000)]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)


@pytest.mark.parametrize("encoder", [token_files.PieceEncoder(TOKENIZER), packing.WordEncoder(queries.tokenizer_file())])
def test_encoders_forget_long_runs_without_spaces(encoder):
    runs = [f"{chr(0x4e00 + i) * 500} short" for i in range(20)]
    first = [bytes(encoder.encode(text)) for text in runs]
    assert [bytes(encoder.encode(text)) for text in runs] == first
    assert encoder and max(map(len, encoder)) < 40


def test_files_round_trip_in_order(spark, scratch_dir, monkeypatch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(i * 7 % 101, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id"), (5, "again"), (5, "again"), (-3, None), (9, "long " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("kept")).withColumn("start", F.lit(1))
    folder = f"{scratch_dir}/tokens"
    token_files.write_tokens(docs, folder, TOKENIZER, end_id=2)
    found = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d or 0))
    texts = sorted((d is not None, d or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in rows)
    read = sorted((r["doc_id"] is not None, r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    assert read == texts
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    corpus = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in found])
    opened = token_files.TokenFolder(folder)
    assert len(opened) == len(corpus) and len(opened.files) > 1
    for place in [0, len(corpus) - 1, *random.Random(1).sample(range(len(corpus)), 60)]:
        assert opened[place] == corpus[place]
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs, folder, TOKENIZER, end_id=2)
    places = token_files.read_tokens(spark, folder, "doc_id long, n_tokens long")
    assert places.agg(F.sum("n_tokens")).first()[0] == len(corpus)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch_dir}/tokens", TOKENIZER, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch_dir}/tokens").count() == 0
