"""Spelling variants: words one edit apart, and the common form that a rare spelling stands for.

Words are compared through a reduced alphabet. Every letter becomes one of a
few symbols, so a reduced word has a small neighbourhood: all that one inserted,
deleted or replaced symbol can make of it. Words one edit apart reduce to equal
or neighbouring words, so the neighbourhoods are joined with the reduced
vocabulary, and the pairs that meet are verified on their letters.

Neighbourhoods are made as 64-bit numbers, never as strings. What one word
reaches by a deletion the other reaches by an insertion, so each pair is made
from one side only: deletions from the longer word, replacements towards the
higher symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_triage.llm.batches import broadcast_if_small, text_codes, written

LEAST_SYMBOLS = 4
TYPICAL_LENGTH = 8
MOST_LETTERS = 4096
"""Letters with a symbol of their own choosing; rarer ones get theirs from their code."""
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_LETTERS = 200_000


def symbol_table(letters: list[tuple[str, int]], symbols: int) -> np.ndarray:
    """The symbol (from 1) of every code point, so that each symbol covers about as many letters of the text.

    ``letters`` lists letters and how often each occurs, the commonest first.
    """
    table = np.arange(0x110000, dtype=np.uint32) % symbols + 1
    load = [0] * symbols
    for letter, n in letters:
        least = load.index(min(load))
        table[ord(letter)] = least + 1
        load[least] += n
    return table.astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to ``n``, in 64 bits."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, BASE), dtype=np.uint64)])


def neighbourhood(codes: np.ndarray, offsets: np.ndarray, table: np.ndarray, symbols: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the reduced words, and keys of their neighbours with the number of the word each belongs to.

    A reduced word's key is the sum of its symbols times powers of ``BASE``; a
    neighbour's key follows from it by arithmetic.
    """
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(codes)) - offsets[:-1][owner]
    power = _powers(int(lengths.max(initial=0)))
    symbol = table[codes]
    terms = symbol * power[place]
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    keys = before[offsets[1:]] - before[offsets[:-1]]
    head = before[:-1] - before[offsets[:-1]][owner]
    tail = before[offsets[1:]][owner] - before[1:]
    # Deleting one of several equal symbols in a row gives the same word: keep the first.
    first = np.ones(len(codes), bool)
    first[1:] = (symbol[1:] != symbol[:-1]) | (place[1:] == 0)
    made, owners = [keys, (head + tail * INVERSE)[first]], [np.arange(len(lengths)), owner[first]]
    for step in range(1, symbols):
        higher = symbol + np.uint64(step) <= symbols
        made.append((keys[owner] + np.uint64(step) * power[place])[higher])
        owners.append(owner[higher])
    return keys, np.concatenate(made), np.concatenate(owners)


def _reduced(vocabulary: DataFrame, table: np.ndarray, symbols: int, neighbours: bool) -> DataFrame:
    """(key, word, n) of every word, or of each of its neighbours and itself."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                piece = batch.slice(at, 2000)
                codes, offsets = text_codes(piece.column(0))
                rows = max(1, int(np.searchsorted(offsets, SLICE_LETTERS, side="right")) - 1)
                piece, offsets = piece.slice(0, rows), offsets[:rows + 1]
                keys, made, owners = neighbourhood(codes[:offsets[-1]], offsets, table, symbols)
                at += piece.num_rows
                if neighbours:
                    chosen = piece.take(pa.array(owners))
                    yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64)), *chosen.columns], names=["key", "word", "n"])
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *piece.columns], names=["key", "word", "n"])

    return vocabulary.select("word", "n").mapInArrow(reduce, "key long, word string, n long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of distinct words of ``vocabulary`` (word, n) one edit apart, once.

    The number of symbols grows with the vocabulary, about by its eighth root,
    so that a word meets few others whatever the vocabulary's size.
    """
    size = vocabulary.count()
    symbols = max(LEAST_SYMBOLS, int(np.ceil(max(size, 1) ** (1 / TYPICAL_LENGTH))))
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").groupBy(
        "letter").count().orderBy(F.desc("count"), "letter").limit(MOST_LETTERS).collect()
    table = symbol_table([(r["letter"], r["count"]) for r in letters], symbols)
    words = _reduced(vocabulary, table, symbols, neighbours=False).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    around = _reduced(vocabulary, table, symbols, neighbours=True).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    same_key = (F.length("a") != F.length("b")) | (F.col("a") != F.col("b"))
    met = around.join(words, "key").where(same_key & (F.levenshtein("a", "b", 1) == 1))
    # Words that reduce alike meet from both sides, and a pair may meet under two keys.
    return met.select(
        F.least("a", "b").alias("a"), F.when(F.col("a") < F.col("b"), F.col("a_n")).otherwise(F.col("b_n")).alias("a_n"),
        F.greatest("a", "b").alias("b"), F.when(F.col("a") < F.col("b"), F.col("b_n")).otherwise(F.col("a_n")).alias("b_n")
    ).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each of its words ends.

    Forms must not lead in a circle. Every round doubles the steps taken, so a
    chain of any length needs a number of rounds that grows with its logarithm.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "form_steps")
    while True:
        further = steps.select(F.col("word").alias("via"), F.col("root").alias("end"))
        joined = steps.join(broadcast_if_small(further), F.col("root") == F.col("via"), "left")
        joined = written(joined.select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")),
                         "form_steps")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``words`` (column ``word``, a row per occurrence).

    ``n`` is how often it occurs and ``n_near`` how many other words are one
    inserted, deleted or replaced letter away. ``form`` is the most frequent of
    these (ties: the first in code-point order) if it occurs at least ``ratio``
    times as often, else null; ``root`` is where forms lead in the end.

    Null words and those of fewer than ``least_length`` letters or
    ``least_count`` occurrences take no part. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms lead to an end only if each is more frequent than the last")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = written(counted.where(F.col("n") >= least_count), "vocabulary")
    near = written(near_words(vocabulary), "near_words")
    both = near.select(F.col("a").alias("of"), F.col("b").alias("other"), F.col("b_n").alias("other_n")).union(
        near.select(F.col("b").alias("of"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    around = both.groupBy("of").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("fewer"), F.col("other").alias("other"))).alias("best"))
    common = F.col("best.fewer") * -1 >= F.col("n") * ratio
    joined = written(vocabulary.join(around, F.col("word") == F.col("of"), "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.fewer")).alias("form_n")), "word_forms")
    ends = roots(joined.where("form IS NOT NULL")).select(F.col("word").alias("from"), "root")
    return joined.join(broadcast_if_small(ends), F.col("word") == F.col("from"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
