"""Words and word shingles of many texts at once, by numpy over their UTF-8 bytes.

A word is a run of anything but ASCII white space. White space is a single
byte in UTF-8, so words can be found without decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.llm.batches import text_buffer

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's number of words."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~IS_SPACE[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return begin, end, np.diff(np.searchsorted(begin, offsets))


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; null counts as empty."""
    counts = []
    for start in range(0, len(texts), 500):
        raw, offsets = text_buffer(texts[start:start + 500])
        counts.append(word_bounds(raw, offsets)[2])
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z read as a-z; equal words hash alike wherever they stand.

    Words are read as eight-byte pieces, one column of pieces at a time, so the
    work is a few numpy passes over the words, and long words cost only
    themselves.
    """
    padded = np.concatenate([LOWER[raw], np.zeros(8, np.uint8)])
    pieces = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = end - begin
    out = _mixed(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo = np.arange(len(begin))
    at = 0
    while len(todo):
        value = pieces[begin[todo] + at].copy().view(np.uint64).ravel()
        left = length[todo] - at
        unused = (np.maximum(0, 8 - left) * 8).astype(np.uint64)
        value = (value << unused) >> unused
        out[todo] = _mixed(out[todo] * np.uint64(0x9E3779B97F4A7C15) + value + np.uint64(at + 1))
        at += 8
        todo = todo[left > 8]
    return out


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of each text as 64-bit hashes in ascending order.

    Returns all hashes in one array and each text's offsets in it. A text of
    fewer than ``n`` words has its whole sequence as one shingle; one without
    words has none.
    """
    raw, offsets = text_buffer(texts)
    begin, end, counts = word_bounds(raw, offsets)
    words = word_hashes(raw, begin, end)
    first = np.concatenate([[0], np.cumsum(counts)])
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[:-1][doc]
    used = place <= np.maximum(counts[doc] - n, 0)
    at = np.flatnonzero(used)
    span = np.minimum(counts[doc[at]], n)
    out = _mixed(span.astype(np.uint64))
    for k in range(n):
        more = span > k
        step = _mixed(out * np.uint64(0xD6E8FEB86659FD93) + words[np.where(more, at + k, at)])
        out = np.where(more, step, out)
    owner = doc[at]
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    out, owner = out[fresh], owner[fresh]
    return out, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int64)
