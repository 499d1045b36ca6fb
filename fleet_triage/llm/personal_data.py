"""Find personal data: exact patterns, and a conditional random field for other spellings.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by pattern. A linear-chain conditional random field over word shapes,
trained from a small labelled table, then reads the words around every digit,
at-sign or bracketed "at" and adds what patterns miss, such as national phone
numbers and addresses written with "(at)".
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleet_triage.llm.batches import arrow_rows, slices
from fleet_triage.llm.contact_examples import SENTENCES
from fleet_triage.llm.crf import Chains, LinearChainCRF

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]
"""Start, kind (its place in ``KINDS``) and end, in code points."""

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

ANCHOR = re.compile(r"[0-9@]+|[(\[{](?:at|dot)[)\]}]", re.IGNORECASE)
CONTEXT = 40
WORD = re.compile(r"\S+")
SPACE = re.compile(r"\s")
SHAPES, WORDS, MOST_DIGITS = 2048, 1024, 20
SIZES = [SHAPES] * 3 + [WORDS] * 3 + [MOST_DIGITS + 1] * 3


def passes_luhn(digits: str) -> bool:
    """The check-digit test of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _valid(kind: int, found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    if kind == 1:
        parts = [p for p in NOT_DIGIT.split(found) if p]
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, each kind leftmost and without overlaps; linear in the text's length."""
    spans = []
    if "@" in text:
        end = 0
        for m in DOMAIN.finditer(text):
            before = text[end:m.start()] if m.start() - end < 400 else text[_run_start(text, end, m.start()):m.start()]
            start = m.start() - (len(before) - len(before.rstrip(LOCAL)))
            if start < m.start():
                end = m.end()
                spans.append((start, 0, end))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans)


def _run_start(text: str, low: int, at: int) -> int:
    """A place at or before the start of the run of address characters that ends at ``at``."""
    step = 200
    while at - step > low and not text[at - step:at].rstrip(LOCAL):
        step *= 2
    return max(low, at - step)


@lru_cache(maxsize=100_000)
def _features_of(word: str) -> tuple[int, int, int]:
    """Shape, word and digit-count features: letters become a or A, digits 9; long runs are cut to four."""
    shape = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", word[:64]))
    shape = re.sub(r"a{2,}", "aa", re.sub(r"A{2,}", "AA", re.sub(r"9{5,}", "99999", shape)))
    plain = "" if any(c.isdigit() for c in word) else word.lower().strip(".,:;")
    return (zlib.crc32(shape.encode()) % SHAPES, zlib.crc32(plain[:32].encode()) % WORDS,
            min(MOST_DIGITS, sum(c.isdigit() for c in word)))


def _features(chains: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's features and its neighbours', chain by chain; zeros stand beyond a chain's ends."""
    lengths = np.array([len(c) for c in chains])
    own = np.array([_features_of(w) if len(w) <= 64 else _features_of.__wrapped__(w) for c in chains for w in c],
                   dtype=np.int64).reshape(-1, 3)
    edge = np.zeros((1, 3), np.int64)
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    last = np.cumsum(lengths) - 1
    before[last - lengths + 1] = 0
    after[last] = 0
    return np.stack([before, own, after], axis=2).reshape(len(own), 9), lengths


def train(sentences: Sequence[str] = SENTENCES) -> LinearChainCRF:
    """Learn from sentences with marked spans, as ``call <phone>...</phone>``.

    Labels are 0 for other words, then one for the first and one for each
    further word of every kind.
    """
    chains, labels = [], []
    for sentence in sentences:
        words: list[str] = []
        for kind, marked, other in re.findall(r"<(\w+)>(.*?)</\1>|([^<]+)", sentence):
            for i, word in enumerate(WORD.findall(marked or other)):
                words.append(word)
                labels.append(1 + 2 * KINDS.index(kind) + (i > 0) if kind else 0)
        chains.append(words)
    features, lengths = _features(chains)
    return LinearChainCRF(SIZES, 1 + 2 * len(KINDS)).fit(features, np.array(labels), lengths, rounds=120)


def _windows(text: str) -> Iterator[list[re.Match]]:
    """Whole words within ``CONTEXT`` characters of a digit, at-sign or bracketed "at"; near windows are joined."""
    start = end = -1
    for m in ANCHOR.finditer(text):
        if m.end() + CONTEXT <= end:
            continue
        if m.start() - CONTEXT > end:
            if end >= 0:
                yield list(WORD.finditer(text, start, end))
            low, start = end + 1, max(0, m.start() - CONTEXT)
            while start > low and not text[start].isspace() and not text[start - 1].isspace():
                start -= 1
        end = min(len(text), m.end() + CONTEXT)
        if end < len(text) and not text[end - 1].isspace():
            space = SPACE.search(text, end)
            end = space.start() if space else len(text)
    if end >= 0:
        yield list(WORD.finditer(text, start, end))


def find(texts: Sequence[str], model: LinearChainCRF) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the pattern spans and all spans with those that the model adds.

    Added spans overlap no pattern span and must hold what their kind needs
    (digits, valid parts, a check digit, an at-sign).
    """
    base = [pattern_spans(t) for t in texts]
    owners, windows = [], []
    for i, text in enumerate(texts):
        for window in _windows(text):
            if window:
                owners.append(i)
                windows.append(window)
    found = [list(b) for b in base]
    if windows:
        features, lengths = _features([[m[0] for m in w] for w in windows])
        tags = model.decode(features, Chains(lengths))
        first = np.cumsum(lengths) - lengths
        for w in np.unique(np.searchsorted(first, np.flatnonzero(tags), side="right") - 1):
            words, own = windows[w], tags[first[w]:first[w] + lengths[w]]
            at = 0
            while at < len(words):
                kind, stop = (own[at] - 1) // 2, at + 1
                while own[at] and stop < len(words) and own[stop] == 2 * kind + 2:
                    stop += 1
                if own[at]:
                    span = _trimmed(texts[owners[w]], words[at].start(), int(kind), words[stop - 1].end())
                    if span and all(s >= span[2] or e <= span[0] for s, _, e in found[owners[w]]):
                        found[owners[w]].append(span)
                at = stop
    return [(b, sorted(f)) for b, f in zip(base, found, strict=True)]


def _trimmed(text: str, start: int, kind: int, end: int) -> Span | None:
    """The span without punctuation around it, or None if it does not hold what its kind needs."""
    while end > start and text[end - 1] in ".,;:!?\"'*$%&#|":
        end -= 1
    while end > start and text[start] in ".,;:!?\"'*$%&#|":
        start += 1
    found = text[start:end]
    if kind == 0 and not re.search(r"\w\s*(?:@|[(\[{]at[)\]}])\s*\w.*(?:\.|[(\[{]dot[)\]}])\s*\w", found, re.I):
        return None
    if kind and any(c.isalpha() for c in found):
        return None
    return (start, kind, end) if start < end and _valid(kind, found) else None


def described(spans: Sequence[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def tag(docs: DataFrame, model: LinearChainCRF, mask: bool = False) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, replacing columns of these names.

    Each is text such as ``email:3:19,phone:40:52``, in code points. With
    ``mask``, spans in ``text`` are replaced by their kind in brackets instead,
    ``n_chars`` (if there is one) follows, and the columns stay as they are.
    Null texts hold no spans and stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = [] if mask else ["base_spans", "spans"]
    kept = [c for c in docs.columns if c not in made]
    schema = docs.select(*kept).schema
    for name in made:
        schema = schema.add(name, "string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                place = piece.schema.get_field_index("text")
                texts = piece.column(place).to_pylist()
                found = find([t or "" for t in texts], shared.value)
                if mask:
                    masked = [t if t is None else _masked(t, spans) for t, (_, spans) in zip(texts, found, strict=True)]
                    piece = piece.set_column(place, piece.schema.field(place), pa.array(masked, piece.column(place).type))
                    if "n_chars" in kept:
                        at = piece.schema.get_field_index("n_chars")
                        sizes = pa.array([None if t is None else len(t) for t in masked]).cast(piece.column(at).type)
                        piece = piece.set_column(at, piece.schema.field(at), sizes)
                    yield piece
                else:
                    yield arrow_rows(piece, kept, {"base_spans": [described(b) for b, _ in found],
                                                   "spans": [described(s) for _, s in found]},
                                     dict.fromkeys(made, pa.string()))

    return docs.select(*kept).mapInArrow(search, schema)


def _masked(text: str, spans: Sequence[Span]) -> str:
    """``text`` with each span replaced; of overlapping spans, the covered range is replaced once."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
