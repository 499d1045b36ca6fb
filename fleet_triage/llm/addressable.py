"""Directly addressable codes: numbers of varying size packed tightly, each readable on its own.

A number is cut into chunks of eight bits, lowest first. The first level holds
the first chunk of every number; a bitmap beside it marks those that go on, and
only these have a chunk on the next level, and so on. To follow a number from
one level to the next, a reader counts the marks before it. A directory keeps
that count for every ``BLOCK``th bit, so the reader looks at one entry and at
most 64 bytes of bitmap, whatever the number of codes.

Sections are read through a function ``read(position, size)``, so the codes may
lie in memory or in a file.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BLOCK = 512
CHUNK = 8

Section = tuple[int, int, int]
"""Where one level's chunks, bitmap and directory begin; the last level has only chunks."""


def packed(numbers: np.ndarray, at: int = 0) -> tuple[list[bytes], list[Section]]:
    """The levels' bytes, in order, and where each begins when written from position ``at`` on."""
    left = np.asarray(numbers, dtype=np.uint32)
    parts: list[bytes] = []
    sections: list[Section] = []
    while True:
        begins = []
        more = left >> CHUNK
        going = more > 0
        pieces = [(left & 0xFF).astype(np.uint8)]
        if going.any():
            bits = np.packbits(going, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK // 8), dtype=np.int64)
            pieces += [bits, (np.cumsum(counts) - counts).astype("<i8")]
        for piece in pieces:
            begins.append(at)
            parts.append(piece.tobytes())
            at += len(parts[-1])
        sections.append(tuple(begins + [at] * (3 - len(begins))))
        if not going.any():
            return parts, sections
        left = more[going]


def marks_before(read: Callable[[int, int], bytes], section: Section, place: int) -> int:
    """How many numbers before ``place`` on this level go on to the next."""
    _, bitmap, directory = section
    block = max(place - 1, 0) // BLOCK
    known = int(np.frombuffer(read(directory + 8 * block, 8), "<i8")[0])
    start = block * BLOCK
    bits = np.frombuffer(read(bitmap + start // 8, (place - start + 7) // 8), np.uint8)
    return known + int(np.unpackbits(bits, count=place - start, bitorder="little").sum())


def unpacked(read: Callable[[int, int], bytes], sections: list[Section], start: int, stop: int) -> np.ndarray:
    """The numbers from place ``start`` up to ``stop``; reads nothing that belongs to others."""
    out = np.frombuffer(read(sections[0][0] + start, stop - start), np.uint8).astype("<u4")
    places = np.arange(stop - start)
    for level, section in enumerate(sections[:-1]):
        if start == stop:
            break
        first = start // 8
        bits = np.frombuffer(read(section[1] + first, (stop + 7) // 8 - first), np.uint8)
        going = np.unpackbits(bits, bitorder="little")[start - 8 * first:stop - 8 * first].astype(bool)
        places = places[going]
        start = marks_before(read, section, start)
        stop = start + len(places)
        chunks = np.frombuffer(read(sections[level + 1][0] + start, stop - start), np.uint8).astype("<u4")
        out[places] |= chunks << np.uint32(CHUNK * (level + 1))
    return out
