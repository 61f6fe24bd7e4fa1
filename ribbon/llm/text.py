"""Whole texts as numpy arrays: words, line and n-gram hashes without a Python loop.

Tasks receive Arrow batches.  ``chunks`` cuts a batch into runs of rows of
about one megabyte of UTF-8 (a single longer text is a chunk of its own), so
the arrays derived from it stay small whatever the row lengths are.  Hashes
are 64-bit and do not depend on a word's place, its batch or its machine.
Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Powers:
    """Powers of a number, computed as far as they are needed.

    Each process computes its own: a task's functions carry the number alone.
    """

    def __init__(self, base: np.uint64):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, (self.base,)

    def first(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            grown = np.full(max(n, CHUNK_BYTES * 2), self.base, np.uint64)
            grown[0] = 1
            self.values = np.multiply.accumulate(grown)
        return self.values[:n]


_UP, _DOWN = Powers(_BASE), Powers(_INVERSE)


def byte_class(characters: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")
NOT_SPACE = ~WHITE_SPACE
# ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
NOT_NEWLINE = ~byte_class(b"\n")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


@dataclass
class Texts:
    """UTF-8 bytes of consecutive rows; row i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # index of the chunk's first row in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte count over each row."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def prefix_hash(self, fold_case: bool = False) -> np.ndarray:
        """Running sums from which ``span_hash`` gives the hash of any span."""
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        values *= _UP.first(len(self.data))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    down = _DOWN.first(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


@dataclass
class Spans:
    """Maximal runs of a byte class: row, first byte, end byte."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def spans(texts: Texts, inside_class: np.ndarray) -> Spans:
    """Every maximal run of bytes of a class, never crossing a row's end."""
    inside = inside_class[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = texts.offsets[1:] > texts.offsets[:-1]
    first, last = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Spans(np.searchsorted(texts.offsets, start, side="right") - 1, start, end)


def windows(row: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of one row, and their first words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(row[:n] == row[width - 1 :])
    joined = np.zeros(len(at), np.uint64)
    for i in range(width):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[at + i]
    return mix(joined), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal entry elsewhere in ``keys``."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return member(keys, twice)


def member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which entries of ``keys`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(ordered, keys)
    return ordered[np.minimum(at, len(ordered) - 1)] == keys


class Lookup:
    """Places of 64-bit keys in a sorted table; a table of bits turns most misses away first."""

    def __init__(self, ordered: np.ndarray, maybe: np.ndarray | None = None):
        self.ordered = np.asarray(ordered, np.uint64)
        bits = max(16, int(np.ceil(np.log2(len(ordered) + 1))) + 5)
        self.shift = np.uint64(64 - bits)
        if maybe is None:
            taken = np.zeros(1 << bits, bool)
            taken[self.ordered >> self.shift] = True
            maybe = np.packbits(taken, bitorder="little")
        self.maybe = maybe

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the keys that are in the table, and their places there."""
        slot = keys >> self.shift
        at = np.flatnonzero(self.maybe[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
        place = np.searchsorted(self.ordered, keys[at])
        hit = self.ordered[np.minimum(place, len(self.ordered) - 1)] == keys[at] if len(self.ordered) else np.zeros(len(at), bool)
        return at[hit], place[hit]


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The rows of a string column, in order, as chunks of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column), row + 4096)
        yield Texts(content[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end
