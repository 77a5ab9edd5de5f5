"""Words of whole texts as numpy arrays, for the operators that work inside Arrow batches.

A ``WordRule`` says which bytes of UTF-8 text belong to words. ``Words`` finds the
words of every text of an Arrow column at once and gives each a 64-bit hash, without
a Python object per word. A text that is null or blank has no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = b" \t\n\x0b\x0c\r"
_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5
_WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)
_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class WordRule:
    """Which bytes are part of a word, and whether A-Z count as a-z."""

    member: np.ndarray
    fold: bool

    @property
    def codes(self) -> np.ndarray:
        codes = _CODES.copy()
        if self.fold:
            codes[65:91] = codes[97:123]
        return codes


def _members(excluded: bytes) -> np.ndarray:
    member = np.ones(256, dtype=bool)
    member[list(excluded)] = False
    return member


SPACED = WordRule(_members(_SPACE), fold=False)
SPACED_LOWER = WordRule(_members(_SPACE), fold=True)
# Letters, digits and every character beyond ASCII.
ALPHANUMERIC_LOWER = WordRule(
    _members(bytes(b for b in range(128) if not chr(b).isalnum())), fold=True
)


def release_memory() -> None:
    """Hand freed memory back to the system: several workers share an executor, and idle ones live on through later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``max_bytes`` of text, or one text.

    After each batch, freed memory goes back to the system.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(sizes):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
        release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and where each text begins (plus the end)."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0]: bounds[-1]], bounds - bounds[0]


class Words:
    """The words of every text of a column, in order.

    ``begins``/``ends`` are byte positions in ``data``; the words of text ``i`` are
    ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self.rule = rule
        self.data, self.bounds = text_bytes(texts)
        inside = np.take(rule.member, self.data, mode="clip")
        edge = inside.copy()
        edge[1:] &= ~inside[:-1]
        heads = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        edge[heads] = inside[heads]
        self.begins = np.flatnonzero(edge)
        edge = inside.copy()
        edge[:-1] &= ~inside[1:]
        tails = self.bounds[1:][self.bounds[1:] > 0] - 1
        edge[tails] = inside[tails]
        self.ends = np.flatnonzero(edge) + 1
        self.first = np.searchsorted(self.begins, self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands.

        Prefix sums of a polynomial over the bytes give each word's sum as one
        difference; dividing by the power at its first byte makes it independent
        of the position.
        """
        codes, size = self.rule.codes, len(self.data)
        sums = np.zeros(size + 1, dtype=np.uint64)
        shifts = _powers(pow(_BASE, _PIECE, 1 << 64), size // _PIECE + 1)
        backs = _powers(pow(_BASE, -_PIECE, 1 << 64), size // _PIECE + 1)
        for piece, low in enumerate(range(0, size, _PIECE)):
            high = min(size, low + _PIECE)
            part = np.cumsum(np.take(codes, self.data[low:high], mode="clip") * _UP[: high - low], dtype=np.uint64)
            sums[low + 1: high + 1] = part * shifts[piece] + sums[low]
        value = sums[self.ends] - sums[self.begins]
        value *= _DOWN[self.begins % _PIECE] * backs[self.begins // _PIECE]
        return mix(value ^ (self.ends - self.begins).astype(np.uint64))


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    value = value ^ (value >> np.uint64(32))
    value = value * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rolling polynomial hash of every ``width`` consecutive words (ignoring text borders)."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        total *= _WINDOW_BASE
        total += hashes[offset: offset + count]
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Word positions at which a window of ``width`` words fits into its text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts)


def covered(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    steps = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
