"""Vectorised work on the bytes of many texts at once, inside Spark tasks.

Texts of an Arrow batch lie end to end in one buffer. Words, shingles and
substrings are spans of that buffer; prefix sums of a polynomial hash give the
hash of any span without touching its bytes again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one step; a longer text is a step of its own.
STEP_BYTES = 2 << 20

_rng = np.random.default_rng(20260101)
_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_PLACE = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the given inclusive ranges."""
    member = np.zeros(256, bool)
    for low, high in ranges:
        member[low:high + 1] = True
    return member


#: Anything but ASCII white space.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and every non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX[0]
    h ^= h >> np.uint64(33)
    h *= _MIX[1]
    return h ^ (h >> np.uint64(33))


class _Powers:
    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, STEP_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


class PrefixHash:
    """Hashes of arbitrary substrings of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * _UP.upto(len(data)), dtype=np.uint64, out=self.sums[1:])
        self.down = _DOWN.upto(len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


    def rolling(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position on, as :meth:`of` gives it."""
        if len(self.sums) <= size:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size] + np.uint64(size))


@dataclass
class Texts:
    """Texts end to end: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def as_texts(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(held, at - at[0])


def steps(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``STEP_BYTES`` of text, or of one row."""
    for batch in batches:
        at = as_texts(batch.column(batch.schema.get_field_index(column))).offsets
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + STEP_BYTES, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words in order of occurrence, as spans of the buffer they came from."""

    start: np.ndarray
    end: np.ndarray
    #: Index of each word's text.
    text: np.ndarray
    #: First word of each text, and one past the last.
    first: np.ndarray


def words(texts: Texts, members: np.ndarray) -> Words:
    """Maximal runs of bytes in ``members`` within each text."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = members[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    first = np.searchsorted(start, texts.offsets)
    return Words(start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def joined(parts: list[Words]) -> Words:
    """Words of several buffers, one after the other; spans stay those of their own buffer."""
    texts = np.cumsum([0] + [len(p.first) - 1 for p in parts])
    counts = np.concatenate([np.diff(p.first) for p in parts])
    return Words(*(np.concatenate([getattr(p, x) for p in parts]) for x in ("start", "end")), np.concatenate([p.text + n for p, n in zip(parts, texts)]), np.r_[0, np.cumsum(counts)])


def run_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive items, in order; empty if there are fewer."""
    n = len(items) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += mix(items[k:k + n] + _PLACE[k]) * _PLACE[k]
    return mix(total)


def spans_to_indices(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices covered by spans, span after span."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return np.arange(total) + shift
