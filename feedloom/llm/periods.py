"""Runs of repeating words in texts, found by internal pattern matching.

A run is a stretch of words that repeats with some period and that no
neighbouring word extends. For every block of words on a dyadic grid, a wavelet
tree over the suffix array tells where that block occurs next. Inside a run, a
block no shorter than the period occurs in an arithmetic progression, so the
distance to its next occurrence is the candidate period. Ranks of all factors
of 2^k words then tell how far the candidate extends to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.textbytes import NON_SPACE, PrefixHash, Texts, Words, as_texts, spans_to_indices, steps, words
from feedloom.session import ship_package

#: A run has at least this many words, and at least this many times its period.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words in the shortest block. Runs of 24 words and a period of up to 8 always hold one that is repeated in them.
SHORTEST_BLOCK = 8


class Factors:
    """Ranks of the factors of 2^k items that start at each place, for all k, within each text.

    Two places of one text have equal ranks exactly if both factors are whole and equal.
    """

    def __init__(self, items: np.ndarray, text: np.ndarray):
        n = len(items)
        key = np.unique(items, return_inverse=True)[1] + text * np.int64(n + 1)
        order = np.argsort(key, kind="stable")
        rank = np.empty(n + 1, np.int32)
        rank[order] = _first_of_group(key[order])
        rank[n] = -1  # past the last word
        self.ranks, reach = [rank], 1
        end = np.r_[np.searchsorted(text, text, "right"), 0]
        shared = np.sort(order[_has_twin(rank[order])])
        while len(shared):
            ahead = shared + reach
            follows = np.where(ahead < end[shared], rank[np.minimum(ahead, n)], -1).astype(np.int64)
            key = rank[shared] * np.int64(n + 1) + follows + 1
            order = np.argsort(key, kind="stable")
            shared, key = shared[order], key[order]
            group = rank[shared]
            rank = rank.copy()
            rank[shared] = group + (_first_of_group(key) - _first_of_group(group))
            self.ranks.append(rank)
            shared, reach = np.sort(shared[_has_twin(key)]), 2 * reach

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal items from different places ``a`` and ``b`` of one text on."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.ranks) - 1, -1, -1):
            step = (self.ranks[k][a] == self.ranks[k][b]).astype(np.int64) << k
            a += step
            b += step
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal items that end just before different places ``a`` and ``b`` of one text."""
        a, b, start = a.copy(), b.copy(), a
        for k in range(len(self.ranks) - 1, -1, -1):
            p, q = a - (1 << k), b - (1 << k)
            step = ((p >= 0) & (q >= 0) & (self.ranks[k][np.maximum(p, -1)] == self.ranks[k][np.maximum(q, -1)])).astype(np.int64) << k
            a -= step
            b -= step
        return start - a


def _first_of_group(ordered: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, the first place with the same value."""
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0)) if len(ordered) else np.zeros(0, np.int64)


def _has_twin(ordered: np.ndarray) -> np.ndarray:
    """Which values of a sorted array occur more than once."""
    same = ordered[1:] == ordered[:-1]
    return np.r_[False, same][:len(ordered)] | np.r_[same, False][:len(ordered)]


class WaveletTree:
    """A permutation of 0..n-1, stored bit by bit, that finds the next larger value within any range of places."""

    def __init__(self, values: np.ndarray):
        self.size, self.zeros = len(values), []
        self.bits = max(1, int(self.size).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            self.zeros.append(np.r_[0, np.cumsum(low)])
            values = np.r_[values[low], values[~low]]

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Least value of places ``start`` to ``end`` that is at least ``least``; ``size`` where there is none."""
        a, b, before = start, end, np.zeros(len(start), np.int64)
        for level, zeros in enumerate(self.zeros):  # how many values there are smaller
            high = (least >> (self.bits - 1 - level)) & 1 == 1
            before += np.where(high, zeros[b] - zeros[a], 0)
            a, b = (np.where(high, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        found, left, value = before < end - start, before, np.zeros(len(start), np.int64)
        a, b = start, end
        for zeros in self.zeros:  # the value that comes after those
            low = zeros[b] - zeros[a]
            high = left >= low
            left = np.where(high, left - low, left)
            value = 2 * value + high
            a, b = (np.where(high, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        return np.where(found, value, self.size)


def blocks(longest: int) -> Iterator[tuple[int, int]]:
    """Lengths of blocks and the distance of their starts, for all periods up to a third of ``longest``.

    Each length is a third or a half more than the one before. A run whose period lies between those two
    holds a block of the grid and, one period on, the same block again.
    """
    length, covered = SHORTEST_BLOCK, 0
    while MIN_REPEATS * (covered + 1) <= longest:
        power = length & -length
        yield length, length if not covered else power if power < length else length // 2
        covered, length = length, length * 3 // 2 if power == length else length * 4 // 3


def repeating_runs(found: Words, items: np.ndarray) -> np.ndarray:
    """All runs as rows of first word, end and smallest period, in order; ``items`` has a number for each word's text."""
    nothing = np.zeros((0, 3), np.int64)
    longest = int(np.diff(found.first).max(initial=0))
    if longest < MIN_WORDS:
        return nothing
    factors = Factors(items, found.text)
    if len(factors.ranks) <= SHORTEST_BLOCK.bit_length() - 1:
        return nothing
    last, short = factors.ranks[-1][:-1], factors.ranks[SHORTEST_BLOCK.bit_length() - 1][:-1]
    order = np.argsort(last, kind="stable")
    # The suffix array of the places whose first words occur again in their text.
    suffixes = order[_has_twin(short[order])]
    if not len(suffixes):
        return nothing
    places = np.sort(suffixes)
    tree = WaveletTree(np.searchsorted(places, suffixes))
    shared = np.r_[-1, factors.common(suffixes[:-1], suffixes[1:])]
    rank = np.full(len(items), -1)
    rank[suffixes] = np.arange(len(suffixes))
    runs = [nothing]
    for length, apart in blocks(longest):
        start = np.arange(0, len(items), apart)
        start = start[rank[start] >= 0]
        groups = np.r_[np.flatnonzero(shared < length), len(suffixes)]
        group = np.searchsorted(groups, rank[start], "right")
        low, high = groups[group - 1], groups[group]
        start, low, high = (x[high - low > 1] for x in (start, low, high))
        after = tree.successor(low, high, np.searchsorted(places, start) + 1)
        start, after = start[after < tree.size], after[after < tree.size]
        period = places[after] - start
        start, period = start[period <= length], period[period <= length]
        first = start - factors.common_before(start, start + period)
        end = start + period + factors.common(start, start + period)
        long = end - first >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs.append(np.stack([first, end, period], 1)[long])
    every = np.unique(np.concatenate(runs), axis=0)
    # Multiples of a run's period give the same stretch.
    return every[np.r_[True, (every[1:, :2] != every[:-1, :2]).any(1)][:len(every)]]


def without_repeats(texts: Texts, found: Words, runs: np.ndarray) -> Texts:
    """Each text's words joined by one space, without those that any run holds after its first period."""
    change = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    first = np.searchsorted(kept, found.first)
    size = found.end[kept] - found.start[kept] + 1
    data = np.r_[texts.data, np.uint8(32)][spans_to_indices(found.start[kept], size)]
    ends = np.cumsum(size)
    data[ends - 1] = 32
    # No space after the last word of a text.
    filled = np.flatnonzero(np.diff(first))
    data = np.delete(data, ends[first[filled + 1] - 1] - 1)
    length = np.r_[0, ends][first[1:]] - np.r_[0, ends][first[:-1]]
    length[filled] -= 1
    return Texts(data, np.r_[0, np.cumsum(length)])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in steps(batches, "text"):
        texts = as_texts(batch.column(1))
        found = words(texts, NON_SPACE)
        runs = repeating_runs(found, PrefixHash(texts.data).of(found.start, found.end))
        text = found.text[runs[:, 0]]
        left = without_repeats(texts, found, runs)
        order = np.lexsort((runs[:, 2], runs[:, 0]))
        start, end, period = runs[order].T
        structs = pa.StructArray.from_arrays([pa.array(x) for x in (start - found.first[text[order]], end - start, period)], fields=list(kind))
        at = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
        collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(left.offsets.astype(np.int64)), pa.py_buffer(left.data)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(found.first)), pa.ListArray.from_arrays(at, structs), collapsed.cast(pa.string())], ["id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeating words in every whole text, and the text without the repeats.

    Returns ``id_col``, ``n_words``, ``runs`` (first word, length and smallest
    period in words, by first word, then period) and ``text``: the words joined
    by one space, each run cut to its first period. Words are separated by ASCII
    white space and compared as they are. Null and empty texts have no words, no
    runs and give an empty text. A task holds some 100 bytes for each word of the
    texts at hand: 2 MB of them, or one longer text.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_found, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string").withColumnRenamed("id", id_col)


def run_summary(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line for each result of :func:`collapse_runs`: its number of runs, the one repeated most often, and checksums.

    ``exponent_milli`` is how often that run holds its period, in thousandths;
    the earliest such run, then the one of the least period, stands for equals.
    """
    more = "b.length * a.period > a.length * b.period"
    best = F.expr(f"aggregate(runs, cast(null AS struct<start:long,length:long,period:long>), (a, b) -> if(a IS NULL OR {more}, b, a))")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return collapsed.withColumn("__best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "__best.start", "__best.length", "__best.period",
        F.expr("__best.length * 1000 div __best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
