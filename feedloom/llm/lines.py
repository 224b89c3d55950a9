"""Passages that a document repeats from an earlier one, line by line.

Every shortest run of lines that is long enough to be deleted points to the
first document that holds it, which pairs each document with the earlier ones it
overlaps. The lines of a pair are aligned by patience diff, and aligned blocks
are deleted from the later document, as are blocks that stand elsewhere in the
earlier one. The first holder of a run always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import stored
from feedloom.llm.textbytes import PrefixHash
from feedloom.session import ship_package

#: Characters in a common block from which on it is deleted.
BLOCK = 50


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of pairs, sorted by the first, whose second rises too (patience sorting)."""
    tops, at, before = [], [], []
    for k, (_, second) in enumerate(pairs):
        pile = bisect_left(tops, second)
        before.append(at[pile - 1] if pile else None)
        tops[pile:pile + 1] = [second]
        at[pile:pile + 1] = [k]
    out, k = [], at[-1] if at else None
    while k is not None:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def patience_diff(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines of ``a`` and ``b``, rising in both.

    Lines that are unique in both sequences anchor the alignment; between
    anchors, and from both ends inwards, the same is done again.
    """
    matched, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        low_a, high_a, low_b, high_b = todo.pop()
        while low_a < high_a and low_b < high_b and a[low_a] == b[low_b]:
            matched.append((low_a, low_b))
            low_a, low_b = low_a + 1, low_b + 1
        while low_a < high_a and low_b < high_b and a[high_a - 1] == b[high_b - 1]:
            high_a, high_b = high_a - 1, high_b - 1
            matched.append((high_a, high_b))
        if low_a == high_a or low_b == high_b:
            continue
        in_a, in_b = Counter(a[low_a:high_a]), Counter(b[low_b:high_b])
        place = {x: k for k, x in enumerate(b[low_b:high_b], low_b) if in_b[x] == 1}
        anchors = _longest_rising([(k, place[x]) for k, x in enumerate(a[low_a:high_a], low_a) if in_a[x] == 1 and x in place])
        matched += anchors
        if anchors:
            edges = [(low_a - 1, low_b - 1), *anchors, (high_a, high_b)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(matched)


def block_runs(lines: np.ndarray, sizes: np.ndarray, first: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest runs of lines with ``block`` characters, one from each line on and one up to each line.

    ``first`` has the first line of each document, and one past the last. Of two
    documents' common blocks of that size, every line is in a run that both hold.
    """
    reach, at = np.r_[0, np.cumsum(sizes)], np.arange(len(lines))
    low, high = (np.repeat(x, np.diff(first)) for x in (first[:-1], first[1:]))
    end = np.maximum(np.searchsorted(reach, reach[:-1] + block), at + 1)
    start = np.minimum(np.searchsorted(reach, reach[1:] - block, "right") - 1, at)
    onward, back = end <= high, start >= low
    start, end = np.r_[at[onward], start[back]], np.r_[end[onward], at[back] + 1]
    return start, end, PrefixHash(np.ascontiguousarray(lines, np.int64).view(np.uint8)).of(8 * start, 8 * end)


def common_blocks(later: list[int], sizes: list[int], earlier: list[int], block: int = BLOCK) -> list[int]:
    """Positions in ``later`` of all blocks with at least ``block`` characters that ``earlier`` holds too.

    The alignment finds those in the same order. Lines it leaves may be in
    others, which moved or stand more than once: these match any occurrence.
    """
    out, run, last = set(), [], None
    for pair in [*patience_diff(later, earlier), None]:
        if last is not None and (pair is None or pair != (last[0] + 1, last[1] + 1)):
            if sum(sizes[k] for k in run) >= block:
                out.update(run)
            run = []
        if pair is not None:
            run.append(pair[0])
        last = pair
    held = set(earlier)
    if any(x in held and k not in out for k, x in enumerate(later)):
        # A line that only the earlier document holds ends a run there, and no run with it matches.
        known = dict(zip(later, sizes))
        start, end, own = block_runs(np.array(later), np.array(sizes), np.array([0, len(later)]), block)
        theirs = block_runs(np.array(earlier), np.array([known.get(x, block) for x in earlier]), np.array([0, len(earlier)]), block)[2]
        for k in np.flatnonzero(np.isin(own, theirs)):
            out.update(range(start[k], end[k]))
    return sorted(out)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """``id_col`` and ``lines``, the line numbers (from 0) that repeat an earlier document, where there are any.

    The order of documents is that of their ids, which must be unique and not null.
    """
    ship_package(docs.sparkSession)
    lines = F.transform(F.split(text_col, "\n", -1), lambda x: F.trim(F.translate(x, "\r\t", "  ")))
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), lines.alias("lines"))
    # Four steps read the hashes; stored once, texts need not be split again.
    hashed = stored(rows.select("id", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", F.length).alias("sizes")))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, sizes = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            first = np.r_[0, np.cumsum(batch.column(1).value_lengths().to_numpy())]
            start, _, run = block_runs(own, sizes, first, block)
            of = np.searchsorted(first, start, "right") - 1
            # A document's equal runs, such as a long line from both of its ends, count once.
            order = np.lexsort((run, of))
            of, run = of[order], run[order]
            once = np.r_[True, (of[1:] != of[:-1]) | (run[1:] != run[:-1])][:len(run)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of[once])), pa.array(run[once].view(np.int64))], ["id", "run"])

    kind = rows.schema["id"].dataType.simpleString()
    runs = hashed.mapInArrow(find_runs, f"id {kind}, run long")
    first = runs.groupBy("run").agg(F.min("id").alias("earlier"), F.max("id").alias("last")).where("earlier < last").drop("last")
    pairs = runs.join(first, "run").where("earlier < id").select(F.col("id").alias("later"), "earlier").distinct()
    sided = pairs.join(hashed, F.col("later") == F.col("id")).select("later", "earlier", F.col("hashes").alias("own"), "sizes")
    sided = sided.join(hashed.select("id", "hashes"), F.col("earlier") == F.col("id")).select("later", "own", "sizes", "hashes")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [common_blocks(*(c[k].as_py() for c in batch.columns[1:]), block) for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["id", "lines"])

    aligned = sided.mapInArrow(align, f"id {kind}, lines array<int>").where(F.size("lines") > 0)
    # One document's line numbers, once for each document it overlaps.
    return aligned.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines")).withColumnRenamed("id", id_col)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """``id_col``, the cleaned ``text``, ``n_lines`` before cleaning and ``n_removed`` for every document.

    Null texts stay null and have no lines; a text whose lines all go becomes empty.
    """
    found = repeated_lines(docs, id_col, text_col, block).select(F.col(id_col).alias("of"), "lines")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(found, F.col("id") == F.col("of"), "left").select("id", "text", "lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts.append(0 if text is None else text.count("\n") + 1)
                removed.append(len(gone or ()))
                if gone:
                    skip = set(gone)
                    text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in skip)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["id", "text", "n_lines", "n_removed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string, n_lines long, n_removed long").withColumnRenamed("id", id_col)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages it shares, line by line, with earlier ones."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
