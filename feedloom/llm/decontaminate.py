"""Benchmark passages in training documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document
contains a window only if it contains the window's rarest word, so that word,
counted over all documents, is the only one joined on. The distance from it to
both ends of the document bounds where the window can lie, and the words there
are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.textbytes import ALPHANUMERIC, LOWER, PrefixHash, Texts, Words, as_texts, spans_to_indices, steps, words
from feedloom.session import ship_package

#: Words in a window; an item of fewer words is one window.
WINDOW = 10
#: Benchmark text that is sent to all tasks at once. A larger benchmark is matched in several such blocks.
BLOCK_BYTES = 16 << 20


def hashed_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of lower-cased texts (digits, letters, any non-ASCII character) and their hashes."""
    texts = as_texts(column)
    data = LOWER[texts.data]
    found = words(Texts(data, texts.offsets), ALPHANUMERIC)
    return found, PrefixHash(data).of(found.start, found.end)


@dataclass
class Windows:
    """Distinct windows, sorted by the hash of their rarest word."""

    rarest: np.ndarray
    #: Position of the rarest word in its window.
    offset: np.ndarray
    size: np.ndarray
    #: Word hashes of each window, padded with zeros.
    words: np.ndarray
    #: Items that hold each window.
    items: list[list[str]]


def cut_windows(texts: list[str | None], ids: list[str | None], counts: dict[int, int], size: int = WINDOW) -> Windows:
    """All windows of the items; ``counts`` tells how often each word occurs in the documents."""
    found, hashes = hashed_words(pa.array(texts, pa.string()))
    held: dict[tuple, set] = {}
    for item, a, b in zip(ids, found.first[:-1], found.first[1:]):
        own = hashes[a:b].tolist()
        for k in range(max(1, len(own) - size + 1) if own else 0):
            held.setdefault(tuple(own[k:k + size]), set()).update([] if item is None else [item])
    keys = list(held)
    places = [min(range(len(k)), key=lambda i: (counts.get(k[i], 0), k[i])) for k in keys]
    order = sorted(range(len(keys)), key=lambda k: keys[k][places[k]])
    table = np.zeros((len(keys), size), np.uint64)
    for row, k in enumerate(order):
        table[row, :len(keys[k])] = keys[k]
    return Windows(
        np.array([keys[k][places[k]] for k in order], np.uint64), np.array([places[k] for k in order], np.int64),
        np.array([len(keys[k]) for k in order], np.int64), table, [sorted(held[keys[k]]) for k in order],
    )


def find_windows(found: Words, hashes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence of a window."""
    maybe = np.zeros(1 << 16, bool)
    maybe[windows.rarest >> np.uint64(48)] = True
    at = np.flatnonzero(maybe[hashes >> np.uint64(48)])
    low, high = (np.searchsorted(windows.rarest, hashes[at], side) for side in ("left", "right"))
    window = spans_to_indices(low, high - low)
    start = np.repeat(at, high - low) - windows.offset[window]
    text = np.repeat(found.text[at], high - low)
    inside = (start >= found.first[text]) & (start + windows.size[window] <= found.first[text + 1])
    start, window = start[inside], window[inside]
    for k in range(windows.words.shape[1]):
        longer = windows.size[window] > k
        same = ~longer | (hashes[np.minimum(start + k, len(hashes) - 1)] == windows.words[window, k])
        start, window = start[same], window[same]
    return start, window


def word_counts(docs: DataFrame, wanted: np.ndarray, text_col: str) -> dict[int, int]:
    """How often each of the wanted words (sorted hashes) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = shared.value, np.zeros(len(shared.value), np.int64)
        maybe = np.zeros(1 << 16, bool)
        maybe[wanted >> np.uint64(48)] = True
        for batch in steps(batches, "text"):
            hashes = hashed_words(batch.column(0))[1]
            hashes = hashes[maybe[hashes >> np.uint64(48)]]
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(wanted[r.word]): r.n for r in counted.collect()}


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where documents repeat benchmark items.

    Returns one row per document: ``id_col``, ``n_words``, ``hits`` (word
    positions from ``start`` up to ``end``, possibly overlapping) and ``items``
    (ids, as strings, of items with a window in the document). Null and empty
    texts have no words. Items without an id mark hits but can't be named.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() AS array<struct<start:int,end:int>>)").alias("hits"), F.expr("cast(array() AS array<string>)").alias("items"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // block_bytes
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = [r.text for r in held]
        wanted = np.unique(hashed_words(pa.array(texts, pa.string()))[1])
        counts = word_counts(docs, wanted, text_col) if len(wanted) else {}
        last = block == blocks - 1
        rows = rows.mapInArrow(_matcher(spark, cut_windows(texts, [r.item for r in held], counts), last), f"id {kind}, " + "text string, " * (not last) + "n_words long, hits array<struct<start:int,end:int>>, items array<string>")
    return rows.select(F.col("id").alias(id_col), "n_words", "hits", F.array_sort(F.array_distinct("items")).alias("items"))


def _matcher(spark: SparkSession, windows: Windows, last: bool):
    shared = spark.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in steps(batches, "text"):
            found, hashes = hashed_words(batch.column(1))
            start, window = find_windows(found, hashes, windows)
            text = found.text[start]
            hits, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for t, s, w in zip(text.tolist(), (start - found.first[text]).tolist(), window.tolist()):
                hits[t].append({"start": s, "end": s + int(windows.size[w])})
                items[t].extend(windows.items[w])
            items = [list(dict.fromkeys(i)) for i in items]
            out = [batch.column(0), pa.array(np.diff(found.first)), pa.array(hits, batch.column(3).type), pa.array(items, pa.list_(pa.string()))]
            names = ["id", "n_words", "hits", "items"]
            if not last:
                out.insert(1, batch.column(1))
                names.insert(1, "text")
            yield pa.RecordBatch.from_arrays(out, names)

    return run


def covered(spans: str) -> Column:
    """Positions covered by an array of spans, each counted once."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(F.greatest(seen["upto"], s["end"]).alias("upto"), (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["upto"], s["start"]))).alias("n")),
        lambda seen: seen["n"],
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat benchmark items, and which items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", covered("hits").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
