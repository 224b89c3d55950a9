"""Long byte strings that occur more than once anywhere in a corpus.

A string repeats if two suffixes of texts agree in their first ``length``
bytes. Prefix sums of a polynomial hash compare such suffixes without reading
them. Sorting every suffix of a corpus would multiply its size, so suffixes
are first bracketed: among the shorter strings inside a window of ``length``
bytes, the one with the lowest hash is the window's anchor. Equal windows have
equal anchors, and neighbouring windows mostly share theirs:

1. runs of windows whose anchor occurs nowhere else hold no repeat;
2. runs whose whole stretch of bytes occurs elsewhere are repeats throughout;
3. only in the other runs, at the ends of repeated passages, are single
   suffixes hashed, sorted and matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import SharedTokens, stored
from feedloom.llm.textbytes import PrefixHash, Texts, as_texts, mix, spans_to_indices, steps
from feedloom.session import drop_unused_shuffles, ship_package

#: Bytes that two places must have in common.
REPEAT_BYTES = 200
#: Share of a window that its anchor covers.
ANCHOR_SHARE = 0.6

_LOW = np.uint64(0xFFFFFFFF)
#: 40 bits tell the holders of one token apart, and take up less of a shuffle than 64.
_SHORTER = np.uint64(24)
#: Tokens of which 48 bits agree may count as one in a filter, which then lets a few more through.
_TOKEN = np.uint64((1 << 48) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


@dataclass
class Runs:
    """Runs of neighbouring windows with the same anchor; ``end`` is past the last window's last byte."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    #: Two hashes of all bytes from start to end.
    stretch: np.ndarray
    check: np.ndarray


def window_runs(texts: Texts, length: int) -> Runs:
    size = max(1, int(length * ANCHOR_SHARE))
    hashes = PrefixHash(texts.data)
    short = hashes.rolling(size)
    # The leftmost of the lowest: its position takes up the lower half.
    lowest = sliding_minimum((short & ~_LOW) | np.arange(len(short), dtype=np.uint64), length - size + 1)
    count = np.diff(texts.offsets)
    windows = np.maximum(count - length + 1, 0)
    start = spans_to_indices(texts.offsets[:-1], windows)
    text = np.repeat(np.arange(len(texts)), windows)
    anchor = (lowest[start] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]) if len(start) else start
    last = np.r_[first[1:], len(start)][:len(first)] - 1
    a, b = start[first], start[last] + length
    middle = (a + b) // 2
    return Runs(text[first], a, b, short[anchor[first]], hashes.of(a, b), mix(hashes.of(a, middle) + np.uint64(3) * hashes.of(middle, b)))


def _filter(holders: DataFrame) -> Broadcast[SharedTokens]:
    """The filter of shared tokens, sent to all tasks; the large shuffle behind it is not needed any more."""
    found = SharedTokens(holders)
    drop_unused_shuffles(holders.sparkSession)
    return holders.sparkSession.sparkContext.broadcast(found)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def shared_anchors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES) -> Broadcast[SharedTokens]:
    """A filter for anchors that stand in more than one place; texts without any of them hold no repeat."""
    ship_package(docs.sparkSession)
    # Hashed in full: ids may differ in any of their bits.
    rows = docs.select(F.xxhash64(id_col).alias("id"), F.col(text_col).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            runs = window_runs(as_texts(batch.column(1)), length)
            ids = batch.column(0).to_numpy().view(np.uint64)
            offset = as_texts(batch.column(1)).offsets[runs.text]
            place = mix(ids[runs.text] * np.uint64(0x9E3779B97F4A7C15) + (runs.start - offset).astype(np.uint64)) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays([_longs(runs.anchor & _TOKEN), _longs(place)], ["token", "held_by"])

    return _filter(rows.mapInArrow(anchors, "token long, held_by long"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES, repeated: Broadcast[SharedTokens] | None = None) -> DataFrame:
    """Stretches of texts' UTF-8 bytes covered by repeated strings: ``id_col``, ``start``, ``end``.

    A stretch lies within one text and may overlap others of the same text.
    Texts without a repeat, null and short ones included, have no row. Equal
    strings count as repeats within one text too, even where they overlap.
    ``repeated`` saves a pass where :func:`shared_anchors` of the same texts is at hand.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    repeated = repeated or shared_anchors(docs, id_col, text_col, length)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            runs = window_runs(as_texts(batch.column(1)), length)
            kept = repeated.value.shared(runs.anchor & _TOKEN)
            yield pa.RecordBatch.from_arrays([_longs(runs.anchor[kept] & _TOKEN), _longs(runs.stretch[kept] >> _SHORTER)], ["token", "held_by"])

    # Anchors that stand in different stretches: there, parts of stretches may repeat.
    mixed = _filter(rows.mapInArrow(stretches, "token long, held_by long"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            texts = as_texts(batch.column(1))
            runs = window_runs(texts, length)
            kept = np.flatnonzero(repeated.value.shared(runs.anchor & _TOKEN))
            partly = mixed.value.shared(runs.anchor[kept] & _TOKEN)
            text, start, end = runs.text[kept], runs.start[kept], runs.end[kept]
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), pa.array(start - texts.offsets[text]), pa.array(end - texts.offsets[text]),
                _longs(runs.stretch[kept]), _longs(runs.check[kept]),
                pa.array([data[a:b] if p else None for a, b, p in zip(start.tolist(), end.tolist(), partly.tolist())], pa.binary()),
            ], ["id", "start", "end", "stretch", "check", "bytes"])

    found = rows.mapInArrow(candidates, f"id {kind}, start long, end long, stretch long, check long, bytes binary")
    # Bytes are needed once for each distinct stretch that may repeat in part.
    classes = found.where("bytes IS NOT NULL").groupBy("stretch", "check").agg(F.first("bytes").alias("bytes"))
    # Numbers given once, as the table is written, stand for both hashes: neighbours are alike, so shuffles compress them well.
    classes = stored(classes.select(F.monotonically_increasing_id().alias("class"), "*"))
    parts = classes.select("class", "stretch", "check").join(_repeated_parts(classes.select("class", "bytes"), length), "class").drop("class")
    found = found.drop("bytes")
    whole = found.groupBy("stretch", "check").count().where("count > 1").select("stretch", "check", F.lit(None).cast(parts.schema["parts"].dataType).alias("parts"))
    # Where a stretch repeats throughout, its parts add nothing.
    matched = found.join(whole.unionByName(parts), ["stretch", "check"])
    everything = F.array(F.struct(F.lit(0).cast("long").alias("from"), (F.col("end") - F.col("start")).alias("to")))
    return matched.select("id", "start", F.explode(F.coalesce("parts", everything)).alias("part")).select(
        F.col("id").alias(id_col), (F.col("start") + F.col("part.from")).alias("start"), (F.col("start") + F.col("part.to")).alias("end")
    )


def _repeated_parts(classes: DataFrame, length: int) -> DataFrame:
    """``parts`` of distinct stretches (``class``) that also occur in another one, as bytes ``from`` and ``to`` of the stretch."""
    def suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        texts = as_texts(batch.column(1))
        hashes = PrefixHash(texts.data)
        windows = np.diff(texts.offsets) - length + 1
        start, of = spans_to_indices(texts.offsets[:-1], windows), np.repeat(np.arange(len(texts)), windows)
        return hashes.rolling(length)[start], hashes.of(start, start + length // 2), of, start - texts.offsets[of]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "bytes"):
            token, _, of, _ = suffixes(batch)
            yield pa.RecordBatch.from_arrays([_longs(token & _TOKEN), batch.column(0).take(pa.array(of))], ["token", "held_by"])

    shared = _filter(classes.mapInArrow(tokens, "token long, held_by long"))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "bytes"):
            found = suffixes(batch)
            token, second, of, start = (x[shared.value.shared(found[0] & _TOKEN)] for x in found)
            yield pa.RecordBatch.from_arrays([_longs(token), _longs(second), batch.column(0).take(pa.array(of)), pa.array(start)], ["token", "second", "class", "from"])

    single = classes.mapInArrow(matches, "token long, second long, class long, from long")
    # The filter may let through a suffix that stands alone; this settles it. A stretch holds no string twice: equal
    # windows have their anchors at equal distances, so they lie in different runs.
    twice = single.groupBy("token", "second").count().where("count > 1").drop("count")
    # A stretch has at most as many windows as an anchor has places in one.
    windows = single.join(twice, ["token", "second"]).groupBy("class").agg(F.sort_array(F.collect_set("from")).alias("at"))
    first = F.array_except("at", F.transform("at", lambda x: x + 1))
    last = F.array_except("at", F.transform("at", lambda x: x - 1))
    return windows.select("class", F.zip_with(first, last, lambda a, b: F.struct(a.alias("from"), (b + length).alias("to"))).alias("parts"))


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches covered by spans; spans that touch become one."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.r_[True, start[1:] > reach[:-1]]
    return start[first], reach[np.r_[first[1:], True]]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """Texts without the bytes of repeated strings.

    Returns for every document ``id_col``, ``n_bytes``, ``removed`` (maximal
    stretches of bytes taken out) and ``kept`` (the other bytes, as binary: a
    cut may fall inside a character). Ids must be unique. Null counts as empty.
    """
    repeated = shared_anchors(docs, id_col, text_col, length)
    spans = repeated_spans(docs, id_col, text_col, length, repeated)
    # One text's spans: no more than it has bytes.
    gathered = spans.groupBy(F.col(id_col).alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def with_shared_anchors(wanted: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches, "text"):
                runs = window_runs(as_texts(batch.column(1)), length)
                some = np.zeros(len(batch), bool)
                some[runs.text[repeated.value.shared(runs.anchor & _TOKEN)]] = True
                yield batch.filter(pa.array(some == wanted))

        return texts.mapInArrow(pick, texts.schema)

    # Only texts that may hold a repeat are shuffled to meet their spans.
    rows = with_shared_anchors(True).join(gathered, F.col("id") == F.col("of"), "left").select("id", "text", "spans")
    rows = rows.union(with_shared_anchors(False).select("id", "text", F.lit(None).cast(rows.schema["spans"].dataType)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            texts = as_texts(batch.column(1))
            removed, kept = [], []
            for k, spans in enumerate(batch.column(2)):
                data = texts.data[texts.offsets[k]:texts.offsets[k + 1]]
                if not spans.is_valid:
                    removed.append([])
                    kept.append(data.tobytes())
                    continue
                start, end = merge_spans(*(spans.values.field(i).to_numpy() for i in (0, 1)))
                stays = np.ones(len(data), bool)
                stays[spans_to_indices(start, end - start)] = False
                removed.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
                kept.append(data[stays].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(texts.offsets)), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
