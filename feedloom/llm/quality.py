"""Text quality by ridge regression on random Fourier features of document statistics.

A few statistics describe each text: how long it and its words are, how often
words repeat, how much of it is capitals, digits and symbols. Random Fourier
features make a linear model of them act like one with a Gaussian kernel. Each
task sums its part of the normal equations; the sums have one size whatever the
corpus. Isotonic calibration turns the fitted values into shares of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.samples import is_held_out
from feedloom.llm.textbytes import NON_SPACE, PrefixHash, Texts, as_texts, byte_set, steps, words
from feedloom.session import cut_lineage, ship_package

#: Random features, and how far apart (in standard deviations) texts count as alike.
FEATURES, WIDTH = 200, 3.0
#: Weight that holds the fit back, for each feature.
RIDGE = 0.1
#: Steps that fitted values are counted in for calibration.
BINS = 400
#: A document counts as good from this score on.
GOOD_FROM = 0.5

_CAPITAL, _SMALL, _DIGIT = byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A)), byte_set((0x30, 0x39))
_MARK = np.isin(np.arange(256), list(b".,;:'\"()?-"))
_SYMBOL = byte_set((0x21, 0x7E)) & ~_CAPITAL & ~_SMALL & ~_DIGIT & ~_MARK
STATISTICS = (
    "log_words", "word_bytes", "word_bytes_spread", "capitals", "digits", "marks", "symbols", "line_ends",
    "word_repeats_last", "distinct_words", "distinct_pairs", "commonest_word",
)


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct keys of each text, and how often its commonest one occurs."""
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][:len(keys)])
    most = np.zeros(n)
    np.maximum.at(most, text[first], np.diff(np.r_[first, len(keys)]))
    return np.bincount(text[first], minlength=n), most


def statistics(texts: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for texts without words."""
    n, found = len(texts), words(texts, NON_SPACE)
    count = np.diff(found.first)
    each = np.maximum(count, 1)
    size = (found.end - found.start).astype(float)
    total, squares = (np.bincount(found.text, x, n) / each for x in (size, size**2))
    hashes = PrefixHash(texts.data).of(found.start, found.end)
    same_text = found.text[1:] == found.text[:-1]
    repeats = np.bincount(found.text[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=n)
    distinct, most = _distinct(hashes, found.text, n)
    pairs = (hashes[1:] * np.uint64(3) + hashes[:-1])[same_text]
    distinct_pairs, _ = _distinct(pairs, found.text[1:][same_text], n)

    def share(members: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(members[texts.data])][texts.offsets]) / np.maximum(of, 1)

    letters = np.diff(np.r_[0, np.cumsum((_CAPITAL | _SMALL)[texts.data])][texts.offsets])
    columns = [
        np.log1p(count), total, np.sqrt(np.maximum(squares - total**2, 0)), share(_CAPITAL, letters), share(_DIGIT, each * np.maximum(total, 1)),
        share(_MARK, each), share(_SYMBOL, each), share(byte_set((0x0A, 0x0A)), each),
        repeats / each, distinct / each, distinct_pairs / np.maximum(count - 1, 1), most / each,
    ]
    return np.where(count[:, None] > 0, np.stack(columns, 1), 0.0)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``statistics`` (an array) of every whole text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = statistics(as_texts(batch.column(1)))
            rows = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["id", "statistics"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<double>").withColumnRenamed("id", id_col)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    #: Fitted values and the share of good texts there.
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, rows: np.ndarray) -> np.ndarray:
        standard = np.clip((rows - self.mean) / self.spread, -5, 5)
        return np.c_[np.sqrt(2 / FEATURES) * np.cos(standard @ self.directions + self.phases), np.ones(len(rows))]

    def fitted(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, -0.5, 1.5)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(rows), *self.steps)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``good / count``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for g, n in zip(good, count):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([g / n for g, n, _ in pools], [int(k) for *_, k in pools])


def learn_quality(described: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all labelled documents that are not held out; None if there are none.

    ``described`` has ``doc_id`` and ``statistics``; ``labels`` has ``doc_id`` and ``quality`` (1: good).
    """
    value = [F.col("statistics")[k] for k in range(len(STATISTICS))]
    spread = described.agg(*[F.avg(v) for v in value], *[F.stddev_pop(v) for v in value]).first()
    known = labels.where(~is_held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") == 1).cast("double").alias("good"))
    rows = cut_lineage(described.join(known, "doc_id").select("statistics", "good"))
    if rows.isEmpty():
        return None
    d, rng = len(STATISTICS), np.random.default_rng(11)
    directions, phases = rng.normal(0, 1 / WIDTH, (d, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
    model = QualityModel(np.array(spread[:d]), np.maximum(np.array(spread[d:]), 1e-9), directions, phases, np.zeros(FEATURES + 1), (np.zeros(1), np.zeros(1)))
    upper = np.triu_indices(FEATURES + 2)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = np.c_[model.features(_rows(batch.column(0))), batch.column(1).to_numpy()]
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total[upper]])], ["sums"])

    # One value for each pair of features, whatever the corpus.
    summed = rows.mapInArrow(equations, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("col")).toPandas()
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[tuple(u[summed["pos"]] for u in upper)] = summed["col"]
    total += np.triu(total, 1).T
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * np.diag([1.0] * FEATURES + [1e-9]), total[:-1, -1])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                step = np.rint((model.fitted(_rows(batch.column(0))) + 0.5) * BINS / 2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], ["step", "good"])

    counts = rows.mapInArrow(fitted, "step int, good double").groupBy("step").agg(F.sum("good").alias("good"), F.count("*").alias("n")).orderBy("step").toPandas()
    model.steps = (counts["step"].to_numpy() * 2 / BINS - 0.5, isotonic(counts["good"].to_numpy(), counts["n"].to_numpy()))
    return model


def score_quality(described: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: likelier good) from each document's statistics."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(_rows(batch.column(1))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = described.schema[id_col].dataType.simpleString()
    return described.select(id_col, "statistics").mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from its text alone; one half for all if no document is labelled."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    described = cut_lineage(document_statistics(docs))
    model = learn_quality(described, labels)
    scored = described.select("doc_id", F.lit(0.5).alias("score")) if model is None else score_quality(described, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
