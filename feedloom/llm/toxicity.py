"""Toxic spans by a linear-chain conditional random field.

The field tags every word of a text as toxic or not, from hashed features of
the word and its beginnings and from its neighbours' tags. Forward-backward
marginals give each word's probability; a document's score and its offending
offsets follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.samples import balanced_sample, is_held_out
from feedloom.llm.textbytes import ALPHANUMERIC, LOWER, PrefixHash, Texts, Words, as_texts, joined, run_hashes, spans_to_indices, steps, words
from feedloom.session import ship_package

#: Buckets for hashed word features.
BUCKETS = 1 << 18
#: Bytes from a word's start that make a feature, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: Words in a row of the grid that sequences are worked on in; longer texts go on in the next row.
ROW_WORDS = 32
#: Labelled texts the field is fitted on, toxic and clean each.
SAMPLE_TEXTS = 1000
#: A document is called toxic from this score on.
TOXIC_FROM = 0.7


def word_features(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words of lower-cased texts and, for each, the buckets of its features."""
    data = LOWER[texts.data]
    found, hashes = words(Texts(data, texts.offsets), ALPHANUMERIC), PrefixHash(data)
    spans = [hashes.of(found.start, found.end) ^ np.uint64(1)]
    spans += [hashes.of(found.start, np.minimum(found.start + n, found.end)) for n in BEGINNINGS]
    return found, np.stack([(h >> np.uint64(46)).astype(np.int32) for h in spans])


@dataclass
class ToxicityModel:
    #: Weight of each feature for the toxic tag; the other tag's weights are zero.
    weights: np.ndarray
    bias: float
    #: Score of moving from one tag to the next.
    moves: np.ndarray
    #: Intercept and weights of the highest marginal and the logarithm of their sum.
    document: np.ndarray

    def marginals(self, found: Words, features: np.ndarray) -> np.ndarray:
        """Probability of the toxic tag for each word."""
        emission = self.weights[features].sum(0) + self.bias
        cells, grid, first = sequences(found)
        return forward_backward(np.where(grid < 0, 0, emission[grid]) if len(emission) else np.zeros(grid.shape), grid >= 0, self.moves, first)[0][cells]

    def scores(self, found: Words, marginals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(document_evidence(found, marginals) @ self.document)))


def sequences(found: Words) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """Lay out each text's words in rows: every word's cell, the grid of word indices (-1: none), and each text's first row and one past the last."""
    first = np.r_[0, np.cumsum(-(-np.diff(found.first) // ROW_WORDS))]
    place = np.arange(len(found.start)) - found.first[found.text]
    cells = (first[found.text] + place // ROW_WORDS, place % ROW_WORDS)
    grid = np.full((int(first[-1]), ROW_WORDS), -1)
    grid[cells] = np.arange(len(found.start))
    return cells, grid, first


def _messages(here: np.ndarray, real: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each row from the rows of its text before it, and from those after it."""
    n, length = real.shape
    before, after = np.ones((n, 2)), np.ones((n, 2))
    rows = np.diff(first)
    place = np.arange(n) - np.repeat(first[:-1], rows)
    left = np.repeat(first[1:], rows) - 1 - np.arange(n)
    long = np.flatnonzero(place + left)
    if not len(long):
        return before, after
    # Each row as one move from the tag before it to its last tag; a text's first row has no tag before it.
    whole = np.where(place[long, None, None] > 0, step, np.ones((2, 2))) * here[long, 0][:, None, :]
    for t in range(1, length):
        whole = np.where(real[long, t, None, None], (whole @ step) * here[long, t][:, None, :], whole)
        whole /= whole.sum((1, 2), keepdims=True)
    place, left = place[long], left[long]
    ahead, back, reach = whole.copy(), whole.copy(), 1
    while reach <= place.max():  # moves over twice as many rows each time
        to, of = np.flatnonzero(place >= reach), np.flatnonzero(left >= reach)
        ahead[to] = ahead[to - reach] @ ahead[to]
        back[of] = back[of] @ back[of + reach]
        ahead /= ahead.sum((1, 2), keepdims=True)
        back /= back.sum((1, 2), keepdims=True)
        reach *= 2
    to, of = np.flatnonzero(place), np.flatnonzero(left)
    before[long[to]] = ahead[to - 1].sum(1) @ step
    after[long[of]] = back[of + 1].sum(2)
    return before / before.sum(1, keepdims=True), after / after.sum(1, keepdims=True)


def forward_backward(emission: np.ndarray, real: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic marginals of all sequences at once, and the expected number of each move.

    ``first`` has the first row of each sequence, and one past the last.
    """
    n, length = emission.shape
    here = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], -1)
    step = np.exp(moves)
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    if length and n:
        before, back[-1] = _messages(here, real, step, first)
        ahead[0] = before * here[:, 0]
        ahead[0] /= ahead[0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[t - 1] @ step) * here[:, t]
        ahead[t] = np.where(real[:, t, None], now / now.sum(1, keepdims=True), ahead[t - 1])
    for t in range(length - 2, -1, -1):
        now = (back[t + 1] * here[:, t + 1]) @ step.T
        back[t] = np.where(real[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
    both = ahead * back
    share = both[..., 1] / both.sum(-1)
    pair = ahead[:-1, :, :, None] * step * (back[1:] * here.transpose(1, 0, 2)[1:])[:, :, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    on = continued(first)
    across = ahead[-1, on - 1, :, None] * step * (back[0, on] * here[on, 0])[:, None, :]
    across /= across.sum((1, 2), keepdims=True)
    return share.T, (pair * real.T[1:, :, None, None]).sum((0, 1)) + across.sum(0)


def continued(first: np.ndarray) -> np.ndarray:
    """Rows that go on with the sequence of the row before."""
    return np.setdiff1d(np.arange(first[-1]), first)


def document_evidence(found: Words, marginals: np.ndarray) -> np.ndarray:
    """1, the highest marginal and the logarithm of one plus their sum, for each text."""
    total = np.diff(np.r_[0.0, np.cumsum(marginals)][found.first])
    highest, filled = np.zeros(len(total)), np.flatnonzero(np.diff(found.first))
    if len(filled):
        highest[filled] = np.maximum.reduceat(marginals, found.first[filled])
    return np.stack([np.ones(len(total)), highest, np.log1p(np.maximum(total, 0))], 1)


def label_words(found: Words, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tag words of toxic texts by features that are far commoner there than in clean texts.

    Each feature is counted once a text, and only where its word stands between
    neighbours not seen before: passages and texts that were copied count once.
    """
    word = np.r_[np.uint64(0), features[0].astype(np.uint64), np.uint64(0)]
    _, fresh = np.unique(run_hashes(word, 3), return_index=True)
    tagged = np.zeros(len(found.start), bool)
    n = [max(int((toxic == label).sum()), 1) for label in (False, True)]
    for row in features:
        once = np.unique(found.text[fresh].astype(np.int64) * BUCKETS + row[fresh])
        text, bucket = once // BUCKETS, once % BUCKETS
        clean, bad = (np.bincount(bucket[toxic[text] == label], minlength=BUCKETS) for label in (False, True))
        share = n[1] / sum(n)
        surprise = 2 * (bad * np.log(np.maximum(bad, 1) / (share * np.maximum(bad + clean, 1))))
        tagged |= ((bad / n[1] > 10 * (clean + 0.5) / n[0]) & (surprise > 20))[row]
    return tagged & toxic[found.text]


def fit_toxicity(texts: list[str | None], toxic: list[bool], rounds: int = 6) -> ToxicityModel:
    """Fit the field on words labelled by :func:`label_words`, then the document score on held-back texts."""
    labels = np.array(toxic, bool)
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    parts = [word_features(as_texts(b.column(0))) for b in steps(iter([batch]), "text")]
    found, features = joined([p[0] for p in parts]), np.concatenate([p[1] for p in parts], 1)
    tags = label_words(found, features, labels)
    _, grid, first = sequences(found)
    rng = np.random.default_rng(3)
    model = ToxicityModel(np.zeros(BUCKETS), -2.0, np.zeros((2, 2)), np.zeros(3))
    squares, bias_square, move_square = np.full(BUCKETS, 1e-3), 1e-3, np.full((2, 2), 1e-3)
    for _ in range(rounds):
        for chosen in np.array_split(rng.permutation(len(first) - 1), max(1, len(grid) // 4000)):
            count = np.diff(first)[chosen]
            rows, starts = spans_to_indices(first[chosen], count), np.r_[0, np.cumsum(count)]
            if not len(rows):
                continue
            cells, real = grid[rows], grid[rows] >= 0
            used = cells[real]
            own = features[:, used]
            emission = np.zeros(cells.shape)
            emission[real] = model.weights[own].sum(0) + model.bias
            likely, moved = forward_backward(emission, real, model.moves, starts)
            tag = np.zeros(cells.shape, int)
            tag[real] = tags[used]
            seen = np.zeros((2, 2))
            np.add.at(seen, (tag[:, :-1][real[:, 1:]], tag[:, 1:][real[:, 1:]]), 1)
            on = continued(starts)
            np.add.at(seen, (tag[on - 1, -1], tag[on, 0]), 1)
            error = (tag - likely)[real]
            slope = sum(np.bincount(row, error, BUCKETS) for row in own) - 1e-2 * model.weights
            squares += slope**2
            model.weights += 0.5 * slope / np.sqrt(squares)
            bias_square += error.sum() ** 2
            model.bias += 0.5 * error.sum() / np.sqrt(bias_square)
            slope = seen - moved - 1e-2 * model.moves
            move_square += slope**2
            model.moves += 0.2 * slope / np.sqrt(move_square)
    evidence = np.concatenate([document_evidence(own, model.marginals(own, buckets)) for own, buckets in parts])
    for _ in range(25):  # Newton steps, lightly held back
        p = 1 / (1 + np.exp(-(evidence @ model.document)))
        slope = evidence.T @ (labels - p) - 0.05 * model.document
        model.document += np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + 0.05 * np.eye(3), slope)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel | None:
    """Fit on a balanced sample of labelled documents that are not held out; None if there are none."""
    known = labels.where(~is_held_out() & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    chosen = balanced_sample(known, "toxic", sample_texts)
    # About 2 * sample_texts ids, whatever the corpus.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return fit_toxicity([r.text for r in found], [r.toxic for r in found]) if found else None


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``toxic_spans`` for every whole text.

    Spans are the character offsets of words that are toxic rather than not.
    Null and empty texts get the score of a text without any evidence.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in steps(batches, "text"):
            texts = as_texts(batch.column(1))
            found, features = word_features(texts)
            marginals = model.marginals(found, features)
            toxic = np.flatnonzero(marginals >= 0.5)
            characters = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
            base = characters[texts.offsets[found.text[toxic]]]
            spans = pa.StructArray.from_arrays([pa.array((characters[at[toxic]] - base).astype(np.int32)) for at in (found.start, found.end)], ["start", "end"])
            first = np.searchsorted(found.text[toxic], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(found, marginals)), pa.ListArray.from_arrays(first, spans)], ["id", "score", "toxic_spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, toxic_spans array<struct<start:int,end:int>>").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending offsets of every document, from its text alone."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels)
    if model is None:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"), F.expr("cast(array() AS array<struct<start:int,end:int>>)").alias("toxic_spans"))
    else:
        scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans")
