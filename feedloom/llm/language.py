"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. One linear classifier per bit, over
hashed byte n-grams, predicts that bit of a text's codeword; the language
whose codeword costs the least, each bit weighted by how reliable its
classifier is, wins. A small lead over the runner-up marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.samples import balanced_sample, is_held_out
from feedloom.llm.textbytes import LOWER, Texts, as_texts, byte_set, steps
from feedloom.session import ship_package

#: Buckets for hashed n-grams.
BUCKETS = 4096
#: Texts that the classifiers are fitted on, all languages together.
SAMPLE_TEXTS = 3000
#: A lead in probability below which a text counts as ambiguous.
AMBIGUOUS_LEAD = 0.2

UNDETERMINED = "und"
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))


def ngram_profile(texts: Texts) -> np.ndarray:
    """Share of each hashed byte pair and triple in each text, square-rooted to unit length."""
    data = LOWER[texts.data].astype(np.uint32)
    if len(data) < 3:
        data = np.r_[data, np.zeros(3 - len(data), np.uint32)]
    pairs = data[:-1] * np.uint32(256) + data[1:]
    triples = pairs[:-1] * np.uint32(256) + data[2:]
    hashed = [((x * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int16) for x in (pairs + np.uint32(1 << 25), triples)]
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for k, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        for size, grams in zip((2, 3), hashed):
            if b - a >= size:
                out[k] += np.bincount(grams[a:b - size + 1], minlength=BUCKETS)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` rows of +1 and -1, drawn so that the closest two rows lie as far apart as possible."""
    bits = max(7, int(np.ceil(10 * np.log2(max(n, 2)))))
    rng, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(300):
        code = rng.choice([-1.0, 1.0], (n, bits))
        if n > 1 and (np.abs(code.sum(0)) == n).any():
            continue  # a bit that is the same for all tells nothing
        apart = int(((bits - code @ code.T) / 2 + bits * np.eye(n)).min()) if n > 1 else bits
        if apart > widest:
            best, widest = code, apart
    return best if best is not None else rng.choice([-1.0, 1.0], (n, bits))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    #: How much each bit's classifier counts.
    trust: np.ndarray
    sharpness: float = 12.0

    def margins(self, profile: np.ndarray) -> np.ndarray:
        return profile @ self.weights + self.bias

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Of each language: its weighted loss over all bits, as a share."""
        loss = np.stack([np.logaddexp(0, -margins * row) @ self.trust for row in self.code], 1)
        likely = np.exp(-self.sharpness * (loss - loss.min(1, keepdims=True)))
        return likely / likely.sum(1, keepdims=True)


def fit_languages(texts: list[str], labels: list[str], rounds: int = 80) -> LanguageModel:
    """Fit one logistic classifier for each bit of the languages' codewords."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    x = np.concatenate([ngram_profile(as_texts(pa.array(texts[k:k + 200], pa.string()))) for k in range(0, len(texts), 200)])
    y = code[np.searchsorted(languages, labels)].astype(np.float32)
    w, b = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(rounds):  # gradient descent with momentum
        pull = y / (1 + np.exp(y * (x @ w + b))) / len(y)
        speed_w = 0.9 * speed_w + x.T @ pull - 1e-5 * w
        speed_b = 0.9 * speed_b + pull.sum(0)
        w, b = w + 8 * speed_w, b + 8 * speed_b
    right = ((x @ w + b) * y > 0).mean(0)
    trust = np.maximum(2 * right - 1, 0.01)
    return LanguageModel(languages, code, w, b, trust / trust.sum())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    Texts that are null or have no letter are ``und``, with a score of 0.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in steps(batches, "text"):
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                texts = as_texts(part.column(1))
                likely = model.probabilities(model.margins(ngram_profile(texts)))
                best, order = likely.argmax(1), np.sort(likely, 1)
                lead = order[:, -1] - order[:, -2] if likely.shape[1] > 1 else order[:, -1]
                letters = np.r_[0, np.cumsum(_LETTERS[texts.data])][texts.offsets]
                known = np.diff(letters) > 0
                for k in np.flatnonzero(~known):
                    known[k] = any(map(str.isalpha, part.column(1)[int(k)].as_py() or ""))
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, order[:, -1], 0.0), pa.float64()),
                    pa.array(~known | (lead < AMBIGUOUS_LEAD)),
                ], ["id", "lang_pred", "score", "ambiguous"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)


def learn_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit on a balanced sample of the documents that are not held out; None if none has a language."""
    rows = docs.where(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    n = rows.select("lang").distinct().count()
    found = balanced_sample(rows, "lang", max(1, sample_texts // max(n, 1))).orderBy("doc_id").collect()
    return fit_languages([r.text for r in found], [r.lang for r in found]) if found else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from its text alone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs)
    if model is None:
        return docs.select("doc_id", is_held_out().alias("held_out"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
