"""Byte-pair encoding and decoding of whole texts.

Each task splits its texts into words and encodes the words it has not met
yet together: the symbols of all of them lie in one flat array, every round
finds each word's lowest-ranked pair by binary search over the sorted pair
keys, and merges it wherever it occurs. Token ids are kept as little-endian
unsigned 32-bit integers in a binary column (``numpy.frombuffer(ids, "<u4")``).
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.textbytes import spans_to_indices, steps
from feedloom.session import ship_package

#: How byte-level vocabularies split a text before merging, given what stands for letters, numbers and white space in a set.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\p{White_Space}"}
#: Words whose encoding a Python worker remembers, over all its tasks, before it starts afresh.
REMEMBERED_WORDS = 300_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """A byte-level merge vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids, symbols = spec["model"]["vocab"], _byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(spelled) + 1
        pieces = [spelled.get(i, b"") for i in range(self.size)]
        self.piece_length = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for char, byte in symbols.items():
            self.of_byte[byte] = ids[char]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, by binary search; pairs that never merge rank last."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.merged))

    def encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and each word's number of ids."""
        spelled = [w.encode("utf-8", "surrogatepass") for w in found]
        symbols = self.of_byte[np.frombuffer(b"".join(spelled), np.uint8)]
        owner = np.repeat(np.arange(len(found)), [len(b) for b in spelled])
        none = len(self.merged)
        # The rank of each symbol's pair with the next one of its word.
        rank = np.full(len(symbols), none)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            count = np.diff(np.r_[first, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), count)
            ended = lowest == none
            done.append((owner[ended], symbols[ended]))
            chosen = (rank == lowest) & ~ended
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            if (chosen[1:] & chosen[:-1]).any():
                place = np.arange(len(symbols))
                run = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], place, 0))
                chosen &= (place - run) % 2 == 0
            at = np.flatnonzero(chosen)
            symbols[at] = self.merged[rank[at]]
            keep = ~ended
            keep[at + 1] = False
            # Only pairs that touch a merged symbol have a new rank.
            touched = chosen.copy()
            touched[:-1] |= chosen[1:]
            touched[:-2] |= chosen[2:] & ~keep[1:-1]
            symbols, owner, rank, touched = symbols[keep], owner[keep], rank[keep], touched[keep]
            at = np.flatnonzero(touched)
            rank[at] = none
            at = at[at < len(symbols) - 1]
            at = at[owner[at] == owner[at + 1]]
            rank[at] = self._ranks(symbols[at], symbols[at + 1])
        if not done:
            return symbols, np.zeros(len(found), np.int64)
        owners, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(found))

    def decode(self, ids: np.ndarray) -> bytes:
        ids = ids.astype(np.int64)
        return self.piece_bytes[spans_to_indices(self.piece_start[ids], self.piece_length[ids])].tobytes()


class Splitter:
    """Splits texts into words.

    Python's own matcher takes less than half the time of ``regex`` but knows no
    Unicode classes. It gets their characters up to U+FFFF spelled out, and
    texts with characters beyond are left to ``regex``.
    """

    def __init__(self):
        low = "".join(map(chr, range(0x10000)))
        spelled = {k: "".join(f"\\u{ord(m[0][0]):04x}-\\u{ord(m[0][-1]):04x}" for m in regex.finditer(f"{c}+", low)) for k, c in CLASSES.items()}
        self.low, self.any = re.compile(WORD_PATTERN.format(**spelled)), regex.compile(WORD_PATTERN.format(**CLASSES))

    def words(self, text: str) -> list[str]:
        # In UTF-16, only characters beyond U+FFFF take more than two bytes.
        only_low = text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return (self.low if only_low else self.any).findall(text)


class Encoder:
    """Encodes texts, remembering the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, Splitter()
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        # A word that is looked up for the first time gets the next number.
        self.known = defaultdict(count().__next__)
        for word in special:
            self.known[word]
        self.ids = np.array(list(special.values()), np.uint32)
        self.length = np.ones(len(special), np.int64)

    def _words(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not any(s in text for s in special):
            return self.split.words(text)
        parts = self.vocabulary.split_special.split(text)
        return [w for p in parts for w in ([p] if p in special else self.split.words(p))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        found = []
        for text in texts:
            words = self._words(text) if text else []
            found.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        if new := list(islice(self.known, len(self.length), None)):
            ids, length = self.vocabulary.encode_words(new)
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.length = np.concatenate([self.length, length])
        start = np.cumsum(self.length) - self.length
        out = []
        for at in found:
            out.append(self.ids[spans_to_indices(start[at], self.length[at])].astype("<u4").tobytes())
        return out


@lru_cache(maxsize=1)
def encoder_of(text: str) -> Encoder:
    """The encoder for a tokenizer file's text; a worker's next tasks find it, and the words it has met, again."""
    return Encoder(Vocabulary(text))


def _vocabulary(spark: SparkSession, tokenizer: str):
    """The tokenizer file's text, sent to every executor once (a few MB, whatever the corpus)."""
    with open(tokenizer, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids`` (binary, ``<u4``).

    Null and empty texts get no ids. Strings of special tokens in a text
    become those tokens, and none is added. Rows are neither dropped nor merged.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = _vocabulary(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoder.encode(batch.column(1).to_pylist()), pa.binary())], ["id", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of each row's token ids: ``id_col``, ``ids`` and ``text``.

    Special tokens are kept; bytes that are no UTF-8 become U+FFFD. Null ids give an empty text.
    """
    ship_package(encoded.sparkSession)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    shared = _vocabulary(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder_of(shared.value).vocabulary
        for batch in steps(batches, "ids"):
            texts = [vocabulary.decode(np.frombuffer(x or b"", "<u4")).decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
