"""What steps of a job share: stored intermediate tables, and a filter for tokens that occur in more than one place."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import shared_path

#: 64-bit words of the filter that all tasks get, at most: 32 MB, whatever the corpus. With one word for each shared token or
#: more it is sharp; a fuller filter also lets through tokens that are not shared, and never misses one that is.
FILTER_WORDS = 1 << 22
#: Bits of a token that choose its four bits in a word.
_SHIFTS = (22, 28, 34, 40)


def stored(table: DataFrame) -> DataFrame:
    """The table, written as Parquet to the shared folder and read back: computed once, and safe from lost executors."""
    path = shared_path(table.sparkSession, "tables", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _bits(tokens: np.ndarray) -> np.ndarray:
    out = np.zeros(len(tokens), np.uint64)
    for shift in _SHIFTS:
        out |= np.uint64(1) << ((tokens >> np.uint64(shift)) & np.uint64(63))
    return out


def _bits_column(token: Column) -> Column:
    out = F.lit(0).cast("long")
    for shift in _SHIFTS:
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(token, shift).bitwiseAND(F.lit(63)).cast("int")))
    return out


class SharedTokens:
    """A filter of fixed size that knows every token held by more than one group."""

    def __init__(self, holders: DataFrame, filter_words: int = FILTER_WORDS):
        """``holders`` has a row ``token``, ``held_by`` for each token of each group."""
        shared = holders.groupBy("token").agg(F.min("held_by").alias("low"), F.max("held_by").alias("high")).where("low < high")
        place = F.col("token").bitwiseAND(F.lit(filter_words - 1))
        found = shared.groupBy(place.alias("place")).agg(F.bit_or(_bits_column(F.col("token"))).alias("bits")).toArrow()
        # Fewer words do for fewer tokens: the lower half of a place is its place in a table half the size.
        words = min(filter_words, 1 << max(6, len(found).bit_length()))
        self.table = np.zeros(words, np.int64)
        np.bitwise_or.at(self.table, found["place"].to_numpy() & (words - 1), found["bits"].to_numpy())
        self.table = self.table.view(np.uint64)

    def shared(self, tokens: np.ndarray) -> np.ndarray:
        bits = _bits(tokens)
        return self.table[tokens & np.uint64(len(self.table) - 1)] & bits == bits
