"""Exact duplicate texts, found by progressively stronger keys.

Documents are grouped by length, then by length and a hash of their first
bytes, and only those whose group still has company have their full content
hashed. All steps are built-in expressions; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a text that the second key covers.
PREFIX_BYTES = 64
#: Bits of the filter that tells in a scan whether a text may have a twin: 2^20 rows of 64 bits, whatever the corpus.
FILTER_WORDS = 1 << 20


def _filter_row(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_WORDS))


def _filter_bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and the columns of ``carry``, expressions over ``docs``. Null
    counts as an empty text; rows that repeat an id count as copies of each other.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    length = F.octet_length(text)
    refined = F.xxhash64(length, F.substring(text, 1, PREFIX_BYTES))
    # Lengths that occur once need no further look; neither do prefixes that occur once at their length.
    shared = (
        docs.groupBy(length.alias("length"), refined.alias("key")).agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy(_filter_row(F.col("key")).alias("filter_row")).agg(F.bit_or(_filter_bit(F.col("key"))).alias("filter_bits"))
    )
    rows = docs.select(
        F.col(id_col).alias("__id"), text.alias("__text"), refined.alias("__key"),
        F.struct(F.lit(0).alias("__none"), *[c.alias(k) for k, c in (carry or {}).items()]).alias("__carry"),
    )
    # At most FILTER_WORDS rows of 16 bytes.
    rows = rows.join(F.broadcast(shared), _filter_row(F.col("__key")) == F.col("filter_row"), "left")
    survives = F.coalesce(F.col("filter_bits").bitwiseAND(_filter_bit(F.col("__key"))) != 0, F.lit(False))
    hashed = rows.select("__id", "__carry", F.when(survives, F.unhex(F.sha2("__text", 256))).alias("__hash"))
    groups = (
        hashed.where("__hash IS NOT NULL").groupBy(F.col("__hash").alias("__group"))
        .agg(F.max("__id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    )
    # Texts without a hash have no twin; a key of their own deals them out evenly.
    key = F.coalesce("__hash", F.xxhash64("__id").cast("string").cast("binary"))
    found = hashed.join(groups, key == F.col("__group"), "left")
    keep = F.coalesce("keep_id", "__id")
    return found.select(
        F.col("__id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("__id")).alias("kept"), *[F.col("__carry")[k].alias(k) for k in carry or {}],
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stands for all documents of the same text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return exact_duplicates(docs, carry={"text_sha256": digest})


#: The same result, for checking.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
