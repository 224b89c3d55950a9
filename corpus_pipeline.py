"""From raw documents to token ids for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of the source tables. Stages are written as Parquet and read again, so
plans stay short and a lost executor costs part of one stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import bpe, decontaminate, jaccard, lines, toxicity
from feedloom.session import shared_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in the only column of ``rejected``."""
    gone = rejected.toDF("rejected_id")
    return docs.join(gone, docs["doc_id"] == gone["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from ``labels`` calls toxic; without labels, none."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if model is None:
        return docs
    return _without(docs, toxicity.score_toxicity(docs, model).where(F.col("score") >= toxicity.TOXIC_FROM).select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that repeat an earlier document, and documents of which nothing is left."""
    found = lines.remove_repeated_lines(docs).where("n_removed > 0")
    # Columns of documents may have any name: they are held apart from the new ones.
    cleaned = found.select(F.struct("doc_id", "text").alias("new"))
    both = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("old")).join(cleaned, F.col("old.doc_id") == F.col("new.doc_id"), "left")
    changed, text = F.col("new").isNotNull(), F.col("new.text")
    new = {"text": text, "n_chars": F.length(text)}
    kept = both.where(~changed | (F.trim(text) != ""))
    return kept.select(*[(F.when(changed, new[f.name]).otherwise(F.col("old")[f.name]).cast(f.dataType) if f.name in new else F.col("old")[f.name]).alias(f.name) for f in docs.schema])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, jaccard.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, hits.where(F.size("hits") > 0).select("doc_id"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``n_tokens``."""
    coded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), shared_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
