"""Downloads read as a stream, with exactly-once results across restarts.

The archive table is read with Structured Streaming's file source. Each
micro-batch is reduced to small facts per download (archive_id, source,
fetched_at, checksum, readable) and written to ``<state>/facts/batch=<id>``
with an overwrite of that batch's folder only; replaying a batch after a
failure rewrites the same folder with the same rows. The stream's checkpoint
records which input files each batch consumed, so a restart resumes after the
last committed batch and never skips or double-reads a row. Final results
are aggregations over the facts, so late rows (earlier fetch times arriving
later) take their place however the stream was cut into batches.

For ingestion, each batch also loads the contents that it brings or for which
it brings an earlier fetch; in the latter case the fetch loaded before is taken
out of the tables. The choice rests on the facts up to this batch only, so a
replayed batch makes the same choice and rewrites the same partitions.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from feedloom.session import path_exists, shared_path, ship_package
from feedloom.sources.archives import is_zip_bytes


@pandas_udf(BooleanType())
def readable_zip(content: pd.Series) -> pd.Series:
    return content.map(lambda b: b is not None and is_zip_bytes(b))


def _facts(batch: DataFrame) -> DataFrame:
    return batch.select(
        "archive_id",
        "source",
        "fetched_at",
        F.sha2(F.col("content"), 256).alias("sha256"),
        readable_zip(F.col("content")).alias("readable"),
    )


def _read_dir(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    df = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    return df if before is None else df.where(F.col("batch") < before)


# Bumped whenever the facts' layout changes, so old stream state is never mixed in.
STATE_VERSION = "v2"
FACT_SCHEMA = "archive_id bigint, source string, fetched_at timestamp, sha256 string, readable boolean"
LOADED_SCHEMA = "source string, sha256 string, archive_id bigint"
#: Bytes of download files that one micro-batch takes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def run_archive_stream(spark: SparkSession, path: str, state: str, load_new_contents: bool = False, max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Consume every download file under ``path`` not yet consumed, then stop.

    Uses an available-now trigger: all data present at start is processed in
    as many micro-batches as needed and the query ends; the next call resumes
    from the checkpoint. Batches are cut by size, so many small files do not
    cost a round of jobs each.
    """
    ship_package(spark)
    schema = spark.read.parquet(path).schema
    base, name = path.rstrip("/").rsplit("/", 1)
    # A one-character class makes the path a glob, which lets a single file be
    # a stream source under ``base``; a folder of download files works as is.
    source = f"{base}/[{name[0]}]{name[1:]}"
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("basePath", base)
        .parquet(source)
    )
    facts_dir, loaded_dir = f"{state}/facts", f"{state}/loaded"

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = _facts(batch)
        facts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{facts_dir}/batch={batch_id}")
        if not load_new_contents:
            return
        from feedloom.plans.archives import load_archives, unload_archive

        best = first_fetches(_read_dir(spark, facts_dir, FACT_SCHEMA, before=batch_id + 1))
        earlier = _read_dir(spark, loaded_dir, LOADED_SCHEMA, before=batch_id)
        chosen = best.select("source", "sha256", "archive_id").join(earlier, "archive_id", "left_anti").select("source", "sha256", "archive_id")
        chosen.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{loaded_dir}/batch={batch_id}")
        picked = spark.read.parquet(f"{loaded_dir}/batch={batch_id}")
        if picked.isEmpty():
            return
        load_archives(batch.join(picked, "archive_id", "left_semi"))
        replaced = earlier.join(picked, "sha256", "left_semi").join(best, "archive_id", "left_anti")
        for row in replaced.select("archive_id").distinct().toLocalIterator():
            unload_archive(spark, row["archive_id"])

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_state(spark: SparkSession, name: str, path: str) -> str:
    """Shared folder holding one stream's checkpoint and facts, keyed by its input path."""
    return shared_path(spark, "streams", STATE_VERSION, name, hashlib.sha256(path.encode()).hexdigest()[:16])


def first_fetches(facts: DataFrame) -> DataFrame:
    """Per (source, sha256) of readable contents: the earliest fetch and its archive_id."""
    once = facts.dropDuplicates(["archive_id"]).where(F.col("readable"))
    best = once.groupBy("source", "sha256").agg(F.min(F.struct("fetched_at", "archive_id")).alias("_first"))
    return best.select("source", "sha256", F.col("_first.archive_id").alias("archive_id"), F.col("_first.fetched_at").alias("first_fetched_at"))


def daily_quality(facts: DataFrame) -> DataFrame:
    """Per source and UTC day: distinct downloads, corrupt downloads and distinct contents."""
    # The UTC calendar day, whatever the session's time zone.
    utc = F.to_utc_timestamp(F.col("fetched_at"), F.current_timezone())
    once = facts.dropDuplicates(["archive_id"]).withColumn("day", F.to_date(utc))
    return once.groupBy("source", "day").agg(
        F.count(F.lit(1)).cast("long").alias("downloads"),
        F.count(F.when(~F.col("readable"), 1)).cast("long").alias("corrupt"),
        F.count_distinct("sha256").cast("long").alias("contents"),
    )


def archive_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the downloads, load each distinct content of each source once, report the choices."""
    path = f"{folder.rstrip('/')}/feed_archives.parquet"
    state = stream_state(spark, "ingest", path)
    run_archive_stream(spark, path, state, load_new_contents=True)
    return first_fetches(_read_dir(spark, f"{state}/facts", FACT_SCHEMA))


def archive_quality_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the downloads and report arrivals, corrupt downloads and contents per source and day."""
    path = f"{folder.rstrip('/')}/feed_archives.parquet"
    state = stream_state(spark, "quality", path)
    run_archive_stream(spark, path, state)
    return daily_quality(_read_dir(spark, f"{state}/facts", FACT_SCHEMA))
