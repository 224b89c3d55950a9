"""Feeds as partners deliver them: whole, incomplete or faulty, each judged alone.

Archives are opened once. Their lines are staged with the file's own header, so
the rest works on all deliveries together, keyed by ``archive_id``.

- :func:`load_incomplete` loads every delivery that unpacks, whichever files it
  lacks, and sets rows aside that break a rule.
- :func:`publish_valid` shows readers, for each source, its newest delivery that
  breaks no rule, and switches all tables of all sources in one step.
- :func:`stop_history` follows every stop's name and position over the deliveries.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.parsing import empty_to_null
from feedloom.operators.typing import type_table, typed_columns
from feedloom.operators.validate import rule_counts
from feedloom.plans.load import QUARANTINE, RULES, flag_rows
from feedloom.plans.publish import define_views, qualified, read_table, replace_table, table_location
from feedloom.session import cut_lineage, run_concurrently, shared_path
from feedloom.sources import archives as A
from feedloom.specs import FEED_TABLES, TABLES

VIEWS = ("route_to_stop", "stop_times_by_stop")
BY = ("archive_id",)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/feed_deliveries.parquet")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_table(contents: DataFrame, table: str) -> DataFrame:
    """One table's lines in all archives as text columns, with ``archive_id`` and ``_ragged``."""
    lines = A.data_lines(contents).where((F.col("table") == table) & F.col("sole"))
    return lines.select("archive_id", A.is_ragged().alias("_ragged"), *A.named_columns(TABLES[table]))


def _unpacked(contents: DataFrame) -> DataFrame:
    return contents.where(F.col("table").isNull() & F.col("line").isNotNull()).select("archive_id")


def file_problems(contents: DataFrame) -> DataFrame:
    """(archive_id, table, column, rule, rows) for what is wrong with whole archives and files.

    Rules: ``does_not_unpack``, ``no_feed_table``, ``empty_file`` and
    ``repeated_file`` (several files give one table; ``rows`` counts them).
    """
    def problem(rule: str, table: Column, rows: Column) -> list[Column]:
        return [F.col("archive_id"), table.cast("string").alias("table"), F.lit("").alias("column"), F.lit(rule).alias("rule"), rows.cast("long").alias("rows")]

    feed_files = contents.where((F.col("line") == 0) & F.col("table").isin(*FEED_TABLES))
    per_table = feed_files.groupBy("archive_id", "table").agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("bytes") == 0).alias("empty"))
    none, one = F.lit(None), F.lit(1)
    return _union([
        contents.where(F.col("table").isNull() & F.col("line").isNull()).select(*problem("does_not_unpack", none, one)),
        _unpacked(contents).join(per_table, "archive_id", "left_anti").select(*problem("no_feed_table", none, one)),
        per_table.where("empty > 0").select(*problem("empty_file", F.col("table"), F.col("empty"))),
        per_table.where("files > 1").select(*problem("repeated_file", F.col("table"), F.col("files"))),
    ])


# ---- every delivery, whichever files it lacks --------------------------------


def load_incomplete(deliveries: DataFrame, database: str = "deliveries") -> DataFrame:
    """Load all deliveries into the eleven tables and two views of ``database``, told apart by ``archive_id``.

    Tables that a delivery lacks are empty for it. Rows that break a rule within
    their delivery go to ``quarantine`` with the rules; what is wrong with whole
    files is in ``problems``. Every table is replaced as a whole. Returns
    (archive_id, name, present, rows, quarantined) for each delivery that
    unpacks and each table and view.
    """
    spark = deliveries.sparkSession
    contents = cut_lineage(A.archive_contents(deliveries))
    staged = shared_path(spark, "staging", f"deliveries-{uuid.uuid4().hex}")

    def stage(table: str) -> DataFrame:
        flag_rows(raw_table(contents, table), table, BY, F.col("_ragged")).write.parquet(f"{staged}/{table}")
        return spark.read.parquet(f"{staged}/{table}")

    flagged = run_concurrently({t: (lambda t=t: stage(t)) for t in FEED_TABLES})
    clean = F.size(RULES) == 0
    writes = {
        t: (lambda t=t, df=df: replace_table(df.where(clean).select("archive_id", *[c for c in df.columns if c not in ("archive_id", RULES, "_raw_row")]), t, database))
        for t, df in flagged.items()
    }
    bad = _union([
        df.where(~clean).select("archive_id", F.lit(t).alias("table"), F.col("id").cast("string").alias("id"), F.col(RULES).alias("rules"), F.col("_raw_row").alias("raw_row"))
        for t, df in flagged.items()
    ])
    run_concurrently(writes | {QUARANTINE: lambda: replace_table(bad, QUARANTINE, database), "problems": lambda: replace_table(file_problems(contents), "problems", database)})
    define_views(spark, database, BY)

    def counted(name: str) -> DataFrame:
        return read_table(spark, name, database).groupBy("archive_id").agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"), F.lit(0).cast("long").alias("quarantined"))

    aside = read_table(spark, QUARANTINE, database).groupBy("archive_id", F.col("table").alias("name")).agg(F.lit(0).cast("long").alias("rows"), F.count(F.lit(1)).alias("quarantined"))
    counts = _union([counted(n) for n in (*FEED_TABLES, *VIEWS)] + [aside]).groupBy("archive_id", "name").agg(F.sum("rows").alias("rows"), F.sum("quarantined").alias("quarantined"))
    present = contents.where((F.col("line") == 0) & F.col("sole")).select("archive_id", F.col("table").alias("name"), F.lit(True).alias("_there"))
    every = _unpacked(contents).select("archive_id", F.explode(F.array(*map(F.lit, (*FEED_TABLES, *VIEWS)))).alias("name"))
    result = every.join(counts, ["archive_id", "name"], "left").join(present, ["archive_id", "name"], "left").select(
        "archive_id",
        "name",
        F.when(~F.col("name").isin(*VIEWS), F.coalesce("_there", F.lit(False))).alias("present"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
    )
    return cut_lineage(result)


def load_incomplete_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered feed, whichever of its files are missing."""
    return load_incomplete(read_deliveries(spark, folder))


# ---- the newest delivery of each source that breaks no rule -------------------


def violations(contents: DataFrame) -> DataFrame:
    """(archive_id, table, column, rule, rows) for every rule that a delivery breaks."""
    return _union([file_problems(contents)] + [rule_counts(raw_table(contents, t), t, BY, F.col("_ragged")) for t in FEED_TABLES])


def judged(deliveries: DataFrame, contents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every delivery once (archive_id, source, fetched_at, sha256, ``valid``), and the rules that the others break.

    ``contents`` has the lines of all feed tables in ``deliveries``.
    """
    about = cut_lineage(deliveries.select("archive_id", "source", "fetched_at", A.content_sha256().alias("sha256")).dropDuplicates(["archive_id"]))
    broken = cut_lineage(violations(contents))
    bad = broken.select("archive_id").distinct().withColumn("_bad", F.lit(True))
    return about.join(bad, "archive_id", "left").withColumn("valid", F.col("_bad").isNull()).drop("_bad"), broken


def publish_valid(deliveries: DataFrame, database: str = "partners") -> DataFrame:
    """Publish each source's newest delivery that breaks no rule; return (source, archive_id, rejected).

    Rows of newly chosen deliveries are written first, each run's to folders of
    its own, where no reader sees them. Tables and views of ``database`` show
    the rows that ``current_feeds`` names, and replacing that small table
    switches all sources and tables at once. A run that fails before leaves
    everything as it was. Sources without a valid delivery keep what they have.
    ``rejected_deliveries`` lists what each rejected delivery breaks.
    ``archive_id`` is NULL for a source without a valid delivery; ``rejected``
    counts its deliveries after the one chosen, or all.
    """
    spark = deliveries.sparkSession
    contents = cut_lineage(A.archive_contents(deliveries, FEED_TABLES))
    every, broken = judged(deliveries, contents)
    age = F.struct("fetched_at", "archive_id", "sha256")
    newest = every.groupBy("source").agg(F.max(F.when(F.col("valid"), age)).alias("_newest"))
    later = F.col("_newest").isNull() | (age > F.col("_newest"))
    chosen = cut_lineage(
        every.join(newest, "source").groupBy("source").agg(
            F.first("_newest.archive_id").alias("archive_id"), F.first("_newest.sha256").alias("sha256"), F.count_if(later).alias("rejected")
        )
    )
    _show(spark, contents, chosen.where(F.col("archive_id").isNotNull()).select("source", "archive_id", "sha256"), database)
    replace_table(every.drop("sha256", "valid").join(broken, "archive_id"), "rejected_deliveries", database)
    return chosen.select("source", "archive_id", "rejected")


def _show(spark: SparkSession, contents: DataFrame, chosen: DataFrame, database: str) -> None:
    """Write the feeds of ``chosen`` that are not shown yet, then make readers see them."""
    load = uuid.uuid4().hex
    if not spark.catalog.tableExists(f"{database}.current_feeds"):
        replace_table(spark.createDataFrame([], "source string, archive_id bigint, sha256 string, load string"), "current_feeds", database)
    held = read_table(spark, "current_feeds", database)
    new = cut_lineage(chosen.join(held, ["source", "archive_id", "sha256"], "left_anti").withColumn("load", F.lit(load)))
    if new.isEmpty() and not held.isEmpty():
        return

    def write(table: str) -> None:
        rows = raw_table(contents, table).join(new.select("archive_id", "source"), "archive_id").drop("_ragged")
        typed = type_table(rows.withColumnRenamed("source", "_source"), table, keep=["archive_id", "_source"])
        path = f"{table_location(spark, 'feeds', database)}/{table}"
        typed.select(F.col("_source").alias("source"), *[c for c in typed.columns if c != "_source"]).write.parquet(f"{path}/load={load}")
        if not spark.catalog.tableExists(f"{database}.all_{table}"):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{path}/load={load}").schema)
            spark.sql(f"CREATE TABLE {qualified(f'all_{table}', database)} ({columns}, load string) USING parquet PARTITIONED BY (load) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {qualified(f'all_{table}', database)} ADD IF NOT EXISTS PARTITION (load = '{load}')")

    run_concurrently({t: (lambda t=t: write(t)) for t in FEED_TABLES})
    for t in FEED_TABLES:
        columns = ", ".join(f"a.`{c}`" for c in spark.table(qualified(f"all_{t}", database)).columns if c != "load")
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified(t, database)} AS SELECT {columns} FROM {qualified(f'all_{t}', database)} a "
            f"LEFT SEMI JOIN {qualified('current_feeds', database)} c ON a.load = c.load AND a.source = c.source AND a.archive_id = c.archive_id"
        )
    define_views(spark, database, ("source",))
    kept = held.join(new.select("source"), "source", "left_anti")
    replace_table(cut_lineage(kept.unionByName(new.select(*held.columns))), "current_feeds", database)


def publish_valid_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each source's newest delivery that breaks no rule, whole or not at all."""
    return publish_valid(read_deliveries(spark, folder))


# ---- stops over time ----------------------------------------------------------


def stop_states(deliveries: DataFrame) -> DataFrame:
    """Name and position of every stop and the time span in which each was in force, per source.

    A span is a run of consecutive deliveries of a source that give the stop the
    same state; a stop that returns after an absence starts a new one. Deliveries
    that do not unpack, or without exactly one stops file with a header, are
    passed over. Of lines that repeat a stop in one file, the first counts.
    """
    contents = cut_lineage(A.archive_contents(deliveries, ["stops"]))
    about = deliveries.select("archive_id", "source", "fetched_at").dropDuplicates(["archive_id"])
    in_order = Window.partitionBy("source").orderBy("fetched_at", "archive_id")
    usable = contents.where((F.col("table") == "stops") & (F.col("line") == 0) & F.col("sole")).select("archive_id")
    # One small row for each delivery.
    counted = about.join(usable, "archive_id", "left_semi").select("*", F.row_number().over(in_order).alias("_number"), F.lead("fetched_at").over(in_order).alias("_next"))
    lines = A.data_lines(contents).where((F.col("table") == "stops") & F.col("sole") & ~A.is_ragged())
    raw = lines.select("archive_id", "line", *A.named_columns(TABLES["stops"])).where(empty_to_null("stop_id").isNotNull())
    typed = raw.select("archive_id", "line", *typed_columns(raw, "stops"))
    state = F.struct("stop_name", "stop_lat", "stop_lon")
    first = typed.groupBy("archive_id", F.col("id").alias("stop_id")).agg(F.min_by(state, "line").alias("_state")).join(counted, "archive_id")
    stop = Window.partitionBy("source", "stop_id").orderBy("_number")
    goes_on = (F.lag("_number").over(stop) == F.col("_number") - 1) & F.lag("_state").over(stop).eqNullSafe(F.col("_state"))
    runs = first.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(stop))
    ends = F.struct("_number", "_next")
    return runs.groupBy("source", "stop_id", "_run").agg(F.min(F.struct("_number", "archive_id", "fetched_at", "_state")).alias("_from"), F.max(ends).alias("_to")).select(
        "source", "stop_id", "_from.archive_id", "_from._state.*", F.col("_from.fetched_at").alias("valid_from"), F.col("_to._next").alias("valid_to")
    )


def stop_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop's names and positions over a source's deliveries, with the time each was in force."""
    return stop_states(read_deliveries(spark, folder))
