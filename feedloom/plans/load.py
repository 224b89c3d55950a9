"""Loading a feed into the catalog: type, validate, quarantine, publish, define views.

Per table, one pass computes the typed row (with its stable id) and the list
of rules the raw row breaks. That flagged table is staged once in shared
storage; clean rows are then published as ``transit.<table>`` and flagged
rows go to ``transit.quarantine`` with the rules they broke. Every write is a
whole-table replacement, so rerunning after a failure reaches the state of one
clean run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.typing import type_table, with_row_key
from feedloom.operators.validate import repeated_keys, row_violations
from feedloom.plans.publish import define_views, read_table, replace_table
from feedloom.session import DATABASE, path_exists, run_concurrently, shared_path
from feedloom.sources.feed import empty_raw_table, read_raw_table, read_text_feed, spread
from feedloom.specs import FEED_TABLES, spec

RULES = "_rules"
QUARANTINE = "quarantine"


class FeedRejected(Exception):
    """Raised when a strict load finds rule violations; nothing has been written."""


def flag_rows(raw: DataFrame, table: str, by: tuple[str, ...] = (), malformed: Column | None = None) -> DataFrame:
    """Typed rows of ``raw`` with ``_rules``: the (column, rule) pairs the raw row breaks.

    Rows whose natural key is held by several rows get a ``duplicate_key``
    entry. The repeated keys are found with a partially aggregated count and
    joined back; adaptive execution broadcasts that key list when it is small
    and splits skewed partitions when it is not. ``by`` names columns that tell
    feeds apart: they are kept, and keys repeat within one feed only.
    ``malformed`` is as in ``row_violations``.
    """
    s = spec(table)
    raw = with_row_key(raw, [*by]) if s.keyed_by_row else spread(raw)
    data_cols = [c for c in raw.columns if not c.startswith("_") and c not in by]
    flagged = raw.withColumn(
        RULES,
        F.transform(row_violations(raw, s, malformed), lambda v: F.struct(v["column"].alias("column"), v["rule"].alias("rule"))),
    )
    dups = repeated_keys(raw, s, by)
    if dups is not None:
        keys = dups.select(F.col("key_value").alias("_dup_key"), *[F.col(c).alias(f"_dup_{c}") for c in by])
        same = F.col(f"`{s.natural_key}`") == F.col("_dup_key")
        for c in by:
            same &= F.col(c) == F.col(f"_dup_{c}")
        flagged = flagged.join(keys, same, "left")
        dup_rule = F.struct(F.lit(s.natural_key).alias("column"), F.lit("duplicate_key").alias("rule"))
        flagged = flagged.withColumn(
            RULES, F.when(F.col("_dup_key").isNotNull(), F.concat(F.col(RULES), F.array(dup_rule))).otherwise(F.col(RULES))
        ).drop("_dup_key")
    # Only rows that go to quarantine keep their raw text.
    raw_text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in data_cols]))
    flagged = flagged.withColumn("_raw_row", F.when(F.size(RULES) > 0, raw_text))
    return type_table(flagged, table, keep=[*by, RULES, "_raw_row"])


def _stage(df: DataFrame, folder: str) -> DataFrame:
    # Rows lead with ids of hex text, which zstd stores in less space.
    df.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this run created (through Hadoop, so any shared file system works)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def load_tables(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    database: str = DATABASE,
    quarantine: bool = True,
) -> DataFrame:
    """Load raw tables into ``database``; returns (table, published, quarantined).

    With ``quarantine=False`` the load is strict: if any row breaks a rule,
    :class:`FeedRejected` is raised before anything is written.
    """
    run = shared_path(spark, "staging", f"load-{uuid.uuid4().hex}")
    staged: dict[str, DataFrame] = {}
    try:
        staged = run_concurrently({t: (lambda t=t, raw=raw: _stage(flag_rows(raw, t), f"{run}/{t}")) for t, raw in raw_tables.items()})
        counts = reduce(
            lambda a, b: a.unionByName(b),
            [
                df.agg(
                    F.lit(t).alias("table"),
                    F.count(F.when(F.size(RULES) == 0, 1)).cast("long").alias("published"),
                    F.count(F.when(F.size(RULES) > 0, 1)).cast("long").alias("quarantined"),
                )
                for t, df in staged.items()
            ],
        ).collect()
        if not quarantine:
            bad = {r["table"]: r["quarantined"] for r in counts if r["quarantined"]}
            if bad:
                raise FeedRejected(f"rule violations, nothing written: {bad}")
        quarantined = []
        publish = {}
        for t, df in staged.items():
            target = [c for c in df.columns if c not in (RULES, "_raw_row")]
            clean = df.where(F.size(RULES) == 0).select(*target)
            publish[t] = lambda clean=clean, t=t: replace_table(clean, t, database)
            id_col = F.col("id") if "id" in df.columns else F.lit(None).cast("string")
            quarantined.append(
                df.where(F.size(RULES) > 0).select(
                    F.lit(t).alias("table"), id_col.alias("id"), F.col(RULES).alias("rules"), F.col("_raw_row").alias("raw_row")
                )
            )
        bad = reduce(lambda a, b: a.unionByName(b), quarantined)
        publish[QUARANTINE] = lambda: replace_table(bad, QUARANTINE, database)
        run_concurrently(publish)
        define_views(spark, database)
    finally:
        _remove_own_folder(spark, run)
    return spark.createDataFrame(
        [(r["table"], r["published"], r["quarantined"]) for r in counts], "table string, published bigint, quarantined bigint"
    )


def load_feed(spark: SparkSession, folder: str, database: str = DATABASE, quarantine: bool = True) -> DataFrame:
    """Type, validate and publish the eleven raw tables of ``folder``; a table that it lacks becomes empty.

    Bad rows are quarantined, or refuse the load as a whole with ``quarantine=False``.
    """
    there = {t: path_exists(spark, f"{folder.rstrip('/')}/{t}.parquet") for t in FEED_TABLES}
    if not any(there.values()):
        raise FileNotFoundError(f"no feed table in {folder}")
    raw = {t: read_raw_table(spark, folder, t) if there[t] else empty_raw_table(spark, t) for t in FEED_TABLES}
    return load_tables(spark, raw, database, quarantine)


def load_text_feed(spark: SparkSession, folder: str, database: str = DATABASE, quarantine: bool = True) -> DataFrame:
    """Load a feed given as a folder of ``<table>.txt`` files: the eleven known tables, empty where there is no file."""
    found = read_text_feed(spark, folder)
    if not any(t in found for t in FEED_TABLES):
        raise FileNotFoundError(f"no feed table in {folder}")
    raw = {t: found[t] if t in found else empty_raw_table(spark, t) for t in FEED_TABLES}
    return load_tables(spark, raw, database, quarantine)


def table_counts(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Rows read back from each published table and both views."""
    names = list(FEED_TABLES) + ["route_to_stop", "stop_times_by_stop"]
    frames = [read_table(spark, n, database).agg(F.lit(n).alias("name"), F.count(F.lit(1)).cast("long").alias("rows")) for n in names]
    return reduce(lambda a, b: a.unionByName(b), frames)


def published_table_counts(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Load the feed, then confirm every published table and view holds rows."""
    load_feed(spark, folder, database).collect()
    rows = table_counts(spark, database).collect()
    return spark.createDataFrame([tuple(r) for r in rows], "name string, rows bigint")


def refresh_table(spark: SparkSession, raw: DataFrame, table: str, database: str = DATABASE) -> DataFrame:
    """Replace one published table from a new raw table, only if no row breaks a rule.

    Validation runs before any write; the replacement is a whole-table
    overwrite, and other tables and the views are untouched.
    """
    flagged = flag_rows(raw, table)
    violations = flagged.where(F.size(RULES) > 0).count()
    replaced = violations == 0
    if replaced:
        replace_table(flagged.drop(RULES, "_raw_row"), table, database)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    rows = read_table(spark, table, database).count() if exists else 0
    return spark.createDataFrame([(table, int(violations), replaced, int(rows))], "table string, violations bigint, replaced boolean, rows bigint")


def refresh_one_table(spark: SparkSession, folder: str, table: str = "stops", database: str = DATABASE) -> DataFrame:
    """Refresh ``table`` from its raw table in ``folder``; every other table stays as published."""
    return refresh_table(spark, read_raw_table(spark, folder, table), table, database)
