"""What partners' valid deliveries say together: one regional feed, and the timetable in force on every past date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.parsing import empty_to_null
from feedloom.operators.schedule import service_dates
from feedloom.operators.stats import trip_spans
from feedloom.operators.typing import type_table
from feedloom.plans.deliveries import judged, raw_table, read_deliveries
from feedloom.plans.publish import define_views, replace_table
from feedloom.session import cut_lineage, run_concurrently
from feedloom.sources import archives as A
from feedloom.specs import FEED_TABLES, TABLES

#: Columns that name something within one partner's feed.
KEYS = frozenset((
    "agency_id", "route_id", "stop_id", "trip_id", "service_id", "shape_id", "fare_id", "block_id",
    "parent_station", "zone_id", "origin_id", "destination_id", "contains_id",
))


def own_key(source: Column, key: Column) -> Column:
    """``key`` with its source before it; no two pairs of source and key give the same text."""
    escaped = F.replace(F.replace(source, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A"))
    return F.concat(escaped, F.lit(":"), key)


def merge_partners(deliveries: DataFrame, database: str = "regional") -> DataFrame:
    """Merge the newest valid delivery of every source into the tables and views of ``database``.

    Keys get their source before them, so references hold within a source and
    never reach another. Every table is replaced as a whole. Returns the merged
    lines as (table, source, fields), with the layout's columns in order.
    """
    contents = cut_lineage(A.archive_contents(deliveries, FEED_TABLES))
    valid = judged(deliveries, contents)[0].where("valid")
    newest = cut_lineage(valid.groupBy("source").agg(F.max_by("archive_id", F.struct("fetched_at", "archive_id")).alias("archive_id")))

    def merged(table: str) -> DataFrame:
        rows = raw_table(contents, table).join(newest.withColumnRenamed("source", "_source"), "archive_id")
        names = TABLES[table].source_names
        return rows.select("_source", *[(own_key(F.col("_source"), empty_to_null(c)) if c in KEYS else empty_to_null(c)).alias(c) for c in names])

    tables = {t: merged(t) for t in FEED_TABLES}
    run_concurrently({t: (lambda t=t, df=df: replace_table(type_table(df.drop("_source"), t), t, database)) for t, df in tables.items()})
    define_views(deliveries.sparkSession, database)
    return reduce(DataFrame.unionByName, [df.select(F.lit(t).alias("table"), F.col("_source").alias("source"), F.array(*TABLES[t].source_names).alias("fields")) for t, df in tables.items()])


def merge_partner_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """One regional feed of every partner's current valid feed, without clashing keys."""
    return merge_partners(read_deliveries(spark, folder))


def timetables_in_force(deliveries: DataFrame) -> DataFrame:
    """Trips that each source planned for every date, by the delivery in force on it.

    The newest valid delivery fetched by the end of a date (UTC) is in force on
    it. Returns (source, date, trip_id, archive_id, route_id, first_departure).
    """
    contents = cut_lineage(A.archive_contents(deliveries, FEED_TABLES))
    fetched = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    # One small row for each delivery.
    in_order = Window.partitionBy("source").orderBy("fetched_at", "archive_id")
    valid = judged(deliveries, contents)[0].where("valid").select("source", "archive_id", fetched.alias("_from"), F.lead(fetched).over(in_order).alias("_until"))
    in_force = cut_lineage(valid.where("_until IS NULL OR _from < _until"))

    def typed(table: str) -> DataFrame:
        rows = raw_table(contents, table).join(in_force.select("archive_id"), "archive_id", "left_semi")
        return type_table(rows, table, with_ids=False, keep=["archive_id"])

    def of_delivery(table: DataFrame, key: str) -> DataFrame:
        """The table with keys that hold within one delivery only."""
        return table.where(F.col(key).isNotNull()).withColumn(key, F.struct("archive_id", F.col(key).alias("key"))).drop("archive_id")

    dates = service_dates(*(of_delivery(typed(t), "service_id") for t in ("calendar", "calendar_dates")))
    dates = dates.select("service_id.archive_id", F.col("service_id.key").alias("service_id"), "date").join(in_force, "archive_id")
    dates = dates.where("date >= _from AND (_until IS NULL OR date < _until)").drop("_from", "_until")
    starts = trip_spans(of_delivery(typed("stop_times"), "trip_id")).select("trip_id.archive_id", F.col("trip_id.key").alias("trip_id"), "first_departure")
    trips = typed("trips").select("archive_id", F.col("id").alias("trip_id"), "route_id", "service_id").join(starts, ["archive_id", "trip_id"], "left")
    return trips.join(dates, ["archive_id", "service_id"]).select("source", "date", "trip_id", "archive_id", "route_id", "first_departure")


def historical_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """The trips each partner planned for every date, to compare with past service."""
    return timetables_in_force(read_deliveries(spark, folder))
