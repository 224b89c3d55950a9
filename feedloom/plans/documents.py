"""Nested documents for web services and maps: one for each route, with its operator and stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.duckdb_typing import typed_ctes
from feedloom.operators.views import route_to_stop
from feedloom.plans.publish import replace_table
from feedloom.plans.tables import typed


def _in_order(*columns: str) -> list[Column]:
    """Columns to compare rows by, in turn; NULL comes last."""
    return [x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def _least(table: DataFrame, *columns: str) -> DataFrame:
    """One row for each ``id``: that with the least values in ``columns``."""
    return table.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct(*_in_order(*columns))).alias("_least")).select("id", *[f"_least.{c}" for c in columns])


def route_documents_of(agency: DataFrame, routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per route with its operator's name and, for each direction, its stops in order.

    Takes typed tables. Calls are reduced to a route's distinct stops before
    anything is nested, so a document is as large as a route's line diagram.
    """
    named = _least(stops, "stop_name", "stop_lat", "stop_lon").withColumnRenamed("id", "stop_id")
    served = route_to_stop(trips, stop_times, stops).where("route_id IS NOT NULL").join(named, "stop_id")
    stop = F.struct(*_in_order("stop_sequence"), *[F.col(c) for c in ("stop_id", "stop_name", "stop_lat", "stop_lon")])

    def picked(s: Column) -> Column:
        return F.struct(*[s[c].alias(c) for c in ("stop_id", "stop_name", "stop_lat", "stop_lon", "stop_sequence")])

    each_way = served.groupBy("route_id", "direction_id").agg(F.transform(F.array_sort(F.collect_list(stop)), picked).alias("stops"))
    direction = F.struct(*_in_order("direction_id"), F.col("stops"))
    ways = F.transform(F.array_sort(F.collect_list(direction)), lambda d: F.struct(d["direction_id"].alias("direction_id"), d["stops"].alias("stops")))
    directions = each_way.groupBy(F.col("route_id").alias("id")).agg(ways.alias("directions"))
    operators = _least(agency, "agency_name").withColumnRenamed("id", "agency_id")
    none = F.array().cast(directions.schema["directions"].dataType)
    return (
        _least(routes, "route_short_name", "route_long_name", "agency_id")
        .join(operators, "agency_id", "left")
        .join(directions, "id", "left")
        .select(F.col("id").alias("route_id"), "agency_name", "route_short_name", "route_long_name", F.coalesce("directions", none).alias("directions"))
    )


def route_documents(spark: SparkSession, folder: str, database: str = "documents") -> DataFrame:
    """Write one JSON document per route to table ``routes`` of ``database``, in place of those before; return them."""
    tables = [typed(spark, folder, t, with_ids=False) for t in ("agency", "routes", "trips", "stop_times", "stops")]
    return replace_table(route_documents_of(*tables), "routes", database, form="json")


ROUTE_DOCUMENTS_SQL = typed_ctes("agency", "routes", "trips", "stop_times", "stops").rstrip() + """,
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY route_short_name NULLS LAST, route_long_name NULLS LAST, agency_id NULLS LAST) AS k FROM t_routes),
a AS (SELECT id, min(agency_name) AS agency_name FROM t_agency GROUP BY id),
s AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY stop_name NULLS LAST, stop_lat NULLS LAST, stop_lon NULLS LAST) AS k FROM t_stops),
v AS (SELECT t.route_id, t.direction_id, st.stop_id, max(st.stop_sequence) AS stop_sequence
      FROM t_trips t JOIN t_stop_times st ON st.trip_id = t.id GROUP BY t.route_id, t.direction_id, st.stop_id),
d AS (SELECT v.route_id, v.direction_id, list({'stop_id': v.stop_id, 'stop_name': s.stop_name, 'stop_lat': s.stop_lat, 'stop_lon': s.stop_lon,
             'stop_sequence': v.stop_sequence} ORDER BY v.stop_sequence NULLS LAST, v.stop_id) AS stops
      FROM v JOIN s ON s.id = v.stop_id AND s.k = 1 GROUP BY v.route_id, v.direction_id)
SELECT r.id AS route_id, a.agency_name, r.route_short_name, r.route_long_name,
       coalesce((SELECT list({'direction_id': d.direction_id, 'stops': d.stops} ORDER BY d.direction_id NULLS LAST) FROM d WHERE d.route_id = r.id), []) AS directions
FROM r LEFT JOIN a ON a.id = r.agency_id WHERE r.k = 1 AND r.id IS NOT NULL
"""
