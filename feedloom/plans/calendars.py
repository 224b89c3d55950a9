"""Service calendars rewritten as one weekly pattern with exceptions for each service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.schedule import WEEKDAYS, service_dates, weekly_patterns
from feedloom.operators.typing import type_table
from feedloom.plans.publish import replace_table
from feedloom.plans.tables import typed
from feedloom.session import cut_lineage, run_concurrently


def calendar_tables(patterns: DataFrame) -> dict[str, DataFrame]:
    """The patterns as ``calendar`` and ``calendar_dates`` tables in the target layout."""
    def text(date: str):
        return F.date_format(date, "yyyyMMdd").alias(date)

    def exceptions(dates: str, kind: str):
        return F.transform(dates, lambda d: F.struct(d.alias("date"), F.lit(kind).alias("exception_type")))

    weekly = patterns.select("service_id", *[F.col(d).cast("string").alias(d) for d in WEEKDAYS], text("start_date"), text("end_date"))
    single = patterns.select("service_id", F.explode(F.concat(exceptions("added", "1"), exceptions("removed", "2"))).alias("_x")).select("service_id", "_x.*").select("service_id", text("date"), "exception_type")
    return {"calendar": type_table(weekly, "calendar"), "calendar_dates": type_table(single, "calendar_dates")}


def rebuild_calendars(spark: SparkSession, folder: str, database: str = "calendars") -> DataFrame:
    """Give every service that runs at all one weekly pattern, so that none is missing from the call listing.

    Writes the tables ``calendar`` and ``calendar_dates`` of ``database``, which
    give the same service dates as the feed's own, and returns the patterns.
    """
    own = [typed(spark, folder, t, with_ids=False) for t in ("calendar", "calendar_dates")]
    patterns = cut_lineage(weekly_patterns(service_dates(*own)))
    run_concurrently({t: (lambda t=t, df=df: replace_table(df, t, database)) for t, df in calendar_tables(patterns).items()})
    return patterns
