"""One regional feed as a complete feed for each operator, written as text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import cut_lineage, shared_path
from feedloom.sources.feed import read_raw_feed
from feedloom.specs import FEED_TABLES

OWNER = "_owner"
#: A row as text, made where the row is read: joins and shuffles carry it instead of all columns.
LINE = "_line"
STYLE = {"emptyValue": "", "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Rows of a table that go into one text file; a table with more is written as several, each with the header.
ROWS_PER_FILE = 5_000_000


def _named(df: DataFrame, column: str) -> DataFrame:
    """Distinct (owner, value) pairs; empty and missing values name nothing."""
    return df.select(OWNER, F.col(column).alias("_key")).where("_key <> ''").distinct()


def _rows_of(raw: DataFrame, column: str, owners: DataFrame) -> DataFrame:
    """Rows whose ``column`` holds one of the owners' keys, once for each owner."""
    return raw.join(owners, F.col(column) == F.col("_key")).drop("_key")


def with_parents(stops: DataFrame, owned: DataFrame) -> DataFrame:
    """(owner, stop id) pairs and all stations above them, however long the chain.

    Each round looks twice as far up as the one before, so chains of any length
    take few rounds; loops end when nothing new is found.
    """
    up = cut_lineage(stops.select(F.col("stop_id").alias("_at"), F.col("parent_station").alias("_up")).where("_at <> '' AND _up <> ''").distinct())
    owned, count = cut_lineage(owned), -1
    while (now := owned.count()) > count:
        count = now
        above = owned.join(up, F.col("_key") == F.col("_at")).select(OWNER, F.col("_up").alias("_key"))
        owned = cut_lineage(owned.unionByName(above).distinct())
        further = up.select(F.col("_at").alias("_up"), F.col("_up").alias("_beyond"))
        up = cut_lineage(up.join(further, "_up").select("_at", F.col("_beyond").alias("_up")).distinct())
    return owned


def feeds_by_agency(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The raw tables' rows with the operator (``_owner``) whose feed they belong to, and each operator's number of calls.

    A feed holds what its routes' trips need: their calls, stops with the
    stations above them, services and shapes; the fares of its routes and those
    for any route; and the publisher. Rows may belong to several feeds or none,
    and repeated rows stay repeated. Calls are counted while their stops are
    looked up, since they are by far the most rows.
    """
    owners = cut_lineage(raw["agency"].select(F.col("agency_id").alias(OWNER)).where(f"{OWNER} <> ''").distinct())
    itself = owners.withColumn("_key", F.col(OWNER))
    routes = _rows_of(raw["routes"], "agency_id", itself)
    route_ids = cut_lineage(_named(routes, "route_id"))
    trips = _rows_of(raw["trips"], "route_id", route_ids)
    # The keys that the other tables are chosen by; calls are many, their trips and stops few.
    keys = cut_lineage(trips.select(OWNER, "trip_id", "service_id", "shape_id").distinct())
    calls = _rows_of(raw["stop_times"], "trip_id", _named(keys, "trip_id"))
    called = cut_lineage(calls.groupBy(OWNER, "stop_id").agg(F.count(F.lit(1)).alias("rows")))
    services = _named(keys, "service_id")
    # Rules for any route belong to every feed, as the publisher does: one row for each operator.
    rules = _rows_of(raw["fare_rules"], "route_id", route_ids).unionByName(raw["fare_rules"].where("coalesce(route_id, '') = ''").crossJoin(owners))
    feeds = {
        "agency": _rows_of(raw["agency"], "agency_id", itself),
        "calendar": _rows_of(raw["calendar"], "service_id", services),
        "calendar_dates": _rows_of(raw["calendar_dates"], "service_id", services),
        "fare_attributes": _rows_of(raw["fare_attributes"], "fare_id", _named(rules, "fare_id")),
        "fare_rules": rules,
        "feed_info": raw["feed_info"].crossJoin(owners),
        "routes": routes,
        "shapes": _rows_of(raw["shapes"], "shape_id", _named(keys, "shape_id")),
        "stop_times": calls,
        "stops": _rows_of(raw["stops"], "stop_id", with_parents(raw["stops"], _named(called, "stop_id"))),
        "trips": trips,
    }
    return feeds, called.groupBy(OWNER).agg(F.sum("rows").alias("rows"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def with_line(raw: DataFrame) -> DataFrame:
    return raw.withColumn(LINE, F.to_csv(F.struct(*[F.col(f"`{c}`") for c in raw.columns]), STYLE))


def write_feeds(feeds: dict[str, DataFrame], headers: dict[str, str], counts: DataFrame, out: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write each operator's tables as comma-separated text to ``out/agency_id=<id>/table=<name>/``, header first.

    ``feeds`` has the text of each row in ``_line``, ``counts`` the rows of every operator and table. All of ``out`` is replaced.
    Files of one table are written by different tasks, since a task writes one file per folder.
    """
    files = counts.select("agency_id", "table", F.greatest(F.ceil(F.col("rows") / rows_per_file), F.lit(1)).cast("int").alias("_files"))
    # One small row for each operator and table: files are numbered through.
    before = Window.orderBy("agency_id", "table").rowsBetween(Window.unboundedPreceding, -1)
    files = cut_lineage(files.withColumn("_before", F.coalesce(F.sum("_files").over(before), F.lit(0))))
    most = files.agg(F.max("_files")).first()[0] or 1
    tasks = max(most, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lines = _union([df.select(F.col(OWNER).alias("agency_id"), F.lit(t).alias("table"), F.col(LINE).alias("value")) for t, df in feeds.items()])
    # A row travels with one number, even for a file's header and odd for its other lines; the file's names follow afterwards.
    own = F.col("_before") + F.pmod(F.xxhash64("value"), "_files")
    placed = lines.join(F.broadcast(files), ["agency_id", "table"]).select((2 * own + 1).alias("_place"), "value")
    named = files.select("agency_id", "table", F.explode(F.sequence(F.col("_before"), F.col("_before") + F.col("_files") - 1)).alias("_file"))
    header = F.create_map(*[F.lit(x) for pair in headers.items() for x in pair])[F.col("table")]
    first = named.select((2 * F.col("_file")).alias("_place"), header.alias("value"))
    file = F.shiftright("_place", 1)
    dealt = placed.unionByName(first).repartitionById(tasks, (file % tasks).cast("int")).withColumn("_file", file)
    ordered = dealt.join(F.broadcast(named), "_file").sortWithinPartitions("agency_id", "table", "_place")
    ordered.select("agency_id", "table", "value").write.mode("overwrite").partitionBy("agency_id", "table").text(out)


def split_by_agency(raw: dict[str, DataFrame], out: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write a complete feed for each operator under ``out``; return (agency_id, table, rows) for all of its tables."""
    feeds, calls = feeds_by_agency({t: with_line(df) for t, df in raw.items()})
    rows = {t: df.groupBy(OWNER).agg(F.count(F.lit(1)).alias("rows")) for t, df in feeds.items()} | {"stop_times": calls}
    found = _union([df.select(F.col(OWNER).alias("agency_id"), F.lit(t).alias("table"), "rows") for t, df in rows.items()])
    every = raw["agency"].select("agency_id").where("agency_id <> ''").distinct().select("agency_id", F.explode(F.array(*map(F.lit, FEED_TABLES))).alias("table"))
    counts = cut_lineage(every.join(found, ["agency_id", "table"], "left").select("agency_id", "table", F.coalesce("rows", F.lit(0)).alias("rows")))
    write_feeds(feeds, {t: ",".join(df.columns) for t, df in raw.items()}, counts, out, rows_per_file)
    return counts


def split_feed_by_agency(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the regional feed into one complete feed per operator.

    ``out`` defaults to ``agency_feeds`` under the shared folder.
    """
    return split_by_agency(read_raw_feed(spark, folder), out or shared_path(spark, "agency_feeds"))
