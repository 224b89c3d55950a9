"""Writing typed tables and views to the catalog database.

Each version of a table is written to a folder of its own, and the catalog
entry then points to it, so a rerun replaces, never appends, and a write that
fails leaves the rows published before. Views are defined over the published
tables with ``CREATE OR REPLACE VIEW``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import DATABASE, ensure_database


def qualified(name: str, database: str = DATABASE) -> str:
    if not name.replace("_", "").isalnum() or not database.replace("_", "").isalnum():
        raise ValueError(f"refusing identifier {database}.{name}: only letters, digits and '_' are allowed")
    return f"`{database}`.`{name}`"


def database_location(spark: SparkSession, database: str = DATABASE) -> str:
    ensure_database(spark, database)
    rows = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
    info = {r[0]: r[1] for r in rows}
    return str(info.get("Location") or info.get("location")).rstrip("/")


def table_location(spark: SparkSession, name: str, database: str = DATABASE) -> str:
    qualified(name, database)
    return f"{database_location(spark, database)}/{name}"


def replace_table(df: DataFrame, name: str, database: str = DATABASE, form: str = "parquet") -> DataFrame:
    """Replace table ``database.name`` with ``df`` as a whole; return the stored table.

    The rows go to a new folder under the table's own, and only then does the
    catalog entry move there, in one step unless the columns changed. Readers
    of the version before keep its files; removing old versions is left to
    the owner of the warehouse. ``form`` is ``parquet`` or ``json`` (one
    document per line, empty fields included).
    """
    # Most tables lead with ids of hex text, which zstd stores in less space.
    options = {"compression": "zstd"} if form == "parquet" else {"ignoreNullFields": "false"}
    spark = df.sparkSession
    target = qualified(name, database)
    location = f"{table_location(spark, name, database)}/version-{uuid.uuid4().hex}"
    df.write.format(form).options(**options).save(location)
    if spark.catalog.tableExists(f"{database}.{name}") and spark.table(target).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        # Parquet files know their columns' types, text does not.
        columns = "" if form == "parquet" else "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ")"
        spark.sql(f"CREATE TABLE {target} {columns} USING {form} LOCATION '{location}'")
    return spark.table(target)


def read_table(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """A published table or view, read back from the catalog."""
    return spark.table(qualified(name, database))


ROUTE_TO_STOP_VIEW = """
CREATE OR REPLACE VIEW {db}.`route_to_stop` AS
SELECT {g}concat(g.route_id, g.stop_id, CAST(g.direction_id AS STRING)) AS id,
       g.route_id, g.stop_id, g.direction_id, g.stop_sequence
FROM (
  SELECT {st}tr.route_id, st.stop_id, tr.direction_id, max(st.stop_sequence) AS stop_sequence
  FROM {db}.`stop_times` st
  JOIN (SELECT DISTINCT {own}id, route_id, direction_id FROM {db}.`trips`) tr ON tr.id = st.trip_id{st_tr}
  GROUP BY {st}tr.route_id, st.stop_id, tr.direction_id
) g
LEFT SEMI JOIN {db}.`stops` sp ON sp.id = g.stop_id{g_sp}
"""

STOP_TIMES_BY_STOP_VIEW = """
CREATE OR REPLACE VIEW {db}.`stop_times_by_stop` AS
SELECT {st}st.id, st.trip_id, st.arrival_time, st.departure_time, st.stop_id, st.stop_sequence,
       st.stop_headsign, st.pickup_type, st.drop_off_type, st.shape_dist_traveled,
       p.start_date, p.end_date, p.monday, p.tuesday, p.wednesday, p.thursday, p.friday,
       p.saturday, p.sunday, p.route_id
FROM {db}.`stop_times` st
JOIN (
  SELECT DISTINCT {t}t.id AS trip, c.start_date, c.end_date, c.monday, c.tuesday, c.wednesday,
         c.thursday, c.friday, c.saturday, c.sunday, t.route_id
  FROM {db}.`trips` t JOIN {db}.`calendar` c ON c.service_id = t.service_id{t_c}
) p ON p.trip = st.trip_id{st_p}
"""


def define_views(spark: SparkSession, database: str = DATABASE, by: tuple[str, ...] = ()) -> None:
    """(Re)define the two views over the published tables of ``database``.

    Where the tables hold several feeds, ``by`` names the columns that tell them
    apart: they lead the views, and rows meet only rows of their own feed.
    """
    keys = {k: "".join(f"{k}.{c}, " for c in by) for k in ("g", "st", "t")} | {"own": "".join(f"{c}, " for c in by)}
    pairs = {f"{a}_{b}": "".join(f" AND {a}.{c} = {b}.{c}" for c in by) for a, b in (("st", "tr"), ("g", "sp"), ("t", "c"), ("st", "p"))}
    for view in (ROUTE_TO_STOP_VIEW, STOP_TIMES_BY_STOP_VIEW):
        spark.sql(view.format(db=f"`{database}`", **keys, **pairs))


def replace_partitions(df: DataFrame, name: str, partition: str, database: str = DATABASE) -> DataFrame:
    """Write ``df`` into table ``database.name`` partitioned by the integer column ``partition``.

    Only the partitions present in ``df`` are replaced; others stay. Rewriting a partition is idempotent.
    """
    spark = df.sparkSession
    target = qualified(name, database)
    location = table_location(spark, name, database)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(location)
    if spark.catalog.tableExists(f"{database}.{name}"):
        written = [int(r[0]) for r in df.select(partition).distinct().collect()]
        if written:
            added = " ".join(f"PARTITION (`{partition}` = {value})" for value in written)
            spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {added}")
    else:
        # Columns are named, since a table without rows has no file to take them from.
        fields = [f for f in df.schema if f.name != partition] + [df.schema[partition]]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{location}'")
        spark.catalog.recoverPartitions(f"{database}.{name}")
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(target)


def drop_partition(spark: SparkSession, name: str, partition: str, value: int, database: str = DATABASE) -> None:
    """Take one partition out of a table, if both exist. Its files stay for the owner of the warehouse to remove."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified(name, database)} DROP IF EXISTS PARTITION (`{partition}` = {int(value)})")
