"""Loading typed feed tables into an external relational database over JDBC.

Every table is validated before the first write; each target table is then
emptied and refilled (``truncate`` keeps its definition, indexes and grants)
by Spark's parallel JDBC writer, one connection per write partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.typing import type_table
from feedloom.operators.validate import rule_counts
from feedloom.plans.load import FeedRejected
from feedloom.sources.feed import read_raw_table
from feedloom.specs import FEED_TABLES


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Replace the rows of ``table`` at ``url`` with ``df``, keeping the table's definition.

    ``partitions`` bounds the number of concurrent connections.
    """
    if not table.replace("_", "").replace(".", "").isalnum():
        raise ValueError(f"refusing table name {table!r}")
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.jdbc(url, table)


def read_jdbc_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return int(reader.load().first()[0])


def load_feed_jdbc(
    spark: SparkSession,
    folder: str,
    url: str,
    schema: str = "transit",
    properties: dict[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Write the typed form of each raw table to ``schema.<table>`` at ``url``.

    Any rule violation stops the load before the first write. Without
    ``strict``, all rows are written, with NULL for values that break a rule. Returns the row count
    read back from each target table.
    """
    raw = {t: read_raw_table(spark, folder, t) for t in FEED_TABLES}
    if strict:
        violations = reduce(lambda a, b: a.unionByName(b), [rule_counts(df, t) for t, df in raw.items()])
        found = violations.agg(F.sum("rows")).first()[0]
        if found:
            raise FeedRejected(f"{found} rule violations; nothing written")
    counts = []
    for t, df in raw.items():
        target = f"{schema}.{t}" if schema else t
        write_jdbc(type_table(df, t), url, target, properties)
        counts.append((t, read_jdbc_count(spark, url, target, properties)))
    return spark.createDataFrame(counts, "table string, rows bigint")
