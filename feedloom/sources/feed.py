"""Reading raw feed tables.

A raw feed table is all text: one column per header field, '' for an empty
field and NULL only where a short row ended early. Feeds arrive either as a
folder of Parquet tables (one ``<table>.parquet`` per table) or as a folder of
comma-separated ``<table>.txt`` files; both give the same all-string frame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.specs import FEED_TABLES, spec


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def empty_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """A raw table without rows, for feeds that leave out an optional file."""
    return spark.createDataFrame([], ", ".join(f"`{c.source}` string" for c in spec(table).columns))


def read_raw_feed(spark: SparkSession, folder: str, tables: Iterable[str] = FEED_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw_table(spark, folder, t) for t in tables}


def with_position(raw: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` recording where each row is stored.

    Together they give the stored order of a table without any global sort:
    files in name order, rows in file order.
    """
    return raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _reader(spark: SparkSession, quoted: bool, encoding: str):
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", "")
        .option("nullValue", "\u0000null\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
    )
    if quoted:
        return reader.option("quote", '"').option("escape", '"')
    return reader.option("quote", "\u0000")


# One field of a comma-separated line: a quoted field ('""' inside is a quote)
# or a run of non-commas, starting at the line start or after a comma.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]|"")*"|[^,]*)'
CORRUPT = "_corrupt_record"


def read_csv_table(spark: SparkSession, path: str, quoted: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """A comma-separated table file as all-text columns named by its header.

    Quotes follow RFC 4180 unless ``quoted`` is False, which splits at every
    comma. Multi-line values are not supported, so large files stay splittable.
    Empty fields are ''; fields missing from a short row are NULL.

    Spark's CSV reader returns NULL for every empty field, so rows are read
    with a corrupt-record column: in a well-formed row every NULL is an empty
    field, and for a ragged row the line's own field count says which fields
    it lacks. Exact ragged-row detection needs the CSV reader's column
    pruning off, so this switches it off for the session.
    """
    from pyspark.sql import types as T

    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    header = _reader(spark, quoted, encoding).csv(path).columns
    fields = [T.StructField(c, T.StringType()) for c in header] + [T.StructField(CORRUPT, T.StringType())]
    rows = _reader(spark, quoted, encoding).schema(T.StructType(fields)).option("columnNameOfCorruptRecord", CORRUPT).csv(path)
    pattern = FIELD_PATTERN if quoted else r"(?<=^|,)([^,]*)"
    present = F.when(F.col(CORRUPT).isNull(), F.lit(len(header))).otherwise(F.size(F.regexp_extract_all(F.col(CORRUPT), F.lit(pattern), 1)))
    return rows.select(
        *[F.when(F.col(f"`{c}`").isNull() & (F.lit(i) < present), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for i, c in enumerate(header)]
    )


def spread(df: DataFrame, *together: Column, min_gain: int = 4) -> DataFrame:
    """Spread rows over all cores when the input has far fewer splits than cores.

    Per-row typing and hashing are CPU-bound; a table stored as a few large
    row groups would otherwise run on a few cores only. The rows are
    repartitioned (one shuffle) only when that multiplies the usable cores by
    at least ``min_gain``; a large input already has enough splits and is
    returned unchanged. The split is round-robin: it names no column, so
    the optimizer still prunes unread columns below it, and Spark sorts rows
    before dealing them out, so a retried task gets the same rows. Rows that
    agree in ``together``, if given, are dealt out to the same core instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * min_gain > cores:
        return df
    return df.repartition(cores, *together)


def table_files(spark: SparkSession, folder: str) -> dict[str, tuple[str, int]]:
    """Table name to (path, bytes) for the files of a feed folder.

    A file feeds a table when its name ends in '.txt' exactly (so
    'stops.txt.bak' and 'STOPS.TXT' do not); the table is the name before
    that ending. Two files for one table are refused. The listing goes
    through Hadoop's file system API, so any storage Spark reads works.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, tuple[str, int]] = {}
    for status in fs.listStatus(path):
        if not status.isFile():
            continue
        name = status.getPath().getName()
        if not name.endswith(".txt") or name == ".txt":
            continue
        table = name[: -len(".txt")]
        if table in found:
            raise ValueError(f"two files feed table {table!r} in {folder}")
        found[table] = (status.getPath().toString(), int(status.getLen()))
    return found


def read_text_feed(spark: SparkSession, folder: str, quoted: bool = True, encoding: str = "UTF-8") -> dict[str, DataFrame]:
    """All-text tables of a folder of comma-separated ``<table>.txt`` files.

    Every table file is read, known or not; zero-byte files give no table
    (``text_feed_problems`` reports them).
    """
    return {t: read_csv_table(spark, p, quoted, encoding) for t, (p, n) in table_files(spark, folder).items() if n > 0}


def text_feed_problems(spark: SparkSession, folder: str, quoted: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Zero-byte table files and lines whose field count differs from the header.

    Each file is read as lines, and every line's fields are counted with the
    same quoting rule the reader uses; the header's own count comes from the
    CSV reader. Blank lines are skipped. Returns (table, kind, record).
    """
    schema_out = "table string, kind string, record string"
    files = table_files(spark, folder)
    out = spark.createDataFrame([(t, "empty_file", None) for t, (_, n) in files.items() if n == 0], schema_out)
    pattern = FIELD_PATTERN if quoted else r"(?<=^|,)([^,]*)"
    for table, (path, size) in files.items():
        if size == 0:
            continue
        width = len(_reader(spark, quoted, encoding).csv(path).columns)
        lines = spark.read.option("encoding", encoding).text(path)
        bad = lines.where((F.col("value") != "") & (F.size(F.regexp_extract_all(F.col("value"), F.lit(pattern), 1)) != width))
        out = out.unionByName(bad.select(F.lit(table).alias("table"), F.lit("malformed_row").alias("kind"), F.col("value").alias("record")))
    return out
