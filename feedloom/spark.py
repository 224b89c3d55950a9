"""A SparkSession configured for feed jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "feedloom") -> SparkSession:
    """Session with adaptive execution, UTC time and the UI off.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle per partition); adaptive execution then
    coalesces small partitions and splits skewed join partitions at run time.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints of iterative jobs are removed by Spark once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Zip archives reach Python in Arrow batches; bound a batch by bytes, not only rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
