"""Session-level helpers: shared storage locations and lineage cuts.

Jobs that iterate or stage data write to the shared folder the cluster names
in ``spark.checkpoint.dir``. When a session does not set it (a notebook or a
test), the folder ``_feedloom`` under the SQL warehouse is used, which is
shared storage wherever the warehouse is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DATABASE = "transit"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staging, checkpoints and exports."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_feedloom"
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whichever file system Spark resolves it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_path(spark, "checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used between rounds of iterative jobs so that a lost executor recomputes
    from the last round, not from the start, and plans stay small.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    # Writing a checkpoint recomputes its input unless that input is held;
    # hold it only while the checkpoint is written, then release it.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of results that nobody holds any more.

    Spark deletes them when the driver's memory is cleaned, which may not happen
    for hours. A job that has just reduced a large shuffle to a small result
    calls this, so that the disk does not fill up with what is done. Spark's own
    listeners let go of a result shortly after it is there, hence the second look.
    """
    import gc
    import time

    for pause in (0.5, 0):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``feedloom`` importable in Python workers by adding a zip of it to the session.

    Jobs whose tasks run Python (zip reading, extraction, streaming sinks)
    call this first. Where the package is installed on every executor this
    adds nothing needed but does no harm. The zip is built once per session
    in the shared folder, named by a hash of the package's sources.
    """
    import hashlib
    import io
    import zipfile

    import pyarrow.fs as pafs

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    digest = hashlib.sha256()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if not name.endswith(".py"):
                    continue
                full = os.path.join(root, name)
                arc = os.path.relpath(full, parent)
                with open(full, "rb") as fh:
                    data = fh.read()
                digest.update(arc.encode() + b"\0" + data)
                zf.writestr(arc, data)
    target = shared_path(spark, "packages", f"feedloom-{digest.hexdigest()[:16]}.zip")
    if target.startswith("file:") or "://" not in target:
        fs, path = pafs.LocalFileSystem(), local_path(target)
    else:
        fs, path = pafs.FileSystem.from_uri(target)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        fs.create_dir(os.path.dirname(path), recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(buf.getvalue())
    sc.addPyFile(target if "://" in target or target.startswith("file:") else os.path.abspath(path))
    _SHIPPED.add(key)


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent driver-side actions (one Spark job each) on a few threads.

    Spark schedules the jobs side by side, so small tables fill idle cores
    while a large one runs. Returns each task's result under its key; the
    first failure is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1 or workers <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        results, error = {}, None
        for k, fut in futures.items():
            try:
                results[k] = fut.result()
            except Exception as e:
                error = error or e
    if error is not None:
        raise error
    return results
