"""Tables that are replaced as a whole, feeds without optional files, and streamed downloads that arrive late.

All feeds and downloads here are made up for the test.
"""

import datetime as dt
import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from feedloom.plans.load import load_text_feed
from feedloom.plans.publish import read_table, replace_partitions, replace_table
from feedloom.streaming.archive_stream import archive_stream_ingest, run_archive_stream


def test_a_failed_write_leaves_the_rows_published_before(spark):
    replace_table(spark.range(3), "numbers", "versions")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id")), "numbers", "versions")
    assert read_table(spark, "numbers", "versions").count() == 3
    replace_table(spark.range(7), "numbers", "versions")
    assert read_table(spark, "numbers", "versions").count() == 7
    replace_table(spark.range(2).withColumn("more", F.lit("x")), "numbers", "versions")
    assert read_table(spark, "numbers", "versions").columns == ["id", "more"]


def test_a_feed_without_optional_files_loads_with_working_views(spark, tmp_path):
    files = {
        "stops": "stop_id,stop_name\n1,Central\n2,Harbour\n",
        "trips": "route_id,service_id,trip_id,direction_id\nR1,WK,T1,0\n",
        "stop_times": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,08:00:00,08:00:00,1,1\nT1,08:05:00,08:05:00,2,2\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.txt").write_text(text)
    counts = {r.table: r.published + r.quarantined for r in load_text_feed(spark, str(tmp_path), "partial_feed").collect()}
    assert {t for t, n in counts.items() if n} == set(files) and len(counts) == 11
    assert read_table(spark, "calendar", "partial_feed").count() == 0
    assert read_table(spark, "stop_times_by_stop", "partial_feed").count() == 0
    with pytest.raises(FileNotFoundError):
        load_text_feed(spark, os.path.dirname(__file__), "partial_feed")


def test_a_late_download_with_an_earlier_fetch_is_the_one_loaded(spark, tmp_path):
    def archive(name):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            z.writestr("agency.txt", f"agency_id,agency_name\nA1,{name}\n")
        return packed.getvalue()

    old, new = archive("Alpha Lines"), archive("Alpha Lines and Ferries")
    arrivals = [[(9002, 2, old)], [(9001, 1, old), (9003, 3, new)], [(9004, 4, old)]]
    folder = tmp_path / "feed_archives.parquet"
    folder.mkdir()

    def arrive(k):
        rows = [{"archive_id": i, "source": "late", "fetched_at": dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc), "content": content} for i, day, content in arrivals[k]]
        path = folder / f"part-{k}.parquet"
        pq.write_table(pa.Table.from_pylist(rows), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))

    def loaded():
        return sorted(r.archive_id for r in read_table(spark, "archive_agency").where("archive_id > 9000").select("archive_id").collect())

    arrive(0)
    assert [r.archive_id for r in archive_stream_ingest(spark, str(tmp_path)).collect()] == loaded() == [9002]
    arrive(1)
    arrive(2)
    assert sorted(r.archive_id for r in archive_stream_ingest(spark, str(tmp_path)).collect()) == loaded() == [9001, 9003]


def test_a_partitioned_table_may_start_without_rows(spark):
    rows = spark.createDataFrame([(1, "x")], "archive_id bigint, kind string")
    assert replace_partitions(rows.where("false"), "nothing_yet", "archive_id", "versions").count() == 0
    assert [tuple(r) for r in replace_partitions(rows, "nothing_yet", "archive_id", "versions").select("archive_id", "kind").collect()] == [(1, "x")]


def test_small_download_files_are_taken_together(spark, tmp_path):
    folder = tmp_path / "feed_archives.parquet"
    folder.mkdir()
    for k in range(3):
        rows = [{"archive_id": k, "source": "small", "fetched_at": dt.datetime(2026, 1, 1 + k, tzinfo=dt.timezone.utc), "content": b"no archive"}]
        pq.write_table(pa.Table.from_pylist(rows), folder / f"part-{k}.parquet")
    run_archive_stream(spark, str(folder), str(tmp_path / "together"))
    assert os.listdir(tmp_path / "together" / "facts") == ["batch=0"]
    run_archive_stream(spark, str(folder), str(tmp_path / "apart"), max_bytes_per_trigger=1)
    assert sorted(os.listdir(tmp_path / "apart" / "facts")) == ["batch=0", "batch=1", "batch=2"]
