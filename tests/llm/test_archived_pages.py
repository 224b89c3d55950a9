"""Archives whose payloads hold records with lengths that no archive has; all payloads are made up."""

import hashlib

from feedloom.llm import warc


def test_any_payload_survives(spark, tmp_path):
    header = "WARC/1.0\r\nWARC-Type: revisit\r\nContent-Length: {}\r\n\r\nx\r\n\r\n"
    payloads = [header.format(n) for n in ("9" * 25, "1" * 5000, "-1", "", "٣", "0", "1")] + [None, "", "p" * 999, "p" * 999, "q" * 1000, "q" * 1000]
    pages = spark.createDataFrame([(k, None, p, "x") for k, p in enumerate(payloads)], "page_id long, url string, html string, id string")
    folder = str(tmp_path)
    pages.write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, folder).collect()}
    want = {k: (len((p or "").encode()), hashlib.sha1((p or "").encode()).hexdigest(), "response", None) for k, p in enumerate(payloads)}
    want[11] = (*want[11][:2], "revisit", 12)
    assert got == want


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).collect() == []
