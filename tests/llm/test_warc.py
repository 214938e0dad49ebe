import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from tickwise.llm import warc as W

PAGES = [(0, "http://a.example/x y", "<p>one</p>"), (1, None, None), (2, "http://a.example/WARC/1.1", "x" * 150_000), (3, "u", "<p>one</p>"),
         (4, "u", ""), (5, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1"), (6, "u", "é\r\n\r\n\r\n0\r\n\r\n" * 9000), (7, "u", "x" * 150_000)]


def archive(spark, tmp_path, **options):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("id", F.lit("clash")).withColumn("digest", F.lit(1))
    W.write_archive(pages, str(tmp_path / "w"), **options)
    return str(tmp_path / "w")


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_pages_come_back_whole(spark, tmp_path, compression):
    path = archive(spark, tmp_path, segment_bytes=10_000, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        rows = {r.record_id: r for r in W.read_archive(spark, path).collect()}
        records = W.read_records(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(PAGES)
    assert sum(r.record_type == "continuation" for r in records) > 15
    first = {}
    for i, _, html in PAGES:
        r, body = rows[f"<urn:page:{i}>"], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if body in first:
            assert (r.record_type, r.refers_to) == ("revisit", f"<urn:page:{first[body]}>")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
            first[body] = i


def test_short_payloads_may_be_stored_each_time(spark, tmp_path):
    rows = W.read_archive(spark, archive(spark, tmp_path, min_revisit_bytes=11)).collect()
    assert {r.record_id for r in rows if r.record_type == "revisit"} == {"<urn:page:7>"}


def test_incomplete_records_have_no_payload(spark):
    schema = W.RECORD
    part = lambda n, total, block: (f"r{n}", "response" if n == 1 else "continuation", "u", None, None, None if n == 1 else "r1", n, total, block)
    whole = [part(2, None, b"lo "), part(1, None, b"hel"), part(3, 11, b"world"), part(2, None, b"lo ")]
    assert [bytes(r.block) for r in W.reassemble(spark.createDataFrame(whole, schema)).collect()] == [b"hello world"]
    for broken in (whole[1:3], whole[:2], [*whole[:2], part(3, 12, b"world")]):
        assert [r.block for r in W.reassemble(spark.createDataFrame(broken, schema)).collect()] == [None]


def test_chunked_framing():
    for body in (b"", b"abc", b"WARC/1.1" * 5000, b"x" * 20_000):
        assert W.decode_chunked(W.encode_chunked(body)) == body
        assert b"WARC/1.1" not in W.encode_chunked(body)
    assert W.decode_chunked(b"3;note=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    for bad in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"zz\r\nabc", b"3\r\nabc\r\n"):
        assert W.decode_chunked(bad) is None


def test_empty_table(spark, tmp_path):
    W.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "e"))
    assert W.read_archive(spark, str(tmp_path / "e")).count() == 0


def test_every_row_comes_back_whatever_its_id(spark, tmp_path):
    long = "y" * 150_000
    rows = [(None, "u", "a"), (None, "u", "b"), (None, "u", long), (4, "u", long), (4, "u", long), (4, "u", "c"), (5, "u", "c"), (6, None, None)]
    path = tmp_path / "pages.parquet"
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(str(path))
    got = W.archived_pages(spark, str(tmp_path)).collect()
    want = []
    for i, _, html in rows:
        body = (html or "").encode()
        want.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()))
    assert sorted((tuple(r[:3]) for r in got), key=str) == sorted(want, key=str)
    assert sorted((r.page_id, r.refers_to) for r in got if r.record_type == "revisit" and r.page_id) == [(4, 4), (5, 4)]
    assert [r.refers_to for r in got if r.record_type == "revisit" and not r.page_id] == [4]
