"""Monitoring: readable sizes, the offline topic writer, and ingest delay quantiles."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute import event_time, framed_record
from tests.conftest import data_dir
from tickwise.operators import monitoring as M
from tickwise.session import new_work_dir
from tickwise.sources.topic import write_topic


@pytest.mark.parametrize("size,text", [
    (0, "0 bytes"), (10239, "10239 bytes"), (10240, "10 kB"), (10751, "10 kB"), (10752, "11 kB"),
    (10 * 1024 * 1024 - 1, "10 MB"), (10 * 1024 * 1024 - 513, "10239 kB"), (10 * 1024 * 1024 + 512 * 1024, "11 MB"),
    (5 * 1024**4, "5120 GB"), (20 * 1024**4, "20 TB"),
])
def test_pretty_size(spark, size, text):
    df = spark.createDataFrame([(size,)], "n bigint")
    assert df.select(M.pretty_size(F.col("n"))).first()[0] == text


def test_footprint_sums_file_sizes(spark):
    import os
    path = f"{data_dir('sf0.01')}/ticks.parquet"
    row = M.table_footprint(spark, path).first()
    assert row.total_bytes == os.path.getsize(path)


def test_topic_writer_keys_partitions_and_offsets(spark):
    base = data_dir("odd")
    records = spark.read.parquet(f"{base}/topic_records.parquet").select("key", "value")
    path = new_work_dir(spark, "topic_writer")
    out = write_topic(records, path, 5)
    rows = out.collect()
    assert len(rows) == records.count()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    for p in {r.partition for r in rows}:
        offsets = sorted(r.offset for r in rows if r.partition == p)
        assert offsets == list(range(len(offsets)))
    src = sorted((bytes(r.key) if r.key is not None else b"", bytes(r.value) if r.value is not None else b"")
                 for r in records.collect())
    got = sorted((bytes(r.key) if r.key is not None else b"", bytes(r.value) if r.value is not None else b"")
                 for r in rows)
    assert got == src
    again = write_topic(records, path, 5)
    assert again.count() == 2 * len(rows)
    assert again.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_ingest_delay_quantiles(spark):
    import json
    base = data_dir("sf0.01")
    schemas = {r["schema_id"]: json.loads(r["schema_json"])
               for r in pq.read_table(f"{base}/schema_versions.parquet").to_pylist()}
    delays = {}
    for r in pq.read_table(f"{base}/topic_records.parquet").to_pylist():
        sid, rec = framed_record(r["value"], schemas)
        if rec is None:
            continue
        from tests.brute import DEC, decimal_value
        if any(decimal_value(rec.get(f))[1] for f in DEC):
            continue
        t, imputed = event_time(rec["time"], None)
        if imputed:
            continue
        delays.setdefault(rec["product_id"], []).append((r["timestamp"] - t).total_seconds())
    got = M.ingest_delay_quantiles(spark.read.parquet(f"{base}/topic_records.parquet"),
                                   spark.read.parquet(f"{base}/schema_versions.parquet")).collect()
    assert {r.product_id for r in got} == set(delays)
    for r in got:
        values = sorted(delays[r.product_id])
        n = len(values)
        assert r.records == n and abs(r.max_delay - values[-1]) < 1e-6
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v - 1e-6)
            hi = sum(1 for x in values if x <= v + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
