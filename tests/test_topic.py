"""Avro framing and the topic load: known bytes, round trips and a separate decoder."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute import DEC, decimal_value, event_time, framed_record
from tests.conftest import data_dir
from tickwise.functions.avro import encode_wire, header_schema_id
from tickwise.operators import records as RC
from tickwise.plans.ingest import encode_ticks_frame
from tickwise.schemas import WIRE_SCHEMA
from tickwise.session import configure

# The first golden tick as a wire tick, framed under schema 100001 (header, then body).
KNOWN_HEADER = "00000186a1"
KNOWN_BODY = ("0c7469636b657202020e4254432d5553440206313030000000000000000036323032342d30312d3031"
              "5430303a30303a30302e3030303030305a0000")


def test_known_bytes(spark):
    row = {n: None for n in WIRE_SCHEMA.names}
    row.update(type="ticker", sequence=1, product_id="BTC-USD", price="100", time="2024-01-01T00:00:00.000000Z")
    df = spark.createDataFrame([row], WIRE_SCHEMA)
    assert df.select(F.lower(F.hex(encode_wire(100001)))).first()[0] == KNOWN_HEADER + KNOWN_BODY


@pytest.mark.parametrize("n", [0, -1, 1, 63, 64, -65, 300, 2**31, -2**63, 2**63 - 1])
def test_long_round_trip(spark, n):
    from tests.brute import _varint
    from tickwise.functions.avro import zigzag_varint
    raw = spark.createDataFrame([(n,)], "n bigint").select(zigzag_varint("n")).first()[0]
    assert _varint(bytes(raw), 0) == (n, len(raw))


def _schemas(folder):
    rows = pq.read_table(f"{data_dir(folder)}/schema_versions.parquet").to_pylist()
    return {r["schema_id"]: json.loads(r["schema_json"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_then_decode_gives_back_ticks(spark, folder):
    configure(spark)
    ticks = spark.read.parquet(f"{data_dir(folder)}/ticks.parquet")
    schemas = _schemas(folder)

    def stored(r):
        return (r.product_id, r.type or "", r.sequence, r.trade_id, r.side, *[r[f] for f in DEC], r.time)

    def decoded(e):
        sid, rec = framed_record(bytes(e.value), schemas)
        assert sid == 100001 and bytes(e.key).decode() == rec["product_id"]
        return (rec["product_id"], rec["type"], rec["sequence"], rec["trade_id"], rec["side"],
                *[decimal_value(rec[f])[0] for f in DEC], event_time(rec["time"], None)[0].replace(tzinfo=None))

    key = lambda t: tuple((x is None, str(x)) for x in t)
    want = sorted((stored(r) for r in ticks.collect()), key=key)
    got = sorted((decoded(e) for e in encode_ticks_frame(ticks).collect()), key=key)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_separate_decoder(spark, folder):
    configure(spark)
    base = data_dir(folder)
    schemas = _schemas(folder)
    records = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    want_reject, want_loaded = {}, {}
    for r in records:
        key = (r["partition"], r["offset"])
        sid, rec = framed_record(r["value"], schemas)
        if rec is None:
            want_reject[key] = "undecodable"
            continue
        values = {f: decimal_value(rec.get(f)) for f in DEC}
        if any(bad for _, bad in values.values()):
            want_reject[key] = "bad_decimal"
            continue
        t, imp = event_time(rec["time"], r["timestamp"])
        want_loaded[key] = (rec["product_id"], rec["sequence"], t, imp, *[values[f][0] for f in DEC])
    topic = spark.read.parquet(f"{base}/topic_records.parquet")
    registry = spark.read.parquet(f"{base}/schema_versions.parquet")
    typed = RC.typed_records(topic, registry)
    got_reject = {(r.partition, r.offset): r.reason for r in RC.rejected_records(typed).collect()}
    assert got_reject == want_reject
    got = {
        (r.partition, r.offset): (r.product_id, r.sequence, r.time.replace(tzinfo=want_loaded[(r.partition, r.offset)][2].tzinfo),
                                  r.time_imputed, *[r[f] for f in DEC])
        for r in typed.where("reject_reason IS NULL").collect()
    }
    assert got == want_loaded
    assert len(got) + len(got_reject) == len(records)


def test_header_schema_id(spark):
    df = spark.createDataFrame([(bytes.fromhex("00000186a2ff"),), (bytes.fromhex("0100000001"),), (b"\x00\x01",), (None,)],
                               "value binary")
    assert [r[0] for r in df.select(header_schema_id(F.col("value"))).collect()] == [100002, None, None, None]


def test_versions_conform(spark):
    configure(spark)
    base = data_dir("sf0.01")
    topic = spark.read.parquet(f"{base}/topic_records.parquet")
    registry = spark.read.parquet(f"{base}/schema_versions.parquet")
    decoded = RC.decode_ticks(topic, registry)
    v2 = decoded.where("schema_id = 100002")
    assert v2.count() > 0
    assert v2.where("volume_30d IS NOT NULL").count() == 0
    assert decoded.where("schema_id = 100001 AND venue IS NOT NULL").count() == 0
    assert "venue" not in RC.conform_versions(topic, registry).columns
