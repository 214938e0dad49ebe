"""Feed frames: one case per reject rule, and agreement with the plain-Python rules."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.brute import DEC, decimal_value, event_time, frame_reason
from tests.conftest import data_dir
from tickwise.operators import frames as FR
from tickwise.schemas import FRAME_SCHEMA
from tickwise.session import configure

UTC = dt.timezone.utc
LANDED = dt.datetime(2026, 3, 8, 12, 0, tzinfo=UTC)
BASE = ('"type":"ticker","sequence":1,"product_id":"BTC-USD","price":"1.5",'
        '"time":"2026-03-08T12:00:07.123456Z"')

# Made-up frames, one per rule; the id is the expected outcome's label.
CASES = [
    (1, "{" + BASE + "}", None),
    (2, "{bad", "malformed_json"),
    (3, "[1]", "malformed_json"),
    (4, "", "malformed_json"),
    (5, "﻿{" + BASE + "}", "malformed_json"),
    (6, '{"type":"subscriptions","channels":[]}', "missing_required"),
    (7, '{"type":"ticker","product_id":"BTC-USD","time":null}', "missing_required"),
    (8, '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","price":1.5}', "wrong_type"),
    (9, '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","sequence":"1"}', "wrong_type"),
    (10, "{" + BASE + ',"extra":{"deep":[1,2]}}', None),
    (11, '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","price":"abc"}', "bad_decimal"),
    (12, '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","price":"1000000000000"}', "bad_decimal"),
    (13, '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","price":"NaN"}', "bad_decimal"),
    (14, '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","best_bid":"-"}', "bad_decimal"),
    (15, "{" + BASE + "} trailing", "malformed_json"),
    (16, '{"type":"ticker","product_id":"X","product_id":"ETH-USD","time":"2026-03-08T12:00:00Z"}', None),
    (17, "{" + BASE + "} {" + BASE + "}", "malformed_json"),
    (18, "{" + BASE + "}}", "malformed_json"),
    (19, "{" + BASE + ',"note":"}{"}', None),
    (20, " {" + BASE + "}\n", None),
]


@pytest.fixture(scope="module")
def frames(spark):
    configure(spark)
    rows = [(i, LANDED, text) for i, text, _ in CASES]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_each_rule(spark, frames):
    typed = {r.frame_id: r.reject_reason for r in FR.typed_frames(frames).collect()}
    assert typed == {i: reason for i, _, reason in CASES}


def test_repeated_name_keeps_last(spark, frames):
    parsed = {r.frame_id: r.product_id for r in FR.parse_frames(frames).collect()}
    assert parsed[16] == "ETH-USD"


@pytest.mark.parametrize("text,expected", [
    ("0", Decimal("0")), ("1e3", Decimal("1000")), (" 1.5 ", Decimal("1.5")), ("", None),
    ("0.000000005", Decimal("0.00000001")), ("-0.000000005", Decimal("-0.00000001")),
    ("999999999999.99999999", Decimal("999999999999.99999999")),
])
def test_decimal_values(spark, text, expected):
    configure(spark)
    body = '{"type":"ticker","product_id":"BTC-USD","time":"2026-03-08T12:00:00Z","price":"%s"}' % text
    df = spark.createDataFrame([(1, LANDED, body)], FRAME_SCHEMA)
    row = FR.normalize_ticks(df).first()
    assert row.price == expected


@pytest.mark.parametrize("text,expected,imputed", [
    ("2024-01-01T02:00:07+02:00", dt.datetime(2024, 1, 1, 0, 0, 7), False),
    ("2024-01-01 00:00:07.1234567", dt.datetime(2024, 1, 1, 0, 0, 7, 123456), False),
    ("2024-01-01T00:00:07", dt.datetime(2024, 1, 1, 0, 0, 7), False),
    ("", None, True), ("junk", None, True), ("2024", None, True), ("12:30:00", None, True),
    ("20240101T000007Z", None, True), ("2024-02-30T00:00:00Z", None, True),
])
def test_event_times(spark, text, expected, imputed):
    configure(spark)
    body = '{"type":"ticker","product_id":"BTC-USD","time":"%s"}' % text
    row = FR.parse_event_time(spark.createDataFrame([(1, LANDED, body)], FRAME_SCHEMA)).first()
    assert row.time_imputed is imputed
    assert row.time == (LANDED.replace(tzinfo=None) if imputed else expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python_rules(spark, folder):
    configure(spark)
    path = f"{data_dir(folder)}/feed_frames.parquet"
    source = pq.read_table(path).to_pylist()
    want_reason, want_rows = {}, {}
    for fr in source:
        reason, obj = frame_reason(fr["value"])
        if reason is None:
            values = {f: decimal_value(obj.get(f)) for f in DEC}
            if any(bad for _, bad in values.values()):
                reason = "bad_decimal"
            else:
                t, imp = event_time(obj["time"], fr["received_at"])
                want_rows[fr["frame_id"]] = (t, imp, obj["product_id"], obj.get("sequence"),
                                             *[values[f][0] for f in DEC])
        want_reason[fr["frame_id"]] = reason
    frames = spark.read.parquet(path)
    got_reason = {r.frame_id: r.reject_reason for r in FR.typed_frames(frames).collect()}
    assert got_reason == want_reason
    got_rows = {
        r.frame_id: (r.time.replace(tzinfo=UTC), r.time_imputed, r.product_id, r.sequence, *[r[f] for f in DEC])
        for r in FR.normalize_ticks(frames).collect()
    }
    assert got_rows == want_rows
    accepted = FR.backfill_rows(frames).count()
    subscribed = sum(1 for k, v in want_rows.items() if v[2] in ("BTC-USD", "ETH-USD", "BTC-EUR", "ETH-EUR")
                     and frame_reason([f for f in source if f["frame_id"] == k][0]["value"])[1]["type"] == "ticker")
    assert accepted == subscribed
