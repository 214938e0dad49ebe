"""Alerts, gaps and approximate aggregates against plain statements of their rules."""

import math

import pytest

from tests.conftest import data_dir
from tickwise.operators import approx, quality
from tickwise.sources.tables import read_table, read_ticks


def _band(price, bands):
    hit = [b for lb, b in sorted(bands, reverse=True) if lb <= price]
    return hit[0] if hit else "base"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_alerts(spark, folder):
    ticks = read_ticks(spark, data_dir(folder))
    thresholds = read_table(spark, data_dir(folder), "gauge_thresholds")
    bands = {}
    for r in thresholds.distinct().collect():
        bands.setdefault(r.product_id, []).append((r.lower_bound, r.band))
    rows = [r for r in ticks.collect() if r.product_id in bands and r.price is not None]
    rows.sort(key=lambda r: (r.product_id, r.time, -1 if r.sequence is None else 0, r.sequence or 0, r.price))
    want, prev = [], {}
    for r in rows:
        b = _band(r.price, bands[r.product_id])
        if r.product_id in prev and prev[r.product_id] != b:
            want.append((r.product_id, r.time, r.sequence, r.price, prev[r.product_id], b))
        prev[r.product_id] = b
    got = [tuple(r) for r in quality.price_alerts(ticks, thresholds).collect()]
    key = lambda x: (x[0], x[1], -1 if x[2] is None else 0, x[2] or 0, x[3])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_sequence_gaps_cross_bucket_boundaries(spark):
    # Made-up sequences straddling the fine (2^20) and coarse (2^40) bucket edges.
    seqs = [5, 6, 9, 2**20 - 1, 2**20 + 3, 2**40 - 2, 2**40 + 1, 2**41, -3, -1]
    rows = [("P", s) for s in seqs] + [("P", 6), ("Q", 1), ("Q", None)]
    df = spark.createDataFrame(rows, "product_id string, sequence bigint")
    got = sorted((r.after_sequence, r.before_sequence, r.missing) for r in quality.sequence_gaps(df).collect())
    s = sorted(set(seqs))
    want = sorted((a, b, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, folder):
    ticks = read_ticks(spark, data_dir(folder))
    exact = {}
    rows_per_hour = {}
    for r in ticks.select("time", "product_id").collect():
        h = r.time.replace(minute=0, second=0, microsecond=0)
        exact.setdefault(h, set()).add(r.product_id)
        rows_per_hour[h] = rows_per_hour.get(h, 0) + 1
    got = {r.hour_start: r.active_products for r in approx.approx_distinct_products(ticks).collect()}
    assert set(got) == set(exact)
    for h, est in got.items():
        n = len(exact[h])
        assert abs(est - n) <= math.ceil(0.05 * n)
        assert est <= rows_per_hour[h]


def test_approx_quantiles_rank_bound(spark):
    ticks = read_ticks(spark, data_dir("sf0.01"))
    prices = {}
    for r in ticks.where("price IS NOT NULL").collect():
        prices.setdefault((r.product_id, r.time.date()), []).append(r.price)
    for r in approx.approx_price_quantiles(ticks).collect():
        values = sorted(prices[(r.product_id, r.day)])
        n = len(values)
        assert r.priced == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
