"""Operators on the golden ticks give the values worked out by hand."""

from decimal import Decimal

from tests.fixtures import GOLDEN_AS_OF, at, golden_ticks
from tickwise.operators import analytics as A
from tickwise.operators import filters, series, topk


def _d(x):
    return None if x is None else Decimal(x)


def test_counts(spark):
    t = golden_ticks(spark)
    assert A.tick_count(t).first()["tick_count"] == 13
    assert A.distinct_products(t).count() == 4
    counts = {r.product_id: r.message_count for r in A.product_counts(t).collect()}
    assert counts == {"BTC-USD": 7, "ETH-USD": 2, "BTC-EUR": 2, "ETH-EUR": 2}


def test_minute_stats(spark):
    rows = {(r.product_id, r.window_start.minute): (r.avg_price, r.min_price, r.max_price, r.tick_count)
            for r in A.minute_stats(golden_ticks(spark)).collect()}
    assert rows == {
        ("BTC-USD", 0): (105.0, _d("100"), _d("110"), 2),
        ("BTC-USD", 1): (None, None, None, 1),
        ("BTC-USD", 4): (92.5, _d("90"), _d("95"), 2),
        ("BTC-USD", 5): (None, None, None, 1),
        ("BTC-USD", 6): (120.0, _d("120"), _d("120"), 1),
        ("ETH-USD", 0): (6.0, _d("5"), _d("7"), 2),
    }


def test_minute_average(spark):
    rows = A.minute_average(golden_ticks(spark)).collect()
    assert len(rows) == 9
    assert sum(r.avg_price is None for r in rows) == 2


def test_ratios(spark):
    eth = A.eth_btc_ratio(golden_ticks(spark)).collect()
    assert len(eth) == 7
    assert [(r.time, r.eth_btc_ratio) for r in eth if r.eth_btc_ratio is not None] == [(at(0, 0).replace(tzinfo=None), 0.05)]
    usd = {r.time: (r.btc_usd, r.btc_eur, r.usd_eur_rate) for r in A.usd_eur_rate(golden_ticks(spark)).collect()}
    assert len(usd) == 6
    assert [k for k, v in usd.items() if v[2] is not None] == [at(0, 0).replace(tzinfo=None)]
    assert usd[at(0, 0).replace(tzinfo=None)][2] == 1.25
    assert usd[at(0, 6).replace(tzinfo=None)] == (_d("120"), _d("0"), None)


def test_trailing_average(spark):
    rows = {r.product_id: (r.avg_price, r.tick_count)
            for r in A.trailing_average(golden_ticks(spark), GOLDEN_AS_OF).collect()}
    assert rows == {"BTC-USD": (103.75, 6), "BTC-EUR": (0.0, 1), "ETH-USD": (7.0, 1), "ETH-EUR": (4.0, 2)}


def test_ohlc(spark):
    rows = [(r.time.minute, r.open, r.high, r.low, r.close)
            for r in A.ohlc_candles(golden_ticks(spark), as_of=GOLDEN_AS_OF, range_="24 hours").collect()]
    assert rows == [(0, _d("100"), _d("110"), _d("90"), _d("95")), (5, None, _d("120"), _d("120"), _d("120"))]


def test_freshness(spark):
    rows = {r.product_id: r.lag_seconds for r in A.freshness(golden_ticks(spark), GOLDEN_AS_OF).collect()}
    assert rows == {"BTC-USD": 3240.0, "BTC-EUR": 3240.0, "ETH-USD": 3570.0, "ETH-EUR": 3180.0}


def test_price_series_strict_bound(spark):
    rows = series.price_series(golden_ticks(spark), GOLDEN_AS_OF).collect()
    assert len(rows) == 10
    times = [r.time for r in rows]
    assert times == sorted(times)


def test_trailing_filter_keeps_rows_after_as_of(spark):
    t = golden_ticks(spark)
    # Strictly after 00:00:00: everything but the three rows at exactly 00:00:00.
    assert filters.filter_trailing(t, at(0, 5), "5 minutes").count() == 10


def test_latest_price(spark):
    rows = {r.product_id: (r.value, r.time) for r in topk.latest_price(golden_ticks(spark)).collect()}
    assert rows["BTC-USD"] == (_d("120"), at(0, 6).replace(tzinfo=None))
    assert rows["BTC-EUR"] == (_d("0"), at(0, 6).replace(tzinfo=None))


def test_latest_per_product_and_quotes(spark):
    t = golden_ticks(spark)
    first = {r.product_id: r.time.minute for r in topk.latest_per_product(t, 1).collect()}
    assert first == {"BTC-USD": 6, "BTC-EUR": 6, "ETH-USD": 0, "ETH-EUR": 7}
    two = topk.latest_per_product(t, 2).where("product_id = 'ETH-EUR'").collect()
    assert sorted(r.rank for r in two) == [1, 2]
    quotes = topk.latest_quotes(t, 3).collect()
    # Tied at 00:06, the greater sequence (BTC-EUR's 10) ranks first.
    assert [r.product_id for r in quotes] == ["ETH-EUR", "ETH-EUR", "BTC-EUR"]


def test_candle_bounds_hold(spark):
    for r in A.ohlc_all_products(golden_ticks(spark)).collect():
        for v in (r.open, r.close):
            if v is not None:
                assert r.low <= v <= r.high
