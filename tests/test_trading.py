"""Forecasts on made-up prices, and their error on stored ticks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.fixtures import tick_rows
from tickwise.operators.regular import backtest_averages, regular_prices
from tickwise.operators.turnover import dollar_turnover
from tickwise.schemas import TICK_SCHEMA


def test_trades_are_converted_at_the_rate_of_their_moment(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 5, minute, tzinfo=dt.timezone.utc)
    # Made-up ticks: (minute, product, price, whether it is a trade of size 2).
    rows = [(0, "ETH-GBP", "10", True), (1, "BTC-USD", "300", False), (2, "BTC-GBP", "200", False), (3, "ETH-GBP", "10", True),
            (4, "GBP-USD", "2", False), (4, "ETH-GBP", "10", True), (5, "GBP-USD", "9", False), (6, "GOLD", "5", True), (7, "ETH-USD", "7", True)]
    ticks = spark.createDataFrame(tick_rows([(i, p, at(m), price) for i, (m, p, price, _) in enumerate(rows)]), TICK_SCHEMA)
    traded = F.col("sequence").isin([i for i, r in enumerate(rows) if r[3]])
    ticks = ticks.withColumn("trade_id", F.when(traded, F.col("sequence"))).withColumn("last_size", F.lit(2).cast("decimal(20,8)"))
    found = {r.product_id: (r.trades, r.unconverted, r.turnover, r.share) for r in dollar_turnover(ticks.union(ticks)).collect()}
    # The first pound trade has no rate yet; the second goes through bitcoin, the third directly.
    assert found == {"ETH-GBP": (3, 1, 70.0, 70 / 84), "GOLD": (1, 1, None, None), "ETH-USD": (1, 0, 14.0, 14 / 84)}


def test_backtests_need_short_and_long_averages(spark):
    prices = regular_prices(spark.createDataFrame(tick_rows([(1, "A", dt.datetime(2024, 1, 1, 5), "2")]), TICK_SCHEMA))
    assert backtest_averages(prices).isEmpty() and backtest_averages(prices.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        backtest_averages(prices, [10], [10])
