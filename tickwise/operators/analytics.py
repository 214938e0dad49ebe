"""Market analytics over typed ticks: counts, windows, cross rates and candles."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.ordering import tick_order_key
from tickwise.functions.timeexpr import as_of_column, utc_day
from tickwise.operators.filters import filter_products, filter_trailing
from tickwise.schemas import MINUTE_STATS_PRODUCTS


def mean_as_double(col: str = "price") -> Column:
    """Mean of the non-NULL values: exact decimal sum, divided once in double."""
    return F.sum(col).cast("double") / F.count(col)


def tick_count(ticks: DataFrame) -> DataFrame:
    """Number of stored rows, repeats and NULLs included."""
    return ticks.agg(F.count(F.lit(1)).alias("tick_count"))


def distinct_products(ticks: DataFrame) -> DataFrame:
    """Distinct product ids under the column name ``message_count`` the dashboard uses."""
    return ticks.select(F.col("product_id").alias("message_count")).distinct()


def product_counts(ticks: DataFrame) -> DataFrame:
    """Rows per exact product id."""
    return ticks.groupBy("product_id").agg(F.count(F.lit(1)).alias("message_count"))


def window_stats(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Tumbling-window price statistics per product over all input rows.

    Windows are ``[start, end)`` aligned to 1970-01-01 UTC. ``tick_count`` counts every
    row; the price statistics skip NULL prices.
    """
    w = F.window("time", width)
    return (
        ticks.groupBy("product_id", w.alias("w"))
        .agg(
            mean_as_double("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("tick_count"),
        )
        .select(
            "product_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "avg_price", "min_price", "max_price", "tick_count",
        )
    )


def minute_stats(ticks: DataFrame, products: Iterable[str] = MINUTE_STATS_PRODUCTS,
                 width: str = "1 minute") -> DataFrame:
    """One-minute average, minimum, maximum and count for the chosen products."""
    return window_stats(filter_products(ticks, products), width)


def minute_average(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """One-minute average price for every product."""
    w = F.window("time", width)
    return (
        ticks.groupBy("product_id", w.alias("w"))
        .agg(mean_as_double("price").alias("avg_price"))
        .select("product_id", F.col("w.start").alias("window_start"), "avg_price")
    )


def price_ratio(numerator: str, denominator: str) -> Column:
    """One price column over another as doubles; NULL where the divisor is zero or missing."""
    return F.col(numerator).cast("double") / F.nullif(F.col(denominator).cast("double"), F.lit(0.0))


def cross_rate(ticks: DataFrame, numerator: str, denominator: str, bucket: str | None = None,
               n: int | None = 10, names: tuple[str, str, str] = ("num_price", "den_price", "rate"),
               time_name: str = "time") -> DataFrame:
    """Price of ``numerator`` over price of ``denominator`` at equal times.

    With ``bucket=None`` legs meet only at the identical instant; with a width such as
    ``'1 hour'`` they meet in the same bucket. Each leg is the greatest non-NULL price of
    its product there. The rate is a double, NULL when a leg is missing or the divisor is
    zero. Conditional aggregation aligns the legs in one scan and one shuffle, with no
    self-join. ``n`` keeps the newest ``n`` times (``None`` keeps all).
    """
    num_name, den_name, rate_name = names
    legs = filter_products(ticks, [numerator, denominator])
    key = F.col("time") if bucket is None else F.window("time", bucket).start
    out = (
        legs.groupBy(key.alias(time_name))
        .agg(
            F.max(F.when(F.col("product_id") == numerator, F.col("price"))).alias(num_name),
            F.max(F.when(F.col("product_id") == denominator, F.col("price"))).alias(den_name),
        )
        .withColumn(rate_name, price_ratio(num_name, den_name))
    )
    if n is not None:
        out = out.orderBy(F.col(time_name).desc()).limit(n)
    return out


def eth_btc_ratio(ticks: DataFrame, n: int | None = 10) -> DataFrame:
    """ETH-USD over BTC-USD at identical tick times, newest ``n`` times."""
    return cross_rate(ticks, "ETH-USD", "BTC-USD", None, n, ("eth_price", "btc_price", "eth_btc_ratio"))


def usd_eur_rate(ticks: DataFrame, n: int | None = 10) -> DataFrame:
    """BTC-USD over BTC-EUR at identical tick times (dollars per euro), newest ``n`` times."""
    return cross_rate(ticks, "BTC-USD", "BTC-EUR", None, n, ("btc_usd", "btc_eur", "usd_eur_rate"))


def cross_rate_buckets(ticks: DataFrame, numerator: str = "ETH-USD", denominator: str = "BTC-USD",
                       width: str = "1 hour") -> DataFrame:
    """Cross rate per time bucket over the whole table, without a row limit."""
    return cross_rate(ticks, numerator, denominator, width, None, time_name="bucket_start")


def trailing_average(ticks: DataFrame, as_of=None, d: str = "1 hour") -> DataFrame:
    """Mean price and row count per product over the trailing period."""
    return (
        filter_trailing(ticks, as_of, d)
        .groupBy("product_id")
        .agg(mean_as_double("price").alias("avg_price"), F.count(F.lit(1)).alias("tick_count"))
    )


def ohlc_aggregates(order_key: Column | None = None) -> list[Column]:
    """open/high/low/close/tick_count aggregates for rows ordered by time then sequence."""
    key = tick_order_key() if order_key is None else order_key
    return [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.count(F.lit(1)).alias("tick_count"),
    ]


def candles(ticks: DataFrame, width: str = "5 minutes") -> DataFrame:
    """OHLC candles per product and ``width`` bucket over all input rows."""
    return (
        ticks.withColumn("_k", tick_order_key())
        .groupBy("product_id", F.window("time", width).start.alias("bucket_start"))
        .agg(*ohlc_aggregates(F.col("_k")))
    )


def ohlc_candles(ticks: DataFrame, product: str = "BTC-USD", width: str = "5 minutes",
                 range_: str = "24 hours", as_of=None) -> DataFrame:
    """Candles of one product over the trailing range, oldest first.

    The trailing filter runs before bucketing, so the first candle may be partial.
    """
    rows = filter_trailing(filter_products(ticks, [product]), as_of, range_)
    return (
        candles(rows, width)
        .select(F.col("bucket_start").alias("time"), "product_id", "open", "high", "low", "close")
        .orderBy("time")
    )


def ohlc_all_products(ticks: DataFrame, widths_minutes: Iterable[int] = (1, 5, 60)) -> DataFrame:
    """Candles for every product at several widths over the whole table.

    Rows are ordered by time, sequence and price, NULL first. The table is scanned once,
    into candles of the widths' greatest common divisor, which then add up to every width.
    Rows that tie on time and sequence are settled first, so that all aggregates hold
    fixed-width values and no step sorts the ticks.
    """
    widths = [int(m) for m in widths_minutes]
    start = F.window("time", f"{math.gcd(*widths)} minutes").start
    ties = ticks.groupBy("product_id", start.alias("start"), tick_order_key().alias("key")).agg(
        F.min("price").alias("low"), F.max("price").alias("high"), F.count("price").alias("priced"), F.count(F.lit(1)).alias("n"))
    fine = ties.groupBy("product_id", "start").agg(
        F.min_by(F.when(F.col("priced") == F.col("n"), F.col("low")), "key").alias("open"), F.max_by("high", "key").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n").alias("n"))
    width = F.col("width_minutes").cast("bigint") * F.lit(60_000_000)
    micros = F.unix_micros("start")
    return (
        fine.withColumn("width_minutes", F.explode(F.array(*[F.lit(m) for m in widths])))
        .groupBy("product_id", "width_minutes", F.timestamp_micros(micros - F.pmod(micros, width)).alias("bucket_start"))
        .agg(F.min_by("open", "start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
             F.max_by("close", "start").alias("close"), F.sum("n").alias("tick_count"))
    )


def freshness(ticks: DataFrame, as_of=None) -> DataFrame:
    """Newest event time per product and its age in seconds at ``as_of``."""
    ref = as_of_column(as_of)
    return (
        ticks.groupBy("product_id")
        .agg(F.max("time").alias("last_update"))
        .withColumn("lag_seconds", (F.unix_micros(ref) - F.unix_micros("last_update")) / F.lit(1_000_000.0))
    )


def hourly_tick_counts(ticks: DataFrame) -> DataFrame:
    """Rows and priced rows per product and UTC hour."""
    return ticks.groupBy("product_id", F.window("time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count("price").alias("priced")
    )


def daily_product_summary(ticks: DataFrame) -> DataFrame:
    """Per product and UTC day: count, first and last times, and the day's OHLC."""
    key = tick_order_key()
    return ticks.groupBy("product_id", utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
    )
