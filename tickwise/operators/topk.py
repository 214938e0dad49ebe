"""Newest-row queries: top-k overall, newest per product, full sorts and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.ordering import newest_first, oldest_first, tick_order_key
from tickwise.operators.filters import filter_products
from tickwise.schemas import GAUGE_PRODUCTS, TICK_COLUMNS

QUOTE_COLUMNS = ("product_id", "price", "best_bid", "best_ask", "time")


def preview(ticks: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` stored rows; nothing is sorted."""
    return ticks.select(*TICK_COLUMNS).limit(n)


def newest_rows(ticks: DataFrame, n: int, columns: Iterable[str]) -> DataFrame:
    """The ``n`` newest rows overall, newest first.

    Ranked by time, sequence (NULL last) and product id, all descending. Sort plus limit
    plans as a per-partition top-``n`` merged on one task, so no full sort happens.
    """
    return ticks.orderBy(*newest_first("time", "sequence", "product_id")).limit(n).select(*columns)


def latest_quotes(ticks: DataFrame, n: int = 20) -> DataFrame:
    """The 20 newest ticks over all products with price and top of book."""
    return newest_rows(ticks, n, QUOTE_COLUMNS)


def recent_ticks(ticks: DataFrame, n: int = 10) -> DataFrame:
    """The 10 newest stored ticks."""
    return newest_rows(ticks, n, ("product_id", "price", "time"))


def latest_by_product(ticks: DataFrame) -> DataFrame:
    """Per product, the price and time of the newest row by (time, sequence).

    A hash aggregate with map-side combine: a hot product is reduced to one row per
    input partition before the shuffle.
    """
    key = tick_order_key()
    # The newest row's time is the greatest time, since time leads the order key; both
    # aggregates keep fixed-width buffers, so the plan stays a hash aggregate.
    return ticks.groupBy("product_id").agg(F.max_by("price", key).alias("price"), F.max("time").alias("time"))


def latest_price(ticks: DataFrame, products: Iterable[str] = GAUGE_PRODUCTS) -> DataFrame:
    """Each listed product's newest price and its time, however old; NULL prices kept."""
    return latest_by_product(filter_products(ticks, list(products))).select(
        "product_id", F.col("price").alias("value"), "time"
    )


def latest_per_product(ticks: DataFrame, n: int = 1) -> DataFrame:
    """The newest ``n`` rows of each product, ranked 1 (newest) to ``n``.

    ``row_number() <= n`` plans with a window group limit, so each input partition keeps
    at most ``n`` rows per product before the shuffle.
    """
    w = Window.partitionBy("product_id").orderBy(*newest_first("time", "sequence"))
    return (
        ticks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("product_id", "rank", "price", "best_bid", "best_ask", "time")
    )


def chronological(ticks: DataFrame) -> DataFrame:
    """All rows in ascending time, sequence (NULL first) and product order.

    A range-partitioned global sort: every task sorts one key range.
    """
    return ticks.select(*TICK_COLUMNS).orderBy(*oldest_first("time", "sequence", "product_id"))
