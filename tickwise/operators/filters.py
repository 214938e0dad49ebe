"""Row filters over typed ticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timeexpr import as_of_column, interval, utc_day
from tickwise.schemas import MINUTE_STATS_PRODUCTS, SUBSCRIBED_PRODUCTS, TICKER_TYPE


def _product_list(products: str | Iterable[str]) -> list[str]:
    return [products] if isinstance(products, str) else list(products)


def filter_products(ticks: DataFrame, products: str | Iterable[str] = MINUTE_STATS_PRODUCTS) -> DataFrame:
    """Keep rows whose ``product_id`` equals one of ``products`` exactly.

    An empty list keeps nothing. The ``IN`` list reaches the Parquet scan as a pushed filter.
    """
    items = _product_list(products)
    if not items:
        return ticks.where(F.lit(False))
    return ticks.where(F.col("product_id").isin(items))


def filter_subscription(ticks: DataFrame, products: Iterable[str] = SUBSCRIBED_PRODUCTS,
                        channel: str = TICKER_TYPE) -> DataFrame:
    """Keep ``ticker`` rows of the subscribed products; case, spaces and hyphens matter."""
    return filter_products(ticks, products).where(F.col("type") == F.lit(channel))


def trailing_condition(as_of, d: str = "1 hour", time: str = "time") -> Column:
    """``time > as_of - d``: a strict lower bound and no upper bound."""
    return F.col(time) > as_of_column(as_of) - interval(d)


def filter_trailing(ticks: DataFrame, as_of=None, d: str = "1 hour") -> DataFrame:
    """Keep rows newer than ``as_of - d``; rows later than ``as_of`` are kept too.

    When the input carries the ``day`` partition column, a matching ``day`` bound is
    added so that a day-partitioned table skips the days before the window.
    """
    cond = trailing_condition(as_of, d)
    if "day" in ticks.columns:
        cond = cond & (F.col("day") >= utc_day(as_of_column(as_of) - interval(d)))
    return ticks.where(cond)
