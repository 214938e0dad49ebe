"""Dashboard gauges: newest price per product and its colour band."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.bands import band_of, band_table
from tickwise.functions.joins import join_small
from tickwise.operators.topk import latest_by_product, latest_price
from tickwise.schemas import GAUGE_PRODUCTS


def gauge_bands(ticks: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per product of ``thresholds`` present in ``ticks``: newest price, time, band."""
    # The newest row of every product is one hash aggregation over the scan; the inner
    # join then keeps the products that have bands, with one size check.
    latest = latest_by_product(ticks)
    return join_small(latest, band_table(thresholds), "product_id", "inner").select(
        "product_id", "price", "time", band_of(F.col("price"), F.col("_bands")).alias("band")
    )


def dashboard_gauges(ticks: DataFrame, thresholds: DataFrame,
                     products: Iterable[str] = GAUGE_PRODUCTS) -> DataFrame:
    """Gauge rows of the listed products: newest value and time, and its band.

    A product without configured bands shows ``'base'``.
    """
    latest = latest_price(ticks, products)
    return join_small(latest, band_table(thresholds), "product_id", "left").select(
        "product_id", "value", "time", band_of(F.col("value"), F.col("_bands")).alias("band")
    )
