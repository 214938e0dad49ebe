"""Classify prices into configured gauge bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_BAND = "base"


def band_table(thresholds: DataFrame) -> DataFrame:
    """One row per product with its bands as an array sorted by lower bound, highest first.

    Copies of a (product, band) row collapse. A product has a handful of bands, so each
    array is small whatever the size of the tick data.
    """
    return (
        thresholds.select("product_id", "band", "lower_bound").distinct()
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("lower_bound", "band")), asc=False).alias("_bands"))
    )


def band_of(price: Column, bands: Column) -> Column:
    """The band with the greatest inclusive lower bound not above ``price``.

    ``'base'`` below every bound or when the product has no bands; NULL for a NULL price.
    """
    hit = F.filter(bands, lambda b: b["lower_bound"] <= price)
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(hit, F.lit(1))["band"], F.lit(BASE_BAND))
    )
