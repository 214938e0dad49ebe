"""Approximate aggregates with bounded error, computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timeexpr import utc_day

# Quantile sketch accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_products(ticks: DataFrame) -> DataFrame:
    """Estimated distinct product ids per UTC hour, never above the hour's row count."""
    return ticks.groupBy(F.window("time", "1 hour").start.alias("hour_start")).agg(
        F.least(F.approx_count_distinct("product_id", DISTINCT_RSD), F.count(F.lit(1))).alias("active_products")
    )


def approx_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of price per product and UTC day.

    Each value is one of the actual prices; ``priced`` is the exact count.
    """
    priced = ticks.where(F.col("price").isNotNull()).select("product_id", utc_day("time").alias("day"), "price")
    size = F.col("price").cast("double")
    # The sketch works in doubles, which may miss the price they stand for: each is a cut-off,
    # and the least price that is not below it is reported.
    cuts = priced.groupBy("product_id", "day").agg(
        F.count(F.lit(1)).alias("priced"), F.percentile_approx(size, [0.5, 0.95], QUANTILE_ACCURACY).alias("_cuts"))
    at = lambda i: F.min(F.when(size >= F.col("_cuts")[i], F.col("price")))
    return priced.join(cuts, ["product_id", "day"]).groupBy("product_id", "day").agg(
        F.first("priced").alias("priced"), at(0).alias("p50"), at(1).alias("p95"))
