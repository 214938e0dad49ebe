"""The dashboard's price chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.filters import filter_trailing


def price_series(ticks: DataFrame, as_of=None, d: str = "1 hour") -> DataFrame:
    """Every tick of the trailing period as ``(time, metric, value)``, oldest first.

    ``metric`` is the product id and ``value`` the price, NULL kept. The sort runs on the
    trailing rows only, after the time filter has cut the scan.
    """
    return (
        filter_trailing(ticks, as_of, d)
        .select("time", "sequence", F.col("product_id").alias("metric"), F.col("price").alias("value"))
        .orderBy(F.col("time").asc(), F.col("sequence").asc_nulls_first(), F.col("metric").asc())
        .select("time", "metric", "value")
    )
