"""Newest prices and ticks of the stored table, searched from its newest day backwards.

Each further look covers twice as many days as the one before. What was quoted today costs
one day's files however long the history is, and what was last quoted long ago is still found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.bands import band_of, band_table
from tickwise.functions.joins import join_small
from tickwise.operators import topk
from tickwise.plans.tables import table_copy
from tickwise.schemas import GAUGE_PRODUCTS
from tickwise.sources.tables import read_table
from tickwise.sources.ticktable import partition_days

PRICE_SCHEMA = "product_id string, value decimal(20,8), time timestamp"


def spans_back(days: list[dt.date]) -> Iterator[tuple[dt.date, dt.date]]:
    """First and last day of stretches of 1, 2, 4, ... stored days, newest first."""
    length = 1
    while days:
        days, span = days[:-length], days[-length:]
        yield span[0], span[-1]
        length *= 2


def latest_prices(spark: SparkSession, table: str, products: Iterable[str] = GAUGE_PRODUCTS) -> DataFrame:
    """Newest price and time of each listed product in the day-partitioned ``table``; none for an absent one."""
    wanted, found = set(products), []
    for first, last in spans_back(partition_days(spark, table)):
        rows = topk.latest_price(spark.table(table).where(F.col("day").between(first, last)), sorted(wanted)).collect()
        found += rows
        wanted -= {r.product_id for r in rows}
        if not wanted:
            break
    return spark.createDataFrame(found, PRICE_SCHEMA)


def newest_ticks(spark: SparkSession, table: str, n: int = 20, columns: Iterable[str] = topk.QUOTE_COLUMNS) -> DataFrame:
    """The ``n`` newest ticks of the day-partitioned ``table``, newest first."""
    rows = spark.table(table)
    for first, _ in spans_back(partition_days(spark, table)):
        rows = spark.table(table).where(F.col("day") >= first)
        if rows.limit(n).count() == n:
            break
    return topk.newest_rows(rows, n, columns)


def stored_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest price, time and colour band of the gauge products, read from the stored table's newest days."""
    _, table, _ = table_copy(spark, tables_dir, "stored_gauges")
    bands = band_table(read_table(spark, tables_dir, "gauge_thresholds"))
    return join_small(latest_prices(spark, table), bands, "product_id", "left").select(
        "product_id", "value", "time", band_of(F.col("value"), F.col("_bands")).alias("band"))
