"""Hourly candles kept in parts that add up, whatever ticks each part was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.ordering import tick_order_key
from tickwise.functions.timeexpr import bucket_start

PART_SCHEMA = (
    "file string, product_id string, hour_start timestamp, first_key decimal(38,0), open decimal(20,8), "
    "last_key decimal(38,0), close decimal(20,8), high decimal(20,8), low decimal(20,8), tick_count bigint"
)


def candle_parts(ticks: DataFrame) -> DataFrame:
    """One candle per ``file``, product and UTC hour, with the order of its first and last tick.

    Ticks are ordered by time, sequence and price, NULL first. Those that tie on time and sequence
    are settled first, so that all aggregates hold fixed-width values and nothing is sorted.
    """
    ties = ticks.groupBy("file", "product_id", bucket_start("time", "1 hour").alias("hour_start"), tick_order_key().alias("key")).agg(
        F.min("price").alias("low"), F.max("price").alias("high"), F.count("price").alias("priced"), F.count("*").alias("n"))
    return ties.groupBy("file", "product_id", "hour_start").agg(
        F.min("key").alias("first_key"), F.min_by(F.when(F.col("priced") == F.col("n"), F.col("low")), "key").alias("open"),
        F.max("key").alias("last_key"), F.max_by("high", "key").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n").alias("tick_count"))


def joined_candles(parts: DataFrame) -> DataFrame:
    """The candles that ``parts`` add up to, one per product and UTC hour."""
    return parts.groupBy("product_id", "hour_start").agg(
        F.min(F.struct("first_key", "open"))["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max(F.struct("last_key", "close"))["close"].alias("close"), F.sum("tick_count").alias("tick_count"))
