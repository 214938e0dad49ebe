"""Continuous market analytics over a tick stream.

Keyed aggregates run in update mode: state lives in the checkpoint, each micro-batch
writes the keys it changed to a changelog, and the serving view keeps the newest row
per key. Late rows update their key, because nothing is dropped without a watermark.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tickwise.functions.bands import band_of, band_table
from tickwise.functions.ordering import newest_first, tick_order_key
from tickwise.functions.joins import join_small
from tickwise.operators import analytics as A
from tickwise.operators.filters import filter_products
from tickwise.operators.topk import QUOTE_COLUMNS
from tickwise.schemas import MINUTE_STATS_PRODUCTS, TICK_SCHEMA
from tickwise.streaming.deliveries import first_deliveries
from tickwise.streaming.folding import folding_writer, read_folded
from tickwise.streaming.sinks import (
    batch_label, changelog_writer, latest_per_key, newest_rows, read_changelog, stream_token, write_batch,
)

DRAIN = {"availableNow": True}


def run_update(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
               mode: str = "update", keys: Sequence[str] | None = None) -> StreamingQuery:
    """Start ``df`` writing each micro-batch's rows to the changelog at ``path``.

    With ``keys``, what newer rows of the same key have replaced is folded away, so the
    changelog is bounded by the number of keys.
    """
    writer = folding_writer(path, checkpoint, partial(newest_rows, keys=keys)) if keys else changelog_writer(path, checkpoint)
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def current(spark: SparkSession, path: str, df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Serving view of an update-mode changelog: the newest row per key."""
    return latest_per_key(read_folded(spark, path, df.schema), list(keys))


def minute_stats_stream(ticks: DataFrame, products=MINUTE_STATS_PRODUCTS, width: str = "1 minute",
                        watermark: str | None = None) -> DataFrame:
    """Tumbling-window statistics of the chosen products as a streaming aggregate.

    With ``watermark`` set, rows whose window has closed when they arrive are dropped.
    """
    rows = filter_products(ticks, products)
    if watermark:
        rows = rows.withWatermark("time", watermark)
    return A.window_stats(rows, width)


def candles_stream(ticks: DataFrame, width: str = "5 minutes") -> DataFrame:
    """OHLC candles and counts per product and bucket, continuously."""
    return A.candles(ticks, width)


def freshness_stream(ticks: DataFrame) -> DataFrame:
    """Newest event time per product; a late row never lowers it."""
    return ticks.groupBy("product_id").agg(F.max("time").alias("last_update"))


def product_counts_stream(ticks: DataFrame) -> DataFrame:
    return A.product_counts(ticks)


def distinct_products_stream(ticks: DataFrame) -> DataFrame:
    """Each product id once, when first seen; state holds one row per product."""
    return ticks.select(F.col("product_id").alias("message_count")).dropDuplicates(["message_count"])


LEG_SCHEMA = "time timestamp, num_price decimal(20,8), den_price decimal(20,8)"


def greatest_legs(legs: DataFrame) -> DataFrame:
    """One row per time with the greatest price of each leg, and the newest batch that had one."""
    return legs.groupBy("time").agg(F.max("num_price").alias("num_price"), F.max("den_price").alias("den_price"), F.max("batch").alias("batch"))


def run_cross_rate(ticks: DataFrame, path: str, checkpoint: str, numerator: str = "ETH-USD",
                   denominator: str = "BTC-USD", trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the greatest price of both products per time at ``path``.

    The stream holds no state, so a leg may arrive any time after the other. Times whose
    rows came in several batches are folded into one row each.
    """
    def legs(batch: DataFrame) -> DataFrame:
        return A.cross_rate(batch, numerator, denominator, None, None).drop("rate")

    return ticks.writeStream.foreachBatch(folding_writer(path, checkpoint, greatest_legs, legs)).option(
        "checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()


def current_cross_rate(spark: SparkSession, path: str) -> DataFrame:
    """Cross rate at identical times from the legs that have arrived."""
    legs = read_folded(spark, path, spark.createDataFrame([], LEG_SCHEMA).schema)
    return greatest_legs(legs).drop("batch").withColumn("rate", A.price_ratio("num_price", "den_price"))


def gauges_stream(ticks: DataFrame, products) -> DataFrame:
    """Newest price and time per gauge product by (time, sequence).

    ``products`` is a list of ids or a small DataFrame with a ``product_id`` column (such
    as the thresholds table), joined to the stream after a size check.
    """
    if isinstance(products, DataFrame):
        rows = join_small(ticks, products.select("product_id").distinct(), "product_id", "left_semi")
    else:
        rows = filter_products(ticks, list(products))
    rows = rows.withColumn("_k", tick_order_key())
    return rows.groupBy("product_id").agg(F.max_by("price", "_k").alias("price"), F.max("time").alias("time"))


def latest_quotes_writer(snapshot_path: str, checkpoint: str, n: int = 20):
    """``foreachBatch`` function keeping the ``n`` newest rows seen so far.

    Batch ``i``'s snapshot is the top ``n`` of batch ``i-1``'s snapshot plus the new rows;
    it is written under its own batch label, so replaying a batch gives the same snapshot.
    """
    token = stream_token(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("product_id", "price", "best_bid", "best_ask", "time", "sequence")
        if batch_id > 0:
            prev = read_changelog(spark, snapshot_path, rows.schema).where(
                F.col("batch") == batch_label(token, batch_id - 1)
            ).drop("batch")
            rows = rows.unionByName(prev)
        top = rows.orderBy(*newest_first("time", "sequence", "product_id")).limit(n)
        write_batch(top, snapshot_path, batch_label(token, batch_id))

    return write


def latest_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The snapshot of the newest batch, newest row first."""
    schema = "product_id string, price decimal(20,8), best_bid decimal(20,8), best_ask decimal(20,8), time timestamp, sequence bigint"
    snaps = read_changelog(spark, snapshot_path, spark.createDataFrame([], schema).schema)
    newest = snaps.select(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == newest).orderBy(*newest_first("time", "sequence", "product_id")).select(
        *QUOTE_COLUMNS
    )


def gauge_band_writer(thresholds: DataFrame, gauge_path: str, checkpoint: str):
    """``foreachBatch`` function writing each batch's changed gauge rows with their band."""
    token = stream_token(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        bands = band_table(thresholds)
        gauges = join_small(batch, bands, "product_id", "left").select(
            "product_id", "price", "time", band_of(F.col("price"), F.col("_bands")).alias("band")
        )
        write_batch(gauges, gauge_path, batch_label(token, batch_id))

    return write


SERIES_COLUMNS = ("time", "sequence", "product_id", "price")
SERIES_SCHEMA = StructType([TICK_SCHEMA[c] for c in SERIES_COLUMNS] + [StructField("written", StringType())])


def series_writer(series_path: str, checkpoint: str, span: str = "1 hour"):
    """``foreachBatch`` function keeping the ticks of the trailing ``span`` for the price chart.

    Each batch writes the rows still in the span, old and new. Two slots take turns, so a
    batch, also a replayed one, reads its predecessor's rows while it replaces older ones,
    and no more than two spans are ever stored.
    """
    token = stream_token(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*SERIES_COLUMNS)
        before = read_changelog(spark, series_path, SERIES_SCHEMA)
        rows = rows.union(before.where(F.col("written") == batch_label(token, batch_id - 1)).select(rows.columns))
        newest = rows.agg(F.max("time")).first()[0]
        if newest is not None:
            recent = rows.where(F.col("time") > F.lit(newest) - F.expr(f"INTERVAL {span}"))
            write_batch(recent.withColumn("written", F.lit(batch_label(token, batch_id))), series_path, f"slot-{batch_id % 2}")

    return write


def current_series(spark: SparkSession, series_path: str) -> DataFrame:
    """The rows of the newest batch: ticks of the trailing span."""
    rows = read_changelog(spark, series_path, SERIES_SCHEMA)
    return rows.where(F.col("written") == rows.select(F.max("written")).scalar()).drop("written", "batch")


def dedupe_stream(ticks: DataFrame, watermark: str | None = None) -> DataFrame:
    """Drop redelivered ticks from a stream, one row per (product_id, sequence).

    The sequence numbers seen are remembered as ranges, so the state grows with the gaps
    between them and a copy is known however late it comes. With ``watermark``, for feeds
    whose rows are never later than it, keys are forgotten in time: a row that is later,
    first copy or not, is dropped. Rows without a sequence number pass through unchanged.
    """
    keyed = ticks.where(F.col("sequence").isNotNull())
    if watermark:
        keyed = keyed.withWatermark("time", watermark).dropDuplicatesWithinWatermark(["product_id", "sequence"])
    else:
        keyed = first_deliveries(keyed)
    return keyed.unionByName(ticks.where(F.col("sequence").isNull()))
