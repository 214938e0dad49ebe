"""Streaming jobs over a folder of input tables.

Each entry point streams a stored table through its streaming query until the
available input is drained (``availableNow``), then returns the serving view the
stream maintains. Run continuously, the same functions take a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.series import price_series
from tickwise.plans.tables import table_copy
from tickwise.schemas import ENVELOPE_SCHEMA, GAUGE_PRODUCTS, TICK_COLUMNS
from tickwise.session import configure, new_work_dir
from tickwise.sources.tables import newest_time, read_table
from tickwise.streaming import analytics as SA
from tickwise.streaming.ingest import read_loaded, start_ingest, start_table_load
from tickwise.streaming.sinks import read_changelog
from tickwise.streaming.sources import stream_table, stream_ticks

DASHBOARD_TRIGGER = {"processingTime": "5 seconds"}
# Topic files taken into one micro-batch, so that a backlog is loaded in bounded steps.
FILES_PER_BATCH = 32


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keyed(spark: SparkSession, tables_dir: str, purpose: str, build, keys, mode: str = "update"):
    configure(spark)
    work = new_work_dir(spark, purpose)
    df = build(stream_ticks(spark, tables_dir))
    _drain(SA.run_update(df, f"{work}/out", f"{work}/checkpoint", mode=mode, keys=keys))
    if keys is None:
        return read_changelog(spark, f"{work}/out", df.schema).drop("batch")
    return SA.current(spark, f"{work}/out", df, keys)


def stream_minute_stats(spark, tables_dir):
    return _keyed(spark, tables_dir, "stream_minute_stats", SA.minute_stats_stream, ["product_id", "window_start"])


def stream_minute_stats_watermarked(spark, tables_dir, watermark: str = "10 minutes"):
    """Windows emitted once, when the watermark passes their end; later rows are dropped."""
    return _keyed(spark, tables_dir, "stream_minute_stats_wm",
                  lambda t: SA.minute_stats_stream(t, watermark=watermark), None, mode="append")


def stream_candles(spark, tables_dir):
    return _keyed(spark, tables_dir, "stream_candles", SA.candles_stream, ["product_id", "bucket_start"])


def stream_freshness(spark, tables_dir):
    return _keyed(spark, tables_dir, "stream_freshness", SA.freshness_stream, ["product_id"])


def stream_product_counts(spark, tables_dir):
    return _keyed(spark, tables_dir, "stream_product_counts", SA.product_counts_stream, ["product_id"])


def stream_distinct_products(spark, tables_dir):
    return _keyed(spark, tables_dir, "stream_distinct_products", SA.distinct_products_stream, None, mode="append")


def stream_cross_rate(spark, tables_dir, numerator: str = "ETH-USD", denominator: str = "BTC-USD"):
    configure(spark)
    work = new_work_dir(spark, "stream_cross_rate")
    _drain(SA.run_cross_rate(stream_ticks(spark, tables_dir), f"{work}/legs", f"{work}/checkpoint", numerator, denominator))
    return SA.current_cross_rate(spark, f"{work}/legs")


def stream_latest_quotes(spark, tables_dir):
    configure(spark)
    work = new_work_dir(spark, "stream_latest_quotes")
    ticks = stream_ticks(spark, tables_dir)
    checkpoint = f"{work}/checkpoint"
    q = (
        ticks.writeStream.foreachBatch(SA.latest_quotes_writer(f"{work}/snapshots", checkpoint))
        .option("checkpointLocation", checkpoint).trigger(**SA.DRAIN).start()
    )
    _drain(q)
    return SA.latest_snapshot(spark, f"{work}/snapshots")


def dashboard_stream_queries(spark: SparkSession, ticks_folder: str, thresholds: DataFrame, work: str,
                             products=GAUGE_PRODUCTS, trigger: dict | None = None, glob: str | None = None):
    """Start the two dashboard streams: gauge values with bands, and chart rows."""
    trigger = trigger or DASHBOARD_TRIGGER
    ticks = stream_ticks(spark, ticks_folder, glob)
    gauges = SA.gauges_stream(ticks, products)
    q1 = (
        gauges.writeStream.outputMode("update")
        .foreachBatch(SA.gauge_band_writer(thresholds, f"{work}/gauges", f"{work}/checkpoint_gauges"))
        .option("checkpointLocation", f"{work}/checkpoint_gauges").trigger(**trigger).start()
    )
    return q1, start_series(stream_ticks(spark, ticks_folder, glob), work, trigger)


def start_series(ticks: DataFrame, work: str, trigger: dict | None = None):
    """Start the stream that keeps the dashboard's last-hour price chart."""
    checkpoint = f"{work}/checkpoint_series"
    return (
        ticks.writeStream.foreachBatch(SA.series_writer(f"{work}/series", checkpoint))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or DASHBOARD_TRIGGER)).start()
    )


def stream_dashboard(spark, tables_dir):
    """Gauge serving rows after the stream has drained: newest price, time and band."""
    configure(spark)
    work = new_work_dir(spark, "stream_dashboard")
    thresholds = read_table(spark, tables_dir, "gauge_thresholds")
    products = thresholds.select("product_id").distinct()
    q1, q2 = dashboard_stream_queries(spark, tables_dir, thresholds, work, products, trigger=SA.DRAIN)
    _drain(q1)
    _drain(q2)
    schema = "product_id string, price decimal(20,8), time timestamp, band string"
    changelog = read_changelog(spark, f"{work}/gauges", spark.createDataFrame([], schema).schema)
    return SA.latest_per_key(changelog, ["product_id"]).select("product_id", "price", "time", "band")


def dashboard_series(spark: SparkSession, work: str, as_of=None) -> DataFrame:
    """The last-hour chart series served from the dashboard stream's rows.

    ``as_of`` defaults to the newest time streamed; no earlier one is kept.
    """
    rows = SA.current_series(spark, f"{work}/series")
    return price_series(rows, newest_time(rows) if as_of is None else as_of)


def stream_dashboard_series(spark, tables_dir):
    """The price chart's rows after all ticks have streamed through."""
    configure(spark)
    work = new_work_dir(spark, "stream_dashboard_series")
    _drain(start_series(stream_ticks(spark, tables_dir, max_files_per_trigger=FILES_PER_BATCH), work, SA.DRAIN))
    return dashboard_series(spark, work)


def stream_into_ticks(spark, tables_dir):
    """Load the topic, as a stream, into the tick table that already holds the stored ticks."""
    work, table, _ = table_copy(spark, tables_dir, "stream_into_ticks", with_source=True)
    records = stream_table(spark, tables_dir, "topic_records", ENVELOPE_SCHEMA, FILES_PER_BATCH)
    _drain(start_table_load(records, lambda: read_table(spark, tables_dir, "schema_versions"), table,
                            f"{work}/quarantine", f"{work}/checkpoint", SA.DRAIN))
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*TICK_COLUMNS)


def stream_ingest(spark, tables_dir):
    configure(spark)
    work = new_work_dir(spark, "stream_ingest")
    records = stream_table(spark, tables_dir, "topic_records", ENVELOPE_SCHEMA, FILES_PER_BATCH)
    q = start_ingest(records, lambda: read_table(spark, tables_dir, "schema_versions"), f"{work}/ticks", f"{work}/quarantine", f"{work}/audit",
                     f"{work}/checkpoint", trigger=SA.DRAIN)
    _drain(q)
    return read_loaded(spark, f"{work}/ticks")
