"""Market analytics jobs over the stored tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import analytics as A
from tickwise.operators import approx, filters, gauges, quality, series, topk
from tickwise.plans.sqlparts import AS_OF_SQL, HOUR_US, MINUTE_US, TICK_COLUMNS_SQL, bucket_sql, utc_day_sql
from tickwise.session import configure, new_work_dir
from tickwise.sources.tables import newest_time, read_table, read_ticks


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_ticks(spark, tables_dir)


def scan_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the tick table as ``ticks`` and the topic as ``topic``; query all ticks."""
    ticks = _ticks(spark, tables_dir)
    ticks.createOrReplaceTempView("ticks")
    read_table(spark, tables_dir, "topic_records").createOrReplaceTempView("topic")
    return spark.sql(
        "SELECT time, product_id, type, sequence, price, open_24h, volume_24h, low_24h, high_24h, "
        "volume_30d, best_bid, best_ask, side, trade_id, last_size FROM ticks"
    )


def filter_products(spark, tables_dir):
    return filters.filter_products(_ticks(spark, tables_dir))


def filter_subscription(spark, tables_dir):
    return filters.filter_subscription(_ticks(spark, tables_dir))


def filter_trailing(spark, tables_dir):
    ticks = _ticks(spark, tables_dir)
    return filters.filter_trailing(ticks, newest_time(ticks), "1 hour")


def price_series(spark, tables_dir):
    ticks = _ticks(spark, tables_dir)
    return series.price_series(ticks, newest_time(ticks))


def gauge_bands(spark, tables_dir):
    return gauges.gauge_bands(_ticks(spark, tables_dir), read_table(spark, tables_dir, "gauge_thresholds"))


def tick_count(spark, tables_dir):
    return A.tick_count(_ticks(spark, tables_dir))


def distinct_products(spark, tables_dir):
    return A.distinct_products(_ticks(spark, tables_dir))


def product_counts(spark, tables_dir):
    return A.product_counts(_ticks(spark, tables_dir))


def minute_stats(spark, tables_dir):
    return A.minute_stats(_ticks(spark, tables_dir))


def minute_average(spark, tables_dir):
    return A.minute_average(_ticks(spark, tables_dir))


def eth_btc_ratio(spark, tables_dir):
    return A.eth_btc_ratio(_ticks(spark, tables_dir))


def usd_eur_rate(spark, tables_dir):
    return A.usd_eur_rate(_ticks(spark, tables_dir))


def trailing_average(spark, tables_dir):
    ticks = _ticks(spark, tables_dir)
    return A.trailing_average(ticks, newest_time(ticks))


def ohlc_candles(spark, tables_dir):
    ticks = _ticks(spark, tables_dir)
    return A.ohlc_candles(ticks, as_of=newest_time(ticks))


def freshness(spark, tables_dir):
    ticks = _ticks(spark, tables_dir)
    return A.freshness(ticks, newest_time(ticks))


def preview(spark, tables_dir):
    return topk.preview(_ticks(spark, tables_dir))


def latest_quotes(spark, tables_dir):
    return topk.latest_quotes(_ticks(spark, tables_dir))


def recent_ticks(spark, tables_dir):
    return topk.recent_ticks(_ticks(spark, tables_dir))


def latest_price(spark, tables_dir):
    return topk.latest_price(_ticks(spark, tables_dir))


def latest_per_product(spark, tables_dir):
    return topk.latest_per_product(_ticks(spark, tables_dir))


def chronological(spark, tables_dir):
    return topk.chronological(_ticks(spark, tables_dir))


def cross_rate_hourly(spark, tables_dir):
    return A.cross_rate_buckets(_ticks(spark, tables_dir))


def ohlc_all_products(spark, tables_dir):
    return A.ohlc_all_products(_ticks(spark, tables_dir))


def hourly_tick_counts(spark, tables_dir):
    return A.hourly_tick_counts(_ticks(spark, tables_dir))


def daily_product_summary(spark, tables_dir):
    return A.daily_product_summary(_ticks(spark, tables_dir))


def dedupe_ticks(spark, tables_dir):
    return quality.dedupe_ticks(_ticks(spark, tables_dir))


def duplicate_report(spark, tables_dir):
    return quality.duplicate_report(_ticks(spark, tables_dir))


def sequence_gaps(spark, tables_dir):
    return quality.sequence_gaps(_ticks(spark, tables_dir))


def data_quality_checks(spark, tables_dir):
    return quality.data_quality_checks(_ticks(spark, tables_dir))


def price_alerts(spark, tables_dir):
    return quality.price_alerts(_ticks(spark, tables_dir), read_table(spark, tables_dir, "gauge_thresholds"))


def approx_distinct_products(spark, tables_dir):
    return approx.approx_distinct_products(_ticks(spark, tables_dir))


def approx_price_quantiles(spark, tables_dir):
    return approx.approx_price_quantiles(_ticks(spark, tables_dir))


def dashboard_refresh_job(ticks: DataFrame, thresholds: DataFrame, serving_dir: str, as_of=None,
                          products=None) -> DataFrame:
    """Refresh the dashboard's serving tables: gauge rows and the trailing-hour series.

    Each refresh overwrites both tables. For a refresh every few seconds run the
    dashboard stream instead, which keeps the same tables current incrementally.
    """
    rows = gauges.dashboard_gauges(ticks, thresholds) if products is None else \
        gauges.dashboard_gauges(ticks, thresholds, products)
    rows.write.mode("overwrite").parquet(f"{serving_dir}/gauges")
    series.price_series(ticks, as_of).write.mode("overwrite").parquet(f"{serving_dir}/series")
    return ticks.sparkSession.read.parquet(f"{serving_dir}/gauges")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = _ticks(spark, tables_dir)
    serving = new_work_dir(spark, "dashboard")
    return dashboard_refresh_job(ticks, read_table(spark, tables_dir, "gauge_thresholds"), serving, newest_time(ticks))


# ------------------------------------------------------------------ equivalent SQL (DuckDB)
# Each constant states in plain SQL what the job of the same name returns.

_MIN = bucket_sql("time", MINUTE_US)
_HOUR = bucket_sql("time", HOUR_US)
_DAY = utc_day_sql("time")
_OPEN = "first(price ORDER BY time, sequence NULLS FIRST)"
_CLOSE = "first(price ORDER BY time DESC, sequence DESC NULLS LAST)"
_MEAN = "CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0)"

TICK_COUNT_SQL = "SELECT count(*) AS tick_count FROM ticks"
DISTINCT_PRODUCTS_SQL = "SELECT DISTINCT product_id AS message_count FROM ticks"
PRODUCT_COUNTS_SQL = "SELECT product_id, count(*) AS message_count FROM ticks GROUP BY product_id"
SCAN_TICKS_SQL = f"SELECT {TICK_COLUMNS_SQL} FROM ticks"
FILTER_PRODUCTS_SQL = f"SELECT {TICK_COLUMNS_SQL} FROM ticks WHERE product_id IN ('BTC-USD', 'ETH-USD')"
FILTER_SUBSCRIPTION_SQL = (
    f"SELECT {TICK_COLUMNS_SQL} FROM ticks "
    "WHERE type = 'ticker' AND product_id IN ('BTC-USD', 'ETH-USD', 'BTC-EUR', 'ETH-EUR')"
)
FILTER_TRAILING_SQL = f"SELECT {TICK_COLUMNS_SQL} FROM ticks WHERE time > {AS_OF_SQL} - INTERVAL 1 HOUR"
CHRONOLOGICAL_SQL = f"SELECT {TICK_COLUMNS_SQL} FROM ticks ORDER BY time, sequence NULLS FIRST, product_id"

MINUTE_STATS_SQL = f"""
SELECT product_id, {_MIN} AS window_start, {_MIN} + INTERVAL 1 MINUTE AS window_end,
       {_MEAN} AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS tick_count
FROM ticks WHERE product_id IN ('BTC-USD', 'ETH-USD')
GROUP BY product_id, {_MIN}
"""

MINUTE_AVERAGE_SQL = f"""
SELECT product_id, {_MIN} AS window_start, {_MEAN} AS avg_price
FROM ticks GROUP BY product_id, {_MIN}
"""


def _cross_rate_sql(num: str, den: str, key: str, names: tuple[str, str, str], time_name: str, limit: str) -> str:
    n, d, r = names
    return f"""
SELECT {time_name}, {n}, {d}, CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0) AS {r}
FROM (
  SELECT {key} AS {time_name},
         max(CASE WHEN product_id = '{num}' THEN price END) AS {n},
         max(CASE WHEN product_id = '{den}' THEN price END) AS {d}
  FROM ticks WHERE product_id IN ('{num}', '{den}') GROUP BY {key}
) {limit}
"""


ETH_BTC_RATIO_SQL = _cross_rate_sql("ETH-USD", "BTC-USD", "time", ("eth_price", "btc_price", "eth_btc_ratio"),
                                    "time", "ORDER BY time DESC LIMIT 10")
USD_EUR_RATE_SQL = _cross_rate_sql("BTC-USD", "BTC-EUR", "time", ("btc_usd", "btc_eur", "usd_eur_rate"),
                                   "time", "ORDER BY time DESC LIMIT 10")
CROSS_RATE_HOURLY_SQL = _cross_rate_sql("ETH-USD", "BTC-USD", _HOUR, ("num_price", "den_price", "rate"),
                                        "bucket_start", "")

TRAILING_AVERAGE_SQL = f"""
SELECT product_id, {_MEAN} AS avg_price, count(*) AS tick_count
FROM ticks WHERE time > {AS_OF_SQL} - INTERVAL 1 HOUR GROUP BY product_id
"""

_FIVE = bucket_sql("time", 5 * MINUTE_US)
OHLC_CANDLES_SQL = f"""
SELECT {_FIVE} AS time, product_id, {_OPEN} AS open, max(price) AS high, min(price) AS low, {_CLOSE} AS close
FROM ticks WHERE product_id = 'BTC-USD' AND time > {AS_OF_SQL} - INTERVAL 24 HOUR
GROUP BY {_FIVE}, product_id ORDER BY 1
"""

FRESHNESS_SQL = f"""
SELECT product_id, max(time) AS last_update,
       (epoch_us({AS_OF_SQL}) - epoch_us(max(time))) / 1000000.0 AS lag_seconds
FROM ticks GROUP BY product_id
"""

PRICE_SERIES_SQL = f"""
SELECT time, product_id AS metric, price AS value FROM ticks
WHERE time > {AS_OF_SQL} - INTERVAL 1 HOUR ORDER BY time, sequence NULLS FIRST, product_id
"""

LATEST_QUOTES_SQL = """
SELECT product_id, price, best_bid, best_ask, time FROM ticks
ORDER BY time DESC, sequence DESC NULLS LAST, product_id DESC LIMIT 20
"""
RECENT_TICKS_SQL = """
SELECT product_id, price, time FROM ticks
ORDER BY time DESC, sequence DESC NULLS LAST, product_id DESC LIMIT 10
"""
LATEST_PRICE_SQL = f"""
SELECT product_id, {_CLOSE} AS value, max(time) AS time FROM ticks
WHERE product_id IN ('BTC-USD', 'BTC-EUR', 'ETH-USD', 'ETH-EUR') GROUP BY product_id
"""
LATEST_PER_PRODUCT_SQL = """
SELECT product_id, rank, price, best_bid, best_ask, time FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY time DESC, sequence DESC NULLS LAST) AS rank
  FROM ticks) WHERE rank <= 1
"""


def _band_sql(price: str, product: str) -> str:
    return (
        f"CASE WHEN {price} IS NULL THEN NULL ELSE coalesce((SELECT first(g.band ORDER BY g.lower_bound DESC) "
        f"FROM gauge_thresholds g WHERE g.product_id = {product} AND g.lower_bound <= {price}), 'base') END"
    )


GAUGE_BANDS_SQL = f"""
SELECT product_id, price, time, {_band_sql('l.price', 'l.product_id')} AS band FROM (
  SELECT product_id, {_CLOSE} AS price, max(time) AS time FROM ticks
  WHERE product_id IN (SELECT product_id FROM gauge_thresholds) GROUP BY product_id) l
"""
DASHBOARD_REFRESH_SQL = f"""
SELECT product_id, value, time, {_band_sql('l.value', 'l.product_id')} AS band FROM (
  SELECT product_id, {_CLOSE} AS value, max(time) AS time FROM ticks
  WHERE product_id IN ('BTC-USD', 'BTC-EUR', 'ETH-USD', 'ETH-EUR') GROUP BY product_id) l
"""

HOURLY_TICK_COUNTS_SQL = f"""
SELECT product_id, {_HOUR} AS hour_start, count(*) AS ticks, count(price) AS priced
FROM ticks GROUP BY product_id, {_HOUR}
"""

DAILY_PRODUCT_SUMMARY_SQL = f"""
SELECT product_id, {_DAY} AS day, count(*) AS ticks, min(time) AS first_time, max(time) AS last_time,
       {_OPEN} AS open, max(price) AS high, min(price) AS low, {_CLOSE} AS close
FROM ticks GROUP BY product_id, {_DAY}
"""

OHLC_ALL_PRODUCTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT product_id, {m} AS width_minutes, {bucket_sql('time', m * MINUTE_US)} AS bucket_start,
       first(price ORDER BY time, sequence NULLS FIRST, price NULLS FIRST) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY time DESC, sequence DESC NULLS LAST, price DESC NULLS LAST) AS close, count(*) AS tick_count
FROM ticks GROUP BY product_id, {bucket_sql('time', m * MINUTE_US)}"""
    for m in (1, 5, 60)
)

DATA_QUALITY_CHECKS_SQL = f"""
SELECT product_id, {_DAY} AS day, count(*) AS rows,
       count(CASE WHEN type = 'ticker' AND price IS NULL THEN 1 END) AS null_price,
       count(CASE WHEN price = 0 THEN 1 END) AS zero_price,
       count(CASE WHEN best_bid > best_ask THEN 1 END) AS crossed_book,
       count(CASE WHEN price < low_24h OR price > high_24h THEN 1 END) AS outside_range,
       count(CASE WHEN sequence IS NULL THEN 1 END) AS null_sequence
FROM ticks GROUP BY product_id, {_DAY}
"""

DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks),
     c AS (SELECT product_id, sequence FROM d WHERE sequence IS NOT NULL
           GROUP BY product_id, sequence HAVING count(*) > 1)
SELECT t.product_id, count(*) AS rows,
       count(t.sequence) - count(DISTINCT t.sequence) AS keyed_extra,
       count(*) - (SELECT count(*) FROM d WHERE d.product_id = t.product_id) AS exact_extra,
       (SELECT count(*) FROM c WHERE c.product_id = t.product_id) AS conflicting
FROM ticks t GROUP BY t.product_id
"""

SEQUENCE_GAPS_SQL = """
SELECT product_id, after_sequence, before_sequence, before_sequence - after_sequence - 1 AS missing FROM (
  SELECT product_id, sequence AS before_sequence,
         lag(sequence) OVER (PARTITION BY product_id ORDER BY sequence) AS after_sequence
  FROM (SELECT DISTINCT product_id, sequence FROM ticks WHERE sequence IS NOT NULL))
WHERE before_sequence - after_sequence > 1
"""
