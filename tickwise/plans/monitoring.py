"""Monitoring jobs over the topic, the delivery log and the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import monitoring as M
from tickwise.plans.sqlparts import MINUTE_US, bucket_sql, utc_day_sql
from tickwise.session import configure
from tickwise.sources.tables import read_table, table_path


def _topic(spark, tables_dir):
    configure(spark)
    return read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "schema_versions")


def table_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return M.table_footprint(spark, table_path(tables_dir, "ticks"))


def topic_throughput(spark, tables_dir):
    configure(spark)
    return M.topic_throughput(read_table(spark, tables_dir, "topic_records"))


def consumer_lag(spark, tables_dir):
    configure(spark)
    return M.consumer_lag(read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "consumer_offsets"))


def delivery_reconciliation(spark, tables_dir):
    configure(spark)
    return M.delivery_reconciliation(read_table(spark, tables_dir, "delivery_reports"),
                                     read_table(spark, tables_dir, "topic_records"))


def reject_summary(spark, tables_dir):
    return M.reject_summary(*_topic(spark, tables_dir))


def schema_version_mix(spark, tables_dir):
    return M.schema_version_mix(*_topic(spark, tables_dir))


def ingest_audit(spark, tables_dir):
    return M.ingest_audit(*_topic(spark, tables_dir))


def find_unloaded(spark, tables_dir):
    """Stretches of the topic that are missing from the tick table."""
    configure(spark)
    return M.find_unloaded(read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "schema_versions"),
                           read_table(spark, tables_dir, "ticks"))


def ingest_delay_quantiles(spark, tables_dir):
    return M.ingest_delay_quantiles(*_topic(spark, tables_dir))


# ------------------------------------------------------------------ equivalent SQL (DuckDB)

TOPIC_THROUGHPUT_SQL = f"""
SELECT {bucket_sql('timestamp', MINUTE_US)} AS window_start, partition, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0) AS bytes
FROM topic_records GROUP BY 1, partition
"""

CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, topic, partition,
         first(committed_offset ORDER BY committed_at DESC, committed_offset DESC) AS committed_offset
  FROM consumer_offsets GROUP BY group_id, topic, partition),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, partition)
SELECT p.group_id, p.partition, e.end_offset, p.committed_offset, e.end_offset - p.committed_offset AS lag
FROM pos p LEFT JOIN ends e ON p.topic = e.topic AND p.partition = e.partition
"""

DELIVERY_RECONCILIATION_SQL = """
WITH sends AS (
  SELECT key, count(CASE WHEN error IS NULL THEN 1 END) AS delivered,
         count(CASE WHEN error IS NOT NULL THEN 1 END) AS failed
  FROM delivery_reports WHERE key IS NOT NULL GROUP BY key),
recs AS (
  SELECT CAST(r.key AS VARCHAR) AS key, count(*) AS in_topic,
         count(CASE WHEN NOT EXISTS (
           SELECT 1 FROM delivery_reports d WHERE d.error IS NULL
             AND d.partition = r.partition AND d."offset" = r."offset") THEN 1 END) AS unreported
  FROM topic_records r WHERE r.key IS NOT NULL GROUP BY 1)
SELECT coalesce(s.key, r.key) AS key, coalesce(s.delivered, 0) AS delivered, coalesce(s.failed, 0) AS failed,
       coalesce(r.in_topic, 0) AS in_topic, coalesce(r.unreported, 0) AS unreported
FROM sends s FULL OUTER JOIN recs r ON s.key = r.key
"""

SCHEMA_VERSION_MIX_SQL = f"""
WITH ids AS (
  SELECT {utc_day_sql('timestamp')} AS day,
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS INTEGER) END AS schema_id
  FROM topic_records)
SELECT day, schema_id, schema_id IN (SELECT schema_id FROM schema_versions) IS TRUE AS registered,
       count(*) AS records
FROM ids GROUP BY day, schema_id
"""
