"""Keep hourly candles of the whole history while old ticks are deleted."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.candles import PART_SCHEMA, candle_parts, joined_candles
from tickwise.plans.ingest import load_topic_job
from tickwise.plans.tables import DEFAULT_KEEP, cutoff_day, table_copy
from tickwise.sources import ticktable
from tickwise.sources.tables import newest_time, read_table


def create_archive(spark: SparkSession, archive: str, location: str) -> str:
    """Create the candle table if absent. Each run that adds to it has a partition of its own."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {archive} ({PART_SCHEMA}, run string) USING parquet PARTITIONED BY (run) LOCATION '{location}'")
    return archive


def unarchived(spark: SparkSession, name: str, archive: str, days: Column) -> DataFrame:
    """Candle parts of the stored ticks of the given days, without files that the archive has already."""
    spark.catalog.refreshTable(name)
    # A task gives its files of all days the same name.
    file = F.concat_ws("/", F.col("day").cast("string"), "_metadata.file_name").alias("file")
    ticks = spark.table(name).where(days).select("time", "product_id", "sequence", "price", file)
    return candle_parts(ticks).join(spark.table(archive).select("file").distinct(), "file", "left_anti")


def load_is_open(spark: SparkSession, name: str, progress_path: str) -> bool:
    """Whether a load has begun to add topic rows to the table and not yet committed their offsets."""
    begun = ticktable.loaded_to(spark, name)
    if not begun:
        return False
    try:
        rows = spark.read.parquet(progress_path).groupBy("partition").agg(F.max("committed_offset").alias("next")).collect()
    except AnalysisException:
        return True
    committed = {r.partition: r.next for r in rows}
    return any(committed.get(partition, 0) <= offset for partition, offset in begun.items())


def archive_days(spark: SparkSession, name: str, archive: str, location: str, progress_path: str, keep: str | None, as_of) -> list[dt.date]:
    """Store the candles of all days older than ``keep``, then delete the ticks of these days.

    A run writes its candles to a folder of its own under ``location``, which joins the archive in
    one step. If it breaks off before the ticks are deleted, the next run knows the files it has
    archived. Ticks that arrive later for a deleted day are archived by a later run and add to
    the day's candles. Run this before compaction, which gives the same ticks new files.

    While a load is open nothing is deleted: finishing a load that broke off adds the rows that the
    table lacks, and it would take deleted ones for missing. Returns the days deleted.
    """
    cutoff = cutoff_day(spark, keep, as_of)
    with ticktable.changing(name):
        if load_is_open(spark, name, progress_path) or not any(day < cutoff for day in ticktable.partition_days(spark, name)):
            return []
        run = uuid.uuid4().hex
        unarchived(spark, name, archive, F.col("day") < F.lit(cutoff)).write.parquet(f"{location}/run={run}")
        spark.sql(f"ALTER TABLE {archive} ADD PARTITION (run = '{run}') LOCATION '{location}/run={run}'")
        spark.catalog.refreshTable(archive)
        return ticktable.drop_days_before(spark, name, cutoff)


def candle_history(spark: SparkSession, name: str, archive: str) -> DataFrame:
    """Hourly candles of all ticks the table has ever held, deleted or not."""
    spark.catalog.refreshTable(archive)
    return joined_candles(spark.table(archive).drop("run").unionByName(unarchived(spark, name, archive, F.lit(True))))


def archive_candles(spark: SparkSession, tables_dir: str, keep: str | None = DEFAULT_KEEP, writes: int = 2) -> DataFrame:
    """Load the topic into the stored ticks in several writes, deleting old days before, between and after them."""
    work, table, ticks = table_copy(spark, tables_dir, "archive_candles", with_source=True)
    records, registry = (read_table(spark, tables_dir, t) for t in ("topic_records", "schema_versions"))
    archive, as_of = create_archive(spark, f"{table}_candles", f"{work}/candles"), newest_time(ticks)
    last = records.agg(F.max("offset")).first()[0] or 0
    for part in range(writes + 1):
        if part:
            load_topic_job(spark, records.where(F.col("offset") <= last * part // writes), registry, table, f"{work}/ticks",
                           f"{table}_quarantine", f"{work}/quarantine", f"{work}/progress")
        archive_days(spark, table, archive, f"{work}/candles", f"{work}/progress", keep, as_of)
    return candle_history(spark, table, archive)
