"""Tick-table jobs: lay out, append, merge, reload, expire and compact whole days."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.functions.timeexpr import as_of_column, interval, utc_day
from tickwise.operators import records as RC
from tickwise.plans.sqlparts import AS_OF_SQL, TICK_COLUMNS_SQL, utc_day_sql
from tickwise.session import configure, new_work_dir, stage_table
from tickwise.sources import ticktable
from tickwise.sources.tables import newest_time, read_table, read_ticks
from tickwise.sources.topic import read_topic
from tickwise.schemas import TICK_COLUMNS

MERGE_GROUP = "tick-merger"


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _scalar(spark: SparkSession, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def copy_into_table(spark: SparkSession, ticks: DataFrame, name: str, location: str, with_source: bool = False) -> str:
    """Create a day-partitioned tick table at ``location`` holding ``ticks``."""
    ticktable.create_tick_table(spark, name, location, with_source=with_source)
    ticktable.append_ticks(spark, name, ticktable.laid_out(ticktable.with_day(ticks)))
    return name


def cutoff_day(spark: SparkSession, keep: str | None, as_of) -> dt.date:
    """UTC date of ``as_of - keep``; a retention period must be given explicitly."""
    if not keep:
        raise ValueError("a retention period (keep) is required; nothing is expired by default")
    return _scalar(spark, utc_day(as_of_column(as_of) - interval(keep)))


def apply_retention_job(spark: SparkSession, name: str, keep: str | None, as_of=None) -> list[dt.date]:
    """Delete the day partitions before the cutoff day; returns the days removed."""
    return ticktable.drop_days_before(spark, name, cutoff_day(spark, keep, as_of))


def cluster_job(spark: SparkSession, name: str, work: str, before: dt.date | None = None) -> list[dt.date]:
    """Compact closed days (all days before ``before``, default all) by product and time.

    Days already compacted are skipped, so each day is rewritten once however often the
    job runs. Returns the days rewritten.
    """
    closed = [d for d in ticktable.partition_days(spark, name) if before is None or d < before]
    days = ticktable.unclustered_days(spark, name, closed)
    ticktable.cluster_days(spark, name, days, f"{work}/{ticktable.CLUSTERED_PREFIX}{uuid.uuid4().hex[:8]}")
    return days


def maintain_job(spark: SparkSession, name: str, work: str, keep: str | None, as_of=None) -> None:
    """Expire whole days older than ``keep``, then compact the days that remain."""
    apply_retention_job(spark, name, keep, as_of)
    cluster_job(spark, name, work)


def _consume(records: DataFrame, progress_path: str, group_id: str) -> DataFrame:
    spark = records.sparkSession
    try:
        commits = spark.read.parquet(progress_path)
    except AnalysisException:
        return records
    return read_topic(records, commits, group_id)


def _commit(batch: DataFrame, progress_path: str, group_id: str) -> None:
    progress = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    progress.select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(progress_path)


def reachable_keys(batch_keys: DataFrame, most: int = 100) -> Column:
    """A condition that holds for every stored tick whose key can be in the batch.

    It consists of plain comparisons, so Parquet skips row groups by their least and greatest
    values: one range of sequences per product, or a common one beyond ``most`` products.
    """
    spans = batch_keys.groupBy("product_id").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    found = spans.limit(most + 1).collect()
    if len(found) > most:
        return F.col("sequence").between(*spans.agg(F.min("first"), F.max("last")).first())
    ranges = [(F.col("product_id") == r.product_id) & F.col("sequence").between(r.first, r.last) for r in found]
    return reduce(Column.__or__, ranges, F.lit(False))


def merge_topic_job(spark: SparkSession, records: DataFrame, registry: DataFrame, name: str,
                    quarantine_path: str, progress_path: str, group_id: str = MERGE_GROUP) -> None:
    """Insert accepted topic ticks whose (product_id, sequence) is new to the table.

    Among repeated keys in the topic only the earliest record by (timestamp, partition,
    offset) is inserted; NULL-sequence rows are always inserted. Only the days of inserted
    rows receive files. The merge commits the offsets it processed, so a rerun over the
    same topic finds nothing new and changes nothing. If the table keeps each row's place in
    the topic, that also holds after a merge that broke off before its commit.
    """
    batch = _consume(records, progress_path, group_id)
    typed = stage_table(RC.typed_records(batch, registry), "typed-records")
    RC.rejected_records(typed).write.mode("append").parquet(quarantine_path)
    ok = typed.where(F.col("reject_reason").isNull()).select(*TICK_COLUMNS, "day", "timestamp", "partition", "offset")
    keyed = ok.where(F.col("sequence").isNotNull())
    first = Window.partitionBy("product_id", "sequence").orderBy("timestamp", "partition", "offset")
    earliest = keyed.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    # Only stored keys that occur in the batch can block an insert: read the row groups that may
    # hold such keys, and filter them by the batch's keys first (broadcast when the batch is
    # small), so the whole table's keys are neither read nor shuffled for one batch.
    batch_keys = earliest.select("product_id", "sequence")
    stored_keys = spark.table(name).where(reachable_keys(keyed)).select("product_id", "sequence")
    known = join_small(stored_keys, batch_keys, ["product_id", "sequence"], "left_semi")
    new = earliest.join(known.distinct(), ["product_id", "sequence"], "left_anti")
    inserts = new.select(ok.drop("timestamp").columns).unionByName(ok.where(F.col("sequence").isNull()).drop("timestamp"))
    if set(ticktable.SOURCE_COLUMNS) <= set(spark.table(name).columns):
        ticktable.append_unseen(spark, name, stage_table(inserts, "merged-records"))
    else:
        ticktable.append_ticks(spark, name, inserts)
    _commit(batch, progress_path, group_id)


def reload_days_job(spark: SparkSession, records: DataFrame, registry: DataFrame, name: str,
                    days: list[dt.date], staging: str) -> None:
    """Replace the listed days with the rows the topic load gives for them."""
    loaded = RC.accepted_ticks(RC.typed_records(records, registry)).where(F.col("day").isin(days))
    loaded.select(*TICK_COLUMNS, "day").write.mode("overwrite").partitionBy("day").parquet(staging)
    ticktable.replace_days(spark, name, spark.read.parquet(staging), days)


def append_batch_job(spark: SparkSession, records: DataFrame, registry: DataFrame, name: str) -> None:
    """Append the topic's accepted rows to the table in one all-or-nothing write."""
    loaded = RC.accepted_ticks(RC.typed_records(records, registry))
    ticktable.append_ticks(spark, name, loaded.select(*TICK_COLUMNS, "day"))


# ------------------------------------------------------- entry points over a tables folder

def table_copy(spark: SparkSession, tables_dir: str, purpose: str, with_source: bool = False):
    configure(spark)
    work = new_work_dir(spark, purpose)
    ticks = read_ticks(spark, tables_dir)
    name = copy_into_table(spark, ticks, _name(purpose), f"{work}/ticks", with_source)
    return work, name, ticks


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "write_partitioned")
    ticktable.write_partitioned(read_ticks(spark, tables_dir), f"{work}/ticks")
    return spark.read.parquet(f"{work}/ticks").select(*TICK_COLUMNS, "day")


def cluster_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, name, ticks = table_copy(spark, tables_dir, "cluster_ticks")
    open_day = _scalar(spark, utc_day(newest_time(ticks)))
    cluster_job(spark, name, work, before=open_day)
    return spark.table(name).select(*TICK_COLUMNS, "day")


def append_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, name, _ = table_copy(spark, tables_dir, "append_ticks")
    append_batch_job(spark, read_table(spark, tables_dir, "topic_records"),
                     read_table(spark, tables_dir, "schema_versions"), name)
    return spark.table(name).select(*TICK_COLUMNS)


# Retention used by the entry points: keep three days back from the newest tick.
DEFAULT_KEEP = "3 days"


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, name, ticks = table_copy(spark, tables_dir, "apply_retention")
    apply_retention_job(spark, name, DEFAULT_KEEP, newest_time(ticks))
    return spark.table(name).select(*TICK_COLUMNS)


def maintain_tick_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, name, ticks = table_copy(spark, tables_dir, "maintain_tick_table")
    maintain_job(spark, name, work, DEFAULT_KEEP, newest_time(ticks))
    return spark.table(name).select(*TICK_COLUMNS)


def merge_topic_into_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, name, _ = table_copy(spark, tables_dir, "merge_topic_into_ticks", with_source=True)
    merge_topic_job(spark, read_table(spark, tables_dir, "topic_records"),
                    read_table(spark, tables_dir, "schema_versions"), name,
                    f"{work}/quarantine", f"{work}/progress")
    return spark.table(name).select(*TICK_COLUMNS)


def reload_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the day of the newest stored tick, the day a stopped loader left partial."""
    work, name, ticks = table_copy(spark, tables_dir, "reload_days")
    days = [_scalar(spark, utc_day(newest_time(ticks)))]
    reload_days_job(spark, read_table(spark, tables_dir, "topic_records"),
                    read_table(spark, tables_dir, "schema_versions"), name, days, f"{work}/staged")
    return spark.table(name).select(*TICK_COLUMNS)


# ------------------------------------------------------------------ equivalent SQL (DuckDB)

_DAY = utc_day_sql("time")
_KEPT = f"{_DAY} >= CAST(timezone('UTC', {AS_OF_SQL} - INTERVAL 3 DAY) AS DATE)"

WRITE_PARTITIONED_SQL = f"SELECT {TICK_COLUMNS_SQL}, {_DAY} AS day FROM ticks"
CLUSTER_TICKS_SQL = WRITE_PARTITIONED_SQL
APPLY_RETENTION_SQL = f"SELECT {TICK_COLUMNS_SQL} FROM ticks WHERE {_KEPT}"
MAINTAIN_TICK_TABLE_SQL = APPLY_RETENTION_SQL
