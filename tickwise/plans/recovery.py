"""Bringing back what did not reach the tick table, or was lost with it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import records as RC
from tickwise.plans.ingest import LOADER_GROUP, load_topic_job
from tickwise.plans.tables import table_copy
from tickwise.schemas import LOADED_COLUMNS, TICK_COLUMNS
from tickwise.session import configure, new_work_dir, stage_table
from tickwise.sources import quarantine, ticktable
from tickwise.sources.tables import read_table
from tickwise.sources.topic import read_topic


def replay_quarantine_job(spark: SparkSession, registry: DataFrame, table: str, held: str) -> None:
    """Judge the records of quarantine ``held`` again by ``registry``; load those that now pass.

    They are loaded before they leave the quarantine, and the load skips what the table has,
    so a replay that broke off can be run again. Without new schemas nothing changes.
    """
    spark.catalog.refreshTable(held)
    records = spark.table(held).select("partition", "offset", "timestamp", F.col("payload").alias("value"))
    judged = stage_table(RC.typed_records(records, registry), "judged-again")
    ticktable.append_unseen(spark, table, judged.where("reject_reason IS NULL").select(*LOADED_COLUMNS, "partition", "offset"))
    quarantine.replace_rejects(spark, held, RC.rejected_records(judged))


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic before its later schemas are registered, then replay what was rejected.

    One row per record that the first load rejected, with its reason then and now.
    """
    configure(spark)
    work = new_work_dir(spark, "replay_quarantine")
    registry = read_table(spark, tables_dir, "schema_versions")
    table, held = (f"{name}_{uuid.uuid4().hex[:10]}" for name in ("replayed_ticks", "replayed_quarantine"))
    load_topic_job(spark, read_table(spark, tables_dir, "topic_records"), registry.where("version = 1"), table, f"{work}/ticks",
                   held, f"{work}/quarantine", f"{work}/progress")
    first = stage_table(spark.table(held).select("partition", "offset", F.col("reason").alias("first_reason")), "first-reasons")
    replay_quarantine_job(spark, registry, table, held)
    last = spark.table(held).select("partition", "offset", F.col("reason").alias("final_reason"))
    return first.join(last, ["partition", "offset"], "left")


def back_up(spark: SparkSession, table: str, progress_path: str, root: str) -> str:
    """Copy ``table`` and the loader's position in the topic to a new folder under ``root``.

    The position is taken first, so the copy holds at least all rows before it. A backup
    counts once it is listed in ``complete``, which happens last: one that breaks off leaves
    the one before in force.
    """
    folder = f"{root}/{uuid.uuid4().hex}"
    spark.read.parquet(progress_path).write.parquet(f"{folder}/position")
    spark.catalog.refreshTable(table)
    spark.table(table).write.partitionBy("day").parquet(f"{folder}/rows")
    spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at")).write.mode("append").parquet(f"{root}/complete")
    return folder


def restore(spark: SparkSession, root: str, records: DataFrame, registry: DataFrame, table: str, location: str,
            group_id: str = LOADER_GROUP) -> None:
    """Fill the new ``table`` from the last complete backup and the topic records after it.

    Each row keeps its place in the topic, so records loaded while the backup was being
    taken, and already in it, are not added again.
    """
    folder = spark.read.parquet(f"{root}/complete").agg(F.max_by("folder", "finished_at")).first()[0]
    rows = spark.read.parquet(f"{folder}/rows")
    ticktable.create_tick_table(spark, table, location, with_imputed="time_imputed" in rows.columns, with_source=True)
    ticktable.account_for(spark, table, rows)
    ticktable.append_ticks(spark, table, ticktable.laid_out(rows))
    later = read_topic(records, spark.read.parquet(f"{folder}/position"), group_id)
    accepted = RC.typed_records(later, registry).where("reject_reason IS NULL").select(*LOADED_COLUMNS, "partition", "offset")
    ticktable.append_unseen(spark, table, stage_table(accepted, "records-after-backup"))


def recover_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back the tick table up halfway through a load of the topic, lose it afterwards, and rebuild it."""
    work, live, _ = table_copy(spark, tables_dir, "recover_ticks", with_source=True)
    records, registry = (read_table(spark, tables_dir, t) for t in ("topic_records", "schema_versions"))
    halfway = records.select(F.avg("offset")).scalar()
    for part in (records.where(F.col("offset") < halfway), records):
        load_topic_job(spark, part, registry, live, f"{work}/ticks", f"{live}_quarantine", f"{work}/quarantine", f"{work}/progress")
        if part is not records:
            back_up(spark, live, f"{work}/progress", f"{work}/backups")
    spark.sql(f"DROP TABLE {live}")
    restored = f"{live}_restored"
    restore(spark, f"{work}/backups", records, registry, restored, f"{work}/restored")
    return spark.table(restored).select(*TICK_COLUMNS)
