"""Maintenance of the tick table while it is being loaded and queried."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.ingest import load_topic_job
from tickwise.plans.tables import DEFAULT_KEEP, cutoff_day, table_copy
from tickwise.schemas import TICK_COLUMNS
from tickwise.session import remove_folder
from tickwise.sources import ticktable
from tickwise.sources.tables import newest_time, read_table


def upkeep_round(spark: SparkSession, name: str, work: str, keep: str | None, as_of, unused: list[str]) -> list[str]:
    """Expire and compact a table that is being loaded and queried; returns the folders this leaves unused.

    ``unused`` are those of the round before, written by the same run: they are deleted, since
    queries that were reading them have had a round's time to finish.
    """
    cutoff = cutoff_day(spark, keep, as_of)
    for folder in unused:
        remove_folder(spark, folder)
    left = ticktable.unlist_days_before(spark, name, cutoff)
    days = ticktable.unclustered_days(spark, name, ticktable.partition_days(spark, name))
    return left + ticktable.cluster_days(spark, name, days, f"{work}/{ticktable.CLUSTERED_PREFIX}{uuid.uuid4().hex[:8]}")


def load_beside_upkeep(spark: SparkSession, loads: Iterable[Callable[[], object]], name: str, work: str, keep: str | None, as_of,
                       pause: float = 0.5) -> None:
    """Run ``loads`` one after another while a second thread keeps expiring and compacting the table.

    Maintenance runs once more after the last load, and deletes what it replaced.
    """
    cutoff_day(spark, keep, as_of)
    loaded = threading.Event()

    def upkeep():
        unused: list[str] = []
        while not loaded.wait(pause):
            unused = upkeep_round(spark, name, work, keep, as_of, unused)
        return unused

    with ThreadPoolExecutor(1) as pool:
        rounds = pool.submit(upkeep)
        try:
            for load in loads:
                load()
        finally:
            loaded.set()
        unused = rounds.result()
    for folder in upkeep_round(spark, name, work, keep, as_of, unused):
        remove_folder(spark, folder)


def load_beside_maintenance(spark: SparkSession, tables_dir: str, keep: str | None = DEFAULT_KEEP, writes: int = 4) -> DataFrame:
    """Load the topic into the stored ticks in several writes while the table is expired and compacted."""
    work, table, ticks = table_copy(spark, tables_dir, "load_beside_maintenance", with_source=True)
    records, registry = (read_table(spark, tables_dir, t) for t in ("topic_records", "schema_versions"))
    last = records.agg(F.max("offset")).first()[0] or 0

    def load(part: int):
        until = records.where(F.col("offset") <= last * part // writes)
        load_topic_job(spark, until, registry, table, f"{work}/ticks", f"{table}_quarantine", f"{work}/quarantine", f"{work}/progress")

    load_beside_upkeep(spark, [partial(load, i + 1) for i in range(writes)], table, work, keep, newest_time(ticks))
    return spark.table(table).select(*TICK_COLUMNS)
