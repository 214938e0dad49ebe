"""The stored tick table: a day-partitioned Parquet table registered in the catalog.

Day partitions let time-range reads skip other days. Whole days are the unit of every
rewrite: append, replace, expire and compact. Readers go through the catalog, so a
compacted day becomes visible by switching that partition's location in one metadata
step, never half-written.

One application may load the table from one thread while another expires and compacts days:
the steps that decide what a day consists of exclude each other (``changing``).
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timeexpr import utc_day
from tickwise.schemas import TICK_COLUMNS, TICK_SCHEMA

_SQL_TYPES = {f.name: f.dataType.simpleString() for f in TICK_SCHEMA.fields}


# Where in the topic a row came from; NULL for rows from elsewhere.
SOURCE_COLUMNS = {"topic_partition": "int", "topic_offset": "bigint"}


# Table properties with the greatest topic offset loaded, one per topic partition.
LOADED_TO = "tickwise.loaded_to."
KEEPS_PLACES = "tickwise.keeps_places"

_changes: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)


def changing(name: str) -> threading.RLock:
    """The lock held by whoever adds rows to the table or gives a day other files."""
    return _changes[name]


def _columns_sql(with_imputed: bool, with_source: bool) -> str:
    cols = [f"`{c}` {_SQL_TYPES[c]}" for c in TICK_COLUMNS]
    if with_source:
        cols += [f"`{c}` {kind}" for c, kind in SOURCE_COLUMNS.items()]
    if with_imputed:
        cols.append("`time_imputed` boolean")
    cols.append("`day` date")
    return ", ".join(cols)


def create_tick_table(spark: SparkSession, name: str, location: str, with_imputed: bool = False,
                      with_source: bool = False) -> str:
    """Create the tick table if absent, partitioned by UTC ``day``, stored at ``location``.

    ``with_source`` adds each row's place in the topic, by which loads know what is stored.
    """
    places = f" TBLPROPERTIES ('{KEEPS_PLACES}' = 'true')" if with_source else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_sql(with_imputed, with_source)}) "
        f"USING parquet PARTITIONED BY (day) LOCATION '{location}'{places}"
    )
    return name


def with_day(ticks: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``time``, unless present."""
    return ticks if "day" in ticks.columns else ticks.withColumn("day", utc_day("time"))


def laid_out(rows: DataFrame) -> DataFrame:
    """Range-partition rows on (day, product_id, time) and sort each task's slice.

    Range bounds come from a sample, so a busy day or product is split over many tasks,
    and each output file holds one contiguous slice of one day.
    """
    return rows.repartitionByRange("day", "product_id", "time").sortWithinPartitions("day", "product_id", "time")


def write_partitioned(ticks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ticks to ``path`` partitioned by UTC day, timestamps in microseconds."""
    laid_out(with_day(ticks)).write.mode(mode).partitionBy("day").parquet(path)


def in_table_columns(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` with exactly the table's columns; topic positions they lack are NULL."""
    rows = with_day(rows)
    missing = {c: F.lit(None).cast(kind) for c, kind in SOURCE_COLUMNS.items() if c not in rows.columns}
    return rows.withColumns(missing).select(*spark.table(name).columns)


def append_ticks(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to the table as one job: the output committer publishes all or nothing."""
    with changing(name):
        in_table_columns(spark, name, rows).write.insertInto(name)


def loaded_to(spark: SparkSession, name: str) -> dict[int, int] | None:
    """The greatest offset loaded per topic partition; None if the table doesn't keep account."""
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if KEEPS_PLACES not in properties:
        return None
    return {int(k.removeprefix(LOADED_TO)): int(v) for k, v in properties.items() if k.startswith(LOADED_TO)}


def account_for(spark: SparkSession, name: str, rows: DataFrame) -> dict[int, int]:
    """Note that the table has, or is about to get, ``rows``; returns their least offset per topic partition."""
    spans = rows.where("topic_offset IS NOT NULL").groupBy("topic_partition").agg(
        F.min("topic_offset").alias("first"), F.max("topic_offset").alias("last")).collect()
    known = loaded_to(spark, name)
    ahead = [] if known is None else [r for r in spans if r.last > known.get(r.topic_partition, -1)]
    if ahead:
        pairs = ", ".join(f"'{LOADED_TO}{r.topic_partition}' = '{r.last}'" for r in ahead)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")
    return {r.topic_partition: r.first for r in spans}


def unseen(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose place in the topic the table lacks.

    Only rows at or before the greatest offset that a load has begun to write can be stored
    already. Without any, as in every batch that is not repeated, the table is not read.
    """
    with changing(name):
        known = loaded_to(spark, name)
        first = account_for(spark, name, rows)
    if known is not None and all(offset > known.get(partition, -1) for partition, offset in first.items()):
        return rows
    spark.catalog.refreshTable(name)
    stored = spark.table(name).where("topic_offset IS NOT NULL").select(*SOURCE_COLUMNS)
    if known is None:
        return rows.join(stored, list(SOURCE_COLUMNS), "left_anti")
    reached = F.create_map(*[F.lit(v) for pair in known.items() for v in pair])[F.col("topic_partition")]
    maybe = F.coalesce(F.col("topic_offset") <= reached, F.lit(False))
    return rows.where(~maybe).unionByName(rows.where(maybe).join(stored, list(SOURCE_COLUMNS), "left_anti"))


def append_unseen(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append topic rows (with ``partition`` and ``offset``) whose place in the topic the table lacks.

    Repeating a load, or finishing one that broke off while its files were moved into
    place, adds only what is missing. ``rows`` are read twice: stage costly ones.
    """
    rows = rows.withColumnsRenamed({"partition": "topic_partition", "offset": "topic_offset"})
    append_ticks(spark, name, unseen(spark, name, rows))


def partition_days(spark: SparkSession, name: str) -> list[dt.date]:
    """Days the catalog lists for the table (metadata only, one entry per day)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        out.append(dt.date.fromisoformat(row[0].split("=", 1)[1]))
    return sorted(out)


def replace_days(spark: SparkSession, name: str, rows: DataFrame, days: Iterable[dt.date]) -> None:
    """Make each listed day hold exactly the ``rows`` of that day; other days are untouched.

    ``rows`` must not read the table itself; stage it elsewhere first. A listed day with no
    rows ends up empty.
    """
    cols = [c for c in spark.table(name).columns if c != "day"]
    view = f"_replace_rows_{uuid.uuid4().hex[:8]}"
    in_table_columns(spark, name, rows).createOrReplaceTempView(view)
    try:
        for day in sorted(set(days)):
            with changing(name):
                spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (day = DATE'{day.isoformat()}') "
                    f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view} WHERE day = DATE'{day.isoformat()}'"
                )
    finally:
        spark.catalog.dropTempView(view)


def drop_days_before(spark: SparkSession, name: str, cutoff: dt.date) -> list[dt.date]:
    """Delete the files of every day before ``cutoff`` and drop those partitions."""
    expired = [d for d in partition_days(spark, name) if d < cutoff]
    cols = [c for c in spark.table(name).columns if c != "day"]
    empty = ", ".join(f"CAST(NULL AS {(_SQL_TYPES | SOURCE_COLUMNS).get(c, 'boolean')}) AS `{c}`" for c in cols)
    for day in expired:
        spec = f"PARTITION (day = DATE'{day.isoformat()}')"
        with changing(name):
            spark.sql(f"INSERT OVERWRITE TABLE {name} {spec} SELECT {empty} WHERE false")
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
    return expired


def unlist_days_before(spark: SparkSession, name: str, cutoff: dt.date) -> list[str]:
    """Take every day before ``cutoff`` out of the table; returns the folders left behind.

    Their files stay, so queries that are reading them finish.
    """
    folders = []
    for day in [d for d in partition_days(spark, name) if d < cutoff]:
        with changing(name):
            folders.append(partition_location(spark, name, day))
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (day = DATE'{day.isoformat()}')")
    return folders


# Folder-name prefix of compacted day copies; a day stored under it is already clustered.
CLUSTERED_PREFIX = "clustered-"


def partition_location(spark: SparkSession, name: str, day: dt.date) -> str:
    """Storage location the catalog holds for one day partition (metadata only)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (day = DATE'{day.isoformat()}')").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return ""


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """The data files of one day's folder; none if the folder does not exist."""
    try:
        return list(spark.read.schema(TICK_SCHEMA).parquet(folder).inputFiles())
    except AnalysisException:
        return []


def unclustered_days(spark: SparkSession, name: str, days: Iterable[dt.date]) -> list[dt.date]:
    """The listed days that are no compacted copy, or have gained rows since.

    One write gives all its files one mark in their names, so files of two writes in a
    compacted day mean that rows were appended.
    """
    def appended(location: str) -> bool:
        files = files_in(spark, location)
        return len({re.sub(r".*/part-\d+-([0-9a-f-]{36}).*", r"\1", f) for f in files}) > 1

    locations = {d: partition_location(spark, name, d) for d in days}
    return [d for d, at in locations.items() if f"/{CLUSTERED_PREFIX}" not in at or appended(at)]


def cluster_days(spark: SparkSession, name: str, days: Iterable[dt.date], new_root: str) -> list[str]:
    """Rewrite the listed days sorted by product and time, then switch each day to its copy.

    All days are rewritten in one job under ``new_root``; the switch is one catalog
    update per day, so a reader sees a day either wholly old or wholly new. Rows appended
    meanwhile are copied too: this application's appends wait during the last look for new
    files and the switch; those that another has put into an old folder follow right after.
    Returns the old folders, which queries may still be reading.
    """
    old = {d: partition_location(spark, name, d) for d in sorted(set(days))}
    schema = spark.table(name).drop("day").schema
    copied: set[str] = set()

    def copy_new_files() -> None:
        files = [f for folder in old.values() for f in files_in(spark, folder) if f not in copied]
        if files:
            rows = with_day(spark.read.schema(schema).parquet(*files))
            laid_out(rows).write.mode("append").partitionBy("day").parquet(new_root)
            copied.update(files)

    copy_new_files()
    with changing(name):
        copy_new_files()
        old = {d: folder for d, folder in old.items() if files_in(spark, f"{new_root}/day={d.isoformat()}")}
        for day in old:
            spark.sql(
                f"ALTER TABLE {name} PARTITION (day = DATE'{day.isoformat()}') "
                f"SET LOCATION '{new_root}/day={day.isoformat()}'"
            )
        copy_new_files()
    spark.catalog.refreshTable(name)
    return list(old.values())


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 100) -> None:
    """Append typed ticks to a relational table through Spark's JDBC writer.

    Each task inserts its rows in batches of ``batch_size`` and commits per partition,
    so a failed job can leave some partitions written: replay with a key-aware target.
    """
    rows.select(*TICK_COLUMNS).write.option("batchsize", batch_size).jdbc(
        url, table, mode="append", properties=properties or {}
    )


# Table property naming the folder whose days are being switched to.
SWITCHING_TO = "tickwise.switching_to"


def switch_days(spark: SparkSession, name: str, root: str, days: Iterable[dt.date]) -> None:
    """Give each listed day the files written for it under ``root``; a day without any leaves the table.

    The table notes the switch first. If it breaks off, ``finish_switch`` completes it, so that
    rows that moved between days are never kept on both.
    """
    spark.createDataFrame([(d,) for d in days], "day date").write.parquet(f"{root}-days")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SWITCHING_TO}' = '{root}')")
    finish_switch(spark, name)


def finish_switch(spark: SparkSession, name: str) -> None:
    """Complete a switch of days that broke off; does nothing if there is none."""
    root = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(SWITCHING_TO)
    if root is None:
        return
    with changing(name):
        for row in spark.read.parquet(f"{root}-days").collect():
            spec, folder = f"PARTITION (day = DATE'{row.day.isoformat()}')", f"{root}/day={row.day.isoformat()}"
            if files_in(spark, folder):
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
                spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{folder}'")
            else:
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{SWITCHING_TO}')")
    spark.catalog.refreshTable(name)
