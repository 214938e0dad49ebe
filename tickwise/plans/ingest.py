"""Ingestion jobs: feed frames to topic records, topic records to the tick table.

Reusable jobs take explicit table names and folders; the ``(spark, tables_dir)`` entry
points run them on a folder of input tables, writing under a fresh folder of the
shared checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import frames as FR
from tickwise.operators import records as RC
from tickwise.schemas import DECIMAL_FIELDS, FRAME_SCHEMA, LOADED_COLUMNS, WIRE_FIELDS, WRITER_SCHEMA_ID
from tickwise.functions.avro import with_encoded_value
from tickwise.functions.parallel import spread_for_cpu
from tickwise.session import configure, new_work_dir, stage_table
from tickwise.sources import quarantine, ticktable
from tickwise.sources.feed import read_frames
from tickwise.sources.tables import read_table, read_ticks, table_path
from tickwise.sources.topic import last_outcomes, send_outcomes
from tickwise.sources.topic import read_topic as read_topic_from
from tickwise.sources.topic import write_topic as write_topic_to

LOADER_GROUP = "tick-loader"


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ----------------------------------------------------------------- feed -> topic

def publish_feed_job(frames: DataFrame, topic_path: str, quarantine_path: str, partitions: int = 12,
                     products=None, kafka_options: dict | None = None,
                     report_path: str | None = None) -> DataFrame:
    """Validate frames, quarantine rejects, and publish subscribed frames as topic records.

    Frames are parsed once: the classified frames are kept for both outputs. With
    ``report_path``, the outcome of every send is added there; if the write fails, all its
    sends are reported with the error before it is raised.
    Returns the published records as stored, with the id of the frame each came from.
    """
    classified = FR.classify_frames(frames).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = classified.where(F.col("reject_reason").isNotNull()).select(
            "frame_id", F.col("value").alias("text"), "reject_reason"
        )
        rejects.write.mode("append").parquet(quarantine_path)
        chosen = FR.SUBSCRIBED_PRODUCTS if products is None else list(products)
        records = FR.encode_classified(classified, chosen)
        run = uuid.uuid4().hex
        try:
            stored = write_topic_to(records.withColumn("run", F.lit(run)), topic_path, partitions,
                                    kafka_options=kafka_options, lineage=("frame_id", "run"))
        except Exception as failure:
            if report_path:
                error = f"{type(failure).__name__}: {failure}".splitlines()[0]
                send_outcomes(records, error).write.mode("append").parquet(report_path)
            raise
        if not kafka_options:
            stored = stored.where(F.col("run") == run)
            if report_path:
                send_outcomes(stored).write.mode("append").parquet(report_path)
    finally:
        classified.unpersist()
    if kafka_options:
        return records
    return stored.select("frame_id", "key", "value", "topic")


def publish_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "publish_feed")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    return publish_feed_job(frames, f"{work}/topic", f"{work}/quarantine")


def publish_with_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed frames and report where the topic holds each send, or why it failed."""
    configure(spark)
    work = new_work_dir(spark, "publish_with_reports")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    publish_feed_job(frames, f"{work}/topic", f"{work}/quarantine", report_path=f"{work}/deliveries")
    return last_outcomes(spark.read.parquet(f"{work}/deliveries"))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames read as a file stream into a table, then read back unchanged."""
    configure(spark)
    from tickwise.streaming.ingest import land_frames_stream
    from tickwise.streaming.sources import stream_table

    work = new_work_dir(spark, "read_feed")
    land_frames_stream(stream_table(spark, tables_dir, "feed_frames", FRAME_SCHEMA), f"{work}/frames", f"{work}/checkpoint")
    return read_frames(spark, f"{work}/frames")


def parse_frames(spark, tables_dir):
    configure(spark)
    return FR.parse_frames(read_frames(spark, table_path(tables_dir, "feed_frames")))


def validate_ticks(spark, tables_dir):
    configure(spark)
    return FR.validate_ticks(read_frames(spark, table_path(tables_dir, "feed_frames")))


def key_by_product(spark, tables_dir):
    configure(spark)
    return FR.key_by_product(read_frames(spark, table_path(tables_dir, "feed_frames")))


def parse_event_time(spark, tables_dir):
    configure(spark)
    return FR.parse_event_time(read_frames(spark, table_path(tables_dir, "feed_frames")))


def coerce_decimals(spark, tables_dir):
    configure(spark)
    return FR.coerce_decimals(read_frames(spark, table_path(tables_dir, "feed_frames")))


def normalize_ticks(spark, tables_dir):
    configure(spark)
    return FR.normalize_ticks(read_frames(spark, table_path(tables_dir, "feed_frames")))


def append_new_frames(rows: DataFrame, path: str, day: str) -> None:
    """Append the rows whose ``frame_id`` the day-partitioned table at ``path`` does not hold
    for their day. Of the table, only the keys are read, and only of days the rows touch."""
    try:
        stored = rows.sparkSession.read.parquet(path).select("frame_id", day)
    except AnalysisException:
        stored = None
    if stored is not None:
        known = stored.join(rows.select(day).distinct(), day, "left_semi")
        rows = rows.join(known, ["frame_id", day], "left_anti")
    rows.write.mode("append").partitionBy(day).parquet(path)


def backfill_frames_job(frames: DataFrame, table_path_: str, quarantine_path: str) -> None:
    """Load subscribed frames into a day-partitioned table, beside what it already holds.

    Frames stored before are left out, so batches add up and rerunning one changes nothing.
    Quarantined are frames that fail the wire schema, and subscribed ones with a bad decimal.
    """
    rejects = FR.backfill_rejects(frames).withColumn("landing_day", F.to_date("received_at")).drop("received_at")
    append_new_frames(rejects, quarantine_path, "landing_day")
    append_new_frames(ticktable.laid_out(FR.backfill_rows(frames)), table_path_, "day")


def backfill_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "backfill_frames")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    backfill_frames_job(frames, f"{work}/ticks", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/ticks").select("frame_id", *LOADED_COLUMNS)


# ----------------------------------------------------------------- topic -> table

def load_topic_job(spark: SparkSession, records: DataFrame, registry: DataFrame, table: str, location: str,
                   held: str, held_location: str, progress_path: str, group_id: str = LOADER_GROUP) -> DataFrame:
    """Load the topic into the tick table from the loader's committed offsets.

    Steps: create ``table`` and the quarantine ``held`` if absent; read records at or after
    the group's committed positions (all records of partitions it never committed); decode
    each by its writer schema; quarantine rejects; append loaded rows partitioned by day; and
    only then commit the next offsets to ``progress_path``. Both tables know each row's place
    in the topic, so a load that broke off adds only what is missing when it is run again.
    Returns the batch of records that was processed.
    """
    ticktable.create_tick_table(spark, table, location, with_imputed=True, with_source=True)
    quarantine.create_quarantine(spark, held, held_location)
    try:
        commits = spark.read.parquet(progress_path)
    except AnalysisException:
        commits = None
    batch = records if commits is None else read_topic_from(records, commits, group_id)
    typed = stage_table(RC.typed_records(batch, registry), "typed-records")
    quarantine.add_rejects(spark, held, RC.rejected_records(typed))
    ticktable.append_unseen(spark, table, typed.where("reject_reason IS NULL").select(*LOADED_COLUMNS, "partition", "offset"))
    progress = typed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    progress.select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
                    F.current_timestamp().alias("committed_at")).write.mode("append").parquet(progress_path)
    return batch


def _load(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    configure(spark)
    work = new_work_dir(spark, purpose)
    records = read_table(spark, tables_dir, "topic_records")
    registry = read_table(spark, tables_dir, "schema_versions")
    table = _table_name(purpose)
    load_topic_job(spark, records, registry, table, f"{work}/ticks", f"{table}_quarantine", f"{work}/quarantine", f"{work}/progress")
    return table


def load_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.table(_load(spark, tables_dir, "load_topic")).select(*LOADED_COLUMNS)


def publish_then_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live path in one run: landed frames to the topic, the topic to the tick table."""
    configure(spark)
    work = new_work_dir(spark, "publish_then_load")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    publish_feed_job(frames, f"{work}/topic", f"{work}/frame_quarantine")
    table = _table_name("publish_then_load")
    load_topic_job(spark, spark.read.parquet(f"{work}/topic"), read_table(spark, tables_dir, "schema_versions"), table,
                   f"{work}/ticks", f"{table}_quarantine", f"{work}/quarantine", f"{work}/progress")
    return spark.table(table).select(*LOADED_COLUMNS)


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    held = _load(spark, tables_dir, "split_rejects") + "_quarantine"
    return spark.table(held).select("partition", "offset", "reason", "payload")


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_topic_from(read_table(spark, tables_dir, "topic_records"),
                           read_table(spark, tables_dir, "consumer_offsets"), LOADER_GROUP)


def write_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    work = new_work_dir(spark, "write_topic")
    records = read_table(spark, tables_dir, "topic_records").select("key", "value")
    return write_topic_to(records, f"{work}/topic", 12).select("key", "value", "partition", "offset")


def decode_ticks(spark, tables_dir):
    configure(spark)
    return RC.decode_ticks(read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "schema_versions"))


def conform_versions(spark, tables_dir):
    configure(spark)
    return RC.conform_versions(read_table(spark, tables_dir, "topic_records"),
                               read_table(spark, tables_dir, "schema_versions"))


def wire_from_stored(ticks: DataFrame) -> DataFrame:
    """Stored ticks as wire fields: decimals as plain 8-digit text, time as ISO UTC text."""
    cols = {}
    for name, _ in WIRE_FIELDS:
        if name in DECIMAL_FIELDS:
            cols[name] = F.col(name).cast("decimal(20,8)").cast("string")
        elif name == "time":
            cols[name] = F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        elif name == "type":
            cols[name] = F.coalesce(F.col("type"), F.lit(""))
        else:
            cols[name] = F.col(name)
    return ticks.select(*[c.alias(n) for n, c in cols.items()])


def encode_ticks_frame(ticks: DataFrame, schema_id: int = WRITER_SCHEMA_ID) -> DataFrame:
    """Topic key and framed Avro value of each stored tick."""
    wire = wire_from_stored(spread_for_cpu(ticks))
    return with_encoded_value(wire, schema_id).select(F.encode("product_id", "UTF-8").alias("key"), "value")


def encode_ticks(spark, tables_dir):
    configure(spark)
    return encode_ticks_frame(read_ticks(spark, tables_dir))



# ------------------------------------------------------------------ equivalent SQL (DuckDB)

READ_TOPIC_SQL = """
WITH pos AS (
  SELECT topic, partition,
         first(committed_offset ORDER BY committed_at DESC, committed_offset DESC) AS position
  FROM consumer_offsets WHERE group_id = 'tick-loader' GROUP BY topic, partition)
SELECT r.key, r.value, r.topic, r.partition, r."offset", r.timestamp
FROM topic_records r LEFT JOIN pos p ON r.topic = p.topic AND r.partition = p.partition
WHERE p.position IS NULL OR r."offset" >= p.position
"""
