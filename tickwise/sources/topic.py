"""Topic records as a DataFrame of envelopes (key, value, topic, partition, offset, timestamp).

With the Kafka connector on the classpath the same envelopes come from
``format("kafka")``; offline, a topic is a Parquet table of envelopes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.functions.ordering import tick_order_key
from tickwise.schemas import TOPIC
from tickwise.session import new_work_dir, remove_folder


def latest_commits(offsets: DataFrame, group_id: str) -> DataFrame:
    """Per (topic, partition), the group's position: its commit with the greatest
    ``committed_at``, ties broken by the greatest ``committed_offset``."""
    return (
        offsets.where(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(F.max_by("committed_offset", commit_order_key()).alias("position"))
    )


def commit_order_key():
    """One fixed-width key ordering commits by (committed_at, committed_offset)."""
    return tick_order_key("committed_at", "committed_offset")


def read_topic(records: DataFrame, offsets: DataFrame, group_id: str = "tick-loader") -> DataFrame:
    """Records at or after the group's committed position; all records of partitions
    without a commit. NULL values are returned too.

    The position table has one row per partition and joins without shuffling the records
    when small.
    """
    pos = latest_commits(offsets, group_id)
    joined = join_small(records, pos, ["topic", "partition"], "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def assign_partitions(records: DataFrame, partitions: int) -> DataFrame:
    """Partition of each record from a hash of its key bytes, so a key keeps one partition."""
    return records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))


def in_slices(records: DataFrame) -> DataFrame:
    """Add the slice (input partition) of each record and its place there."""
    return records.withColumn("_slice", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())


def assign_offsets(tagged: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Dense, increasing offsets per topic partition, continuing from ``base`` ends.

    Offsets are numbered within each (topic partition, slice) and shifted by the running size
    of the earlier slices, so no topic partition is numbered on one task. Store records once
    they are ``in_slices``: a task that ran again could otherwise deal them differently.
    """
    counts = tagged.groupBy("partition", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("partition").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if base is not None:
        starts = starts.join(base.select("partition", F.col("end_offset").alias("_base")), "partition", "left")
        starts = starts.withColumn("_start", F.col("_start") + F.coalesce("_base", F.lit(0)))
    local = Window.partitionBy("partition", "_slice").orderBy("_seq")
    return (
        tagged.join(starts.select("partition", "_slice", "_start"), ["partition", "_slice"])
        .withColumn("offset", (F.col("_start") + F.row_number().over(local) - 1).cast("bigint"))
        .drop("_slice", "_seq", "_start")
    )


def write_topic(records: DataFrame, path: str, partitions: int = 12, topic: str = TOPIC,
                kafka_options: dict | None = None, lineage: tuple[str, ...] = ()) -> DataFrame:
    """Publish ``key``/``value`` records to ``topic``.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and, for an authenticated broker,
    ``kafka.security.protocol``, ``kafka.sasl.mechanism`` and ``kafka.sasl.jaas.config``),
    records go to Kafka, whose producer picks the partition from the key. Otherwise they
    are appended to the Parquet topic at ``path`` with key-hashed partitions, dense
    offsets per partition and their own ``timestamp``, or else the append time; ``lineage`` columns (such as the
    source frame id) are stored beside them, as record headers would be. Returns the
    records as stored.
    """
    timestamp = F.col("timestamp") if "timestamp" in records.columns else F.current_timestamp()
    out = records.select("key", "value", timestamp.alias("timestamp"), *lineage)
    if kafka_options:
        out.select("key", "value", F.lit(topic).alias("topic")).write.format("kafka").options(**kafka_options).save()
        return out
    spark = records.sparkSession
    try:
        existing = spark.read.parquet(path)
        base = existing.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    except AnalysisException:
        base = None
    # Offsets are numbered in two passes over the records. Stored with their slices, these stay
    # the same in both, even if executors are lost between them.
    staged = new_work_dir(spark, "topic-records")
    sliced = in_slices(assign_partitions(out, partitions))
    try:
        sliced.write.parquet(staged)
        assign_offsets(spark.read.schema(sliced.schema).parquet(staged), base).select(
            "key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp", *lineage,
        ).write.mode("append").parquet(path)
    finally:
        remove_folder(spark, staged)
    return spark.read.parquet(path)


def send_outcomes(sends: DataFrame, error: str | None = None) -> DataFrame:
    """One report per send: where the topic holds it, or the ``error`` that kept it out."""
    place = lambda c, kind: F.col(c) if error is None else F.lit(None).cast(kind)
    return sends.select(
        "frame_id", F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "topic",
        place("partition", "int").alias("partition"), place("offset", "bigint").alias("offset"),
        F.lit(error).cast("string").alias("error"), F.current_timestamp().alias("reported_at"))


def last_outcomes(reports: DataFrame) -> DataFrame:
    """The newest report of every send, so that one tried again counts with its last outcome."""
    newest = F.max(F.struct("reported_at", *[c for c in reports.columns if c not in ("frame_id", "reported_at")]))
    return reports.groupBy("frame_id").agg(newest.alias("r")).select("frame_id", "r.*").drop("reported_at")
