"""Streaming load of the topic into the tick table, and streaming landing of feed frames."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from tickwise.operators import records as RC
from tickwise.schemas import LOADED_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from tickwise.sources import ticktable
from tickwise.streaming.sinks import batch_label, read_changelog, stream_token, write_batch

DEFAULT_TRIGGER = {"processingTime": "1 second"}


def ingest_batch_writer(registry: DataFrame | Callable[[], DataFrame], table_path: str, quarantine_path: str, audit_path: str,
                        checkpoint: str):
    """``foreachBatch`` function: decode and type the batch, then write its loaded rows
    (partitioned by day), its rejects and one audit row per topic partition.

    ``registry`` may be a function that reads the schema table: it is called for every
    batch, so schemas registered while the stream runs are known to later batches.

    All three outputs are keyed by the batch label, so a replayed batch rewrites exactly
    what it wrote before and a stream stopped mid-write leaves nothing twice.
    """
    token = stream_token(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(token, batch_id)
        typed = RC.typed_records(batch, registry() if callable(registry) else registry).persist()
        try:
            write_batch(RC.accepted_ticks(typed), table_path, label, ["day"])
            write_batch(RC.rejected_records(typed), quarantine_path, label)
            audit = typed.groupBy("partition").agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
                F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
                F.max("offset").alias("max_offset"),
            )
            write_batch(audit, audit_path, label)
        finally:
            typed.unpersist()

    return write


def start_ingest(records: DataFrame, registry: DataFrame | Callable[[], DataFrame], table_path: str, quarantine_path: str,
                 audit_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming load of topic ``records`` (a streaming DataFrame).

    The checkpoint holds the consumed offsets or files; restarting with the same
    checkpoint resumes after the last committed batch and replays an unfinished one.
    """
    writer = ingest_batch_writer(registry, table_path, quarantine_path, audit_path, checkpoint)
    return (
        records.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_table_load(records: DataFrame, registry: Callable[[], DataFrame], table: str, quarantine_path: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading topic ``records`` into the tick table that all other jobs read.

    ``table`` keeps each row's place in the topic, so a batch that Spark replays adds only
    what the first attempt left out. ``registry`` is read anew for every batch. Rejects go
    to ``quarantine_path`` under their batch's label.
    """
    token = stream_token(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = RC.typed_records(batch, registry()).persist()
        try:
            write_batch(RC.rejected_records(typed), quarantine_path, batch_label(token, batch_id))
            ticktable.append_unseen(batch.sparkSession, table, typed.where("reject_reason IS NULL").select(
                *TICK_COLUMNS, "day", "partition", "offset"))
        finally:
            typed.unpersist()

    return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        **(trigger or DEFAULT_TRIGGER)).start()


def stop_between_batches(query: StreamingQuery, after: int = 0, timeout_s: float = 120.0) -> None:
    """Stop a load once ``after`` batches with rows, and the one under way, are written.

    A load started again with the same checkpoint goes on behind them. A load that never
    rests is stopped as its next batch begins, and after ``timeout_s`` any load is stopped
    where it is; the batch that breaks is then repeated.
    """
    deadline = time.time() + timeout_s
    written, under_way = 0, None
    while query.isActive and time.time() < deadline:
        progress = query.recentProgress
        written = max(written, sum(p["numInputRows"] > 0 for p in progress))
        if written >= after:
            last = progress[-1]["batchId"] if progress else -1
            under_way = last + 1 if under_way is None else under_way
            if last >= under_way or not query.status["isTriggerActive"]:
                break
        time.sleep(0.05)
    query.stop()


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The stream-loaded tick table with its loaded columns (batch labels dropped)."""
    schema = StructType([*TICK_SCHEMA.fields, StructField("time_imputed", BooleanType()), StructField("day", DateType())])
    return read_changelog(spark, table_path, schema).select(*LOADED_COLUMNS)


def land_frames_stream(frames: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Copy the newly landed files of a stream of frames to ``out_path`` unchanged, each file exactly once.

    The file sink's own log makes the copy exactly-once; the checkpoint lists the files
    already read. With the default trigger the call drains what has landed and returns.
    """
    q = (
        frames.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()
