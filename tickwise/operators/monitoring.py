"""Pipeline monitoring: table size, topic throughput, consumer lag, delivery and load audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.avro import header_schema_id
from tickwise.functions.joins import join_small
from tickwise.functions.timeexpr import utc_day
from tickwise.operators.records import typed_records
from tickwise.session import stage_table
from tickwise.sources.topic import commit_order_key

# Size units of the readable footprint, in steps of 1024.
SIZE_UNITS = ("kB", "MB", "GB", "TB")
_LIMIT = 10 * 1024


def pretty_size(total: Column) -> Column:
    """Bytes in readable binary units, rounding half up, as ``'N bytes'``, ``'N kB'``, ...

    Below 10240 bytes the count is shown as is; otherwise the value is halved-and-rounded
    from the size shifted by one bit less than each unit, and the first unit whose value
    stays below 10240 is used.
    """
    expr = F.when(total < _LIMIT, F.concat(total.cast("string"), F.lit(" bytes")))
    for i, unit in enumerate(SIZE_UNITS):
        shifted = F.shiftright(total, 10 * (i + 1) - 1)
        rounded = F.shiftright(shifted + 1, 1)
        fits = shifted < (2 * _LIMIT - 1)
        if i == len(SIZE_UNITS) - 1:
            expr = expr.otherwise(F.concat(rounded.cast("string"), F.lit(f" {unit}")))
        else:
            expr = expr.when(fits, F.concat(rounded.cast("string"), F.lit(f" {unit}")))
    return expr


def table_footprint(spark: SparkSession, data_path: str, glob: str = "*.parquet") -> DataFrame:
    """Total bytes of the table's data files under ``data_path``, raw and readable.

    Only file lengths are read: the binary-file source skips file contents when the
    ``content`` column is not selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(data_path)
        .select("length")
    )
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"))
    return total.select("total_bytes", pretty_size(F.col("total_bytes")).alias("pretty"))


def topic_throughput(records: DataFrame, width: str = "1 minute") -> DataFrame:
    """Records and value bytes per append-time window and partition."""
    return records.groupBy(F.window("timestamp", width).start.alias("window_start"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per consumer group and partition: end offset, committed position and the lag."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    positions = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", commit_order_key()).alias("committed_offset")
    )
    return positions.join(ends, ["topic", "partition"], "left").select(
        "group_id", "partition", "end_offset", "committed_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def delivery_reconciliation(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Per product key: delivered and failed sends, records in the topic, and records no
    delivered report accounts for."""
    sends = reports.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.when(F.col("error").isNull(), 1)).alias("delivered"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
    )
    delivered_at = (
        reports.where(F.col("error").isNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .groupBy("partition", "offset").agg(F.lit(True).alias("_reported"))
    )
    keyed = records.select(F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "partition", "offset").where(F.col("key").isNotNull())
    in_topic = keyed.join(delivered_at, ["partition", "offset"], "left").groupBy("key").agg(
        F.count(F.lit(1)).alias("in_topic"),
        F.count(F.when(F.col("_reported").isNull(), 1)).alias("unreported"),
    )
    zero = F.lit(0).cast("bigint")
    return sends.join(in_topic, "key", "full").select(
        "key",
        F.coalesce("delivered", zero).alias("delivered"),
        F.coalesce("failed", zero).alias("failed"),
        F.coalesce("in_topic", zero).alias("in_topic"),
        F.coalesce("unreported", zero).alias("unreported"),
    )


def record_outcomes(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record with its append day, partition, offset and reject reason (NULL = loaded)."""
    return typed_records(records, registry).select(
        utc_day("timestamp").alias("record_day"), "partition", "offset", "reject_reason", "timestamp",
        "product_id", "sequence", "time", "time_imputed",
    )


def reject_summary(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Rejected records per append day and reason, and their share of the day's records."""
    counts = record_outcomes(records, registry).groupBy("record_day", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejects")
    )
    day_total = F.sum("rejects").over(Window.partitionBy("record_day"))
    return (
        counts.withColumn("share", F.col("rejects") / day_total)
        .where(F.col("reject_reason").isNotNull())
        .select(F.col("record_day").alias("day"), F.col("reject_reason").alias("reason"), "rejects", "share")
    )


def schema_version_mix(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per append day and header schema id, and whether that id is registered."""
    counts = records.groupBy(utc_day("timestamp").alias("day"), header_schema_id(F.col("value")).alias("schema_id")).agg(
        F.count(F.lit(1)).alias("records")
    )
    known = registry.select("schema_id").distinct().withColumn("_known", F.lit(True))
    return join_small(counts, known, "schema_id", "left").select(
        "day", "schema_id", F.coalesce("_known", F.lit(False)).alias("registered"), "records"
    )


def ingest_audit(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Per partition: records read, loaded and rejected, and the newest offset."""
    return record_outcomes(records, registry).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
        F.max("offset").alias("max_offset"),
    )


def ingest_delay_quantiles(records: DataFrame, registry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay from event time to append time per product: approximate median and 99th
    percentile, exact maximum and count, over loaded records with a real event time."""
    loaded = record_outcomes(records, registry).where(
        F.col("reject_reason").isNull() & ~F.col("time_imputed")
    )
    delay = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(1_000_000.0)
    return loaded.withColumn("_delay", delay).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_delay", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_delay", 0.99, accuracy).alias("p99"),
        F.max("_delay").alias("max_delay"),
    )


# Offsets per block within which the topic is searched for unloaded stretches.
OFFSET_BLOCK = 100_000


def find_unloaded(records: DataFrame, registry: DataFrame, ticks: DataFrame) -> DataFrame:
    """Stretches of the topic whose accepted records never reached the tick table.

    A record is stored if ``ticks`` has its product and sequence; records without a sequence
    are left out. Missing records of a partition with no stored one between them are one
    stretch, known by the last stored offset before it. That offset is found within blocks
    of offsets and carried from block to block, so no partition lands whole on one task. Both
    steps read the same rows, which are written once, so that records are decoded only once.
    """
    accepted = record_outcomes(records, registry).where("reject_reason IS NULL AND sequence IS NOT NULL")
    stored = ticks.where("sequence IS NOT NULL").select("product_id", "sequence").distinct().withColumn("stored", F.lit(True))
    found = stage_table(accepted.select("partition", "offset", "product_id", "sequence").join(stored, ["product_id", "sequence"], "left").select(
        "partition", "offset", F.when(F.col("stored"), F.col("offset")).alias("stored_at"),
        F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")), "topic-positions")
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("partition", "block").agg(F.max("stored_at").alias("last")).select(
        "partition", "block", F.max("last").over(before("partition").orderBy("block")).alias("carried"))
    placed = found.withColumn("near", F.max("stored_at").over(before("partition", "block").orderBy("offset")))
    return placed.where("stored_at IS NULL").join(carried, ["partition", "block"]).groupBy(
        "partition", F.coalesce("near", "carried").alias("after")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("missing")).drop("after")
