"""Topic records: decode by writer schema, conform versions, type, and split rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import parsing
from tickwise.functions.avro import decode_framed, header_schema_id
from tickwise.functions.joins import join_small
from tickwise.functions.parallel import spread_for_cpu
from tickwise.functions.timeexpr import utc_day
from tickwise.schemas import (
    EXTRA_WIRE_FIELDS, LOADED_COLUMNS, REJECT_UNDECODABLE, WIRE_NAMES,
)

DECODED_FIELDS = WIRE_NAMES + EXTRA_WIRE_FIELDS


def with_writer_schema(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``schema_id`` from the header and ``_schema_json`` of that id, NULL if unregistered.

    The registry holds one row per schema id and a handful of versions; it is
    broadcast after a size check.
    """
    schemas = registry.select("schema_id", F.col("schema_json").alias("_schema_json"))
    with_id = records.withColumn("schema_id", header_schema_id(F.col("value")))
    return join_small(with_id, schemas, "schema_id", "left")


def decoded_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record with ``_ok`` and the decoded wire fields (NULL when undecodable).

    The decoded record passes a one-row generator: a later filter on its fields would
    otherwise move below the decoder and decode every record again in a second Python worker.
    """
    with_schema = with_writer_schema(spread_for_cpu(records), registry)
    body = F.when(F.col("_schema_json").isNotNull(), decode_framed(F.col("value"), F.col("_schema_json")))
    decoded = with_schema.withColumn("_body", body).select(
        *with_schema.columns, F.inline(F.array(F.struct(F.col("_body").alias("_d")))))
    return decoded.select(
        *records.columns, "schema_id",
        F.coalesce(F.col("_d.ok"), F.lit(False)).alias("_ok"),
        *[F.col(f"_d.{f}").alias(f) for f in DECODED_FIELDS],
    )


def decode_ticks(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Decodable records as wire ticks, text unchanged, by their writer schema."""
    return decoded_records(records, registry).where("_ok").select(
        "partition", "offset", "schema_id", *DECODED_FIELDS
    )


def conform_versions(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Decodable records with the first version's fifteen fields, extra fields dropped."""
    return decoded_records(records, registry).where("_ok").select("partition", "offset", *WIRE_NAMES)


def typed_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record with typed tick columns, ``time_imputed``, ``day`` and ``reject_reason``.

    ``undecodable`` comes first, then ``bad_decimal``. Event times that are not full ISO
    timestamps fall back to the record's append time.
    """
    decoded = decoded_records(records, registry)
    typed = parsing.type_wire_ticks(decoded, F.col("timestamp"))
    reason = F.when(~F.col("_ok"), F.lit(REJECT_UNDECODABLE)).otherwise(parsing.decimal_reject_reason())
    return (
        typed.withColumn("time", F.when(F.col("_ok"), F.col("time")))
        .withColumn("time_imputed", F.when(F.col("_ok"), F.col("time_imputed")))
        .withColumn("reject_reason", reason)
        .withColumn("day", utc_day("time"))
    )


def accepted_ticks(typed: DataFrame) -> DataFrame:
    """Loaded rows: the 15 stored columns, ``time_imputed`` and ``day``."""
    return typed.where(F.col("reject_reason").isNull()).select(*LOADED_COLUMNS)


def rejected_records(typed: DataFrame) -> DataFrame:
    """Quarantine rows: partition, offset, reason, the value bytes unchanged, and the append
    time, which stands in for a missing event time if the record is judged again."""
    return typed.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", F.col("reject_reason").alias("reason"), F.col("value").alias("payload"), "timestamp"
    )
