"""Landed feed frames: parse, validate, key, type and publish.

Every step is a narrow transformation of one frame, so the whole path runs without a
shuffle and scales with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import parsing
from tickwise.functions.avro import with_encoded_value
from tickwise.functions.parallel import spread_for_cpu
from tickwise.functions.timeexpr import utc_day
from tickwise.schemas import (
    DECIMAL_FIELDS, REJECT_BAD_DECIMAL, SUBSCRIBED_PRODUCTS, TICKER_TYPE, TICK_COLUMNS, TOPIC, WIRE_NAMES, WRITER_SCHEMA_ID,
)


def parse_frames(frames: DataFrame) -> DataFrame:
    """``frame_id``, ``is_object`` and the wire fields of each frame."""
    return parsing.parse_frames(frames).select("frame_id", "is_object", *WIRE_NAMES)


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parsed frames with ``reject_reason`` (NULL for a frame valid under the wire schema)."""
    parsed = parsing.parse_frames(spread_for_cpu(frames))
    return parsed.withColumn("reject_reason", parsing.frame_reject_reason())


def validate_ticks(frames: DataFrame) -> DataFrame:
    """``frame_id`` and the first failing wire-schema rule, NULL when valid."""
    return classify_frames(frames).select("frame_id", "reject_reason")


def valid_frames(frames: DataFrame) -> DataFrame:
    """Frames that satisfy the wire schema, with their wire fields and landing columns."""
    return classify_frames(frames).where(F.col("reject_reason").isNull())


def key_by_product(frames: DataFrame) -> DataFrame:
    """Topic key of each valid frame: its product id as UTF-8 bytes, unchanged."""
    return valid_frames(frames).select("frame_id", F.encode("product_id", "UTF-8").alias("key"))


def parse_event_time(frames: DataFrame) -> DataFrame:
    """Event time of each valid frame, or its landing time flagged as imputed."""
    time, imputed = parsing.parse_event_time(F.col("time"), F.col("received_at"))
    return valid_frames(frames).select("frame_id", time.alias("time"), imputed.alias("time_imputed"))


def coerce_decimals(frames: DataFrame) -> DataFrame:
    """The nine decimals of each valid frame; all NULL with ``bad_decimal`` if any is unusable."""
    typed = parsing.type_wire_ticks(valid_frames(frames), F.col("received_at"))
    bad = F.col("_bad_decimal")
    return typed.select(
        "frame_id",
        *[F.when(~bad, F.col(f)).alias(f) for f in DECIMAL_FIELDS],
        parsing.decimal_reject_reason().alias("reject_reason"),
    )


def typed_frames(frames: DataFrame) -> DataFrame:
    """Every frame with typed tick columns and a final ``reject_reason``.

    Rejects are the wire-schema failures and, for valid frames, ``bad_decimal``.
    """
    classified = classify_frames(frames)
    typed = parsing.type_wire_ticks(classified, F.col("received_at"))
    reason = F.coalesce(F.col("reject_reason"), parsing.decimal_reject_reason())
    return typed.withColumn("reject_reason", reason)


def normalize_ticks(frames: DataFrame) -> DataFrame:
    """Valid frames with usable decimals as the 15 stored columns plus ``time_imputed``."""
    return (
        typed_frames(frames).where(F.col("reject_reason").isNull())
        .select("frame_id", *TICK_COLUMNS, "time_imputed")
    )


def subscribed(products: Iterable[str] = SUBSCRIBED_PRODUCTS, channel: str = TICKER_TYPE):
    return (F.col("type") == F.lit(channel)) & F.col("product_id").isin(list(products))


def backfill_rejects(frames: DataFrame, products: Iterable[str] = SUBSCRIBED_PRODUCTS) -> DataFrame:
    """Quarantine rows of a backfill: frame id, landing time, original text and reason.

    A bad decimal counts only for subscribed frames, since no other would be loaded.
    """
    typed = typed_frames(frames)
    ours = (F.col("reject_reason") != REJECT_BAD_DECIMAL) | F.coalesce(subscribed(products), F.lit(False))
    return typed.where(F.col("reject_reason").isNotNull() & ours).select(
        "frame_id", "received_at", F.col("value").alias("text"), "reject_reason"
    )


def publish_records(frames: DataFrame, products: Iterable[str] = SUBSCRIBED_PRODUCTS,
                    schema_id: int = WRITER_SCHEMA_ID, topic: str = TOPIC) -> DataFrame:
    """Topic records of valid, subscribed frames: product key and framed Avro value.

    Text fields travel unchanged, absent fields as null. Repeated frames give repeated
    records.
    """
    return encode_classified(classify_frames(frames), products, schema_id, topic)


def encode_classified(classified: DataFrame, products: Iterable[str] = SUBSCRIBED_PRODUCTS,
                      schema_id: int = WRITER_SCHEMA_ID, topic: str = TOPIC) -> DataFrame:
    """Topic records of already classified frames that are valid and subscribed.

    A record's timestamp is the time its frame landed.
    """
    ok = classified.where(F.col("reject_reason").isNull() & subscribed(products)).select("frame_id", "received_at", *WIRE_NAMES)
    return with_encoded_value(ok, schema_id).select(
        "frame_id",
        F.encode("product_id", "UTF-8").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.col("received_at").alias("timestamp"),
    )


def backfill_rows(frames: DataFrame, products: Iterable[str] = SUBSCRIBED_PRODUCTS) -> DataFrame:
    """Typed tick rows of valid, subscribed frames with usable decimals, plus ``day``."""
    typed = typed_frames(frames)
    return typed.where(F.col("reject_reason").isNull() & subscribed(products)).select(
        "frame_id", *TICK_COLUMNS, "time_imputed", utc_day("time").alias("day")
    )
