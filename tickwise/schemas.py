"""Schemas and fixed values of the tick data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Product ids of the default feed subscription, channel 'ticker'.
SUBSCRIBED_PRODUCTS = ("BTC-USD", "ETH-USD", "BTC-EUR", "ETH-EUR")
TICKER_TYPE = "ticker"

# Products of the one-minute statistics query, and of the four dashboard gauges.
MINUTE_STATS_PRODUCTS = ("BTC-USD", "ETH-USD")
GAUGE_PRODUCTS = ("BTC-USD", "BTC-EUR", "ETH-USD", "ETH-EUR")

TOPIC = "market_ticks"
WRITER_SCHEMA_ID = 100001

DECIMAL = T.DecimalType(20, 8)

# The nine decimal columns of a tick, in table order.
DECIMAL_FIELDS = (
    "price", "open_24h", "volume_24h", "low_24h", "high_24h",
    "volume_30d", "best_bid", "best_ask", "last_size",
)

# Wire tick fields in the order of the version-1 value schema, with their Avro types.
# "string" fields are required; ("null", x) fields are optional and default to null.
WIRE_FIELDS = (
    ("type", "string"),
    ("sequence", ("null", "long")),
    ("product_id", "string"),
    ("price", ("null", "string")),
    ("open_24h", ("null", "string")),
    ("volume_24h", ("null", "string")),
    ("low_24h", ("null", "string")),
    ("high_24h", ("null", "string")),
    ("volume_30d", ("null", "string")),
    ("best_bid", ("null", "string")),
    ("best_ask", ("null", "string")),
    ("side", ("null", "string")),
    ("time", "string"),
    ("trade_id", ("null", "long")),
    ("last_size", ("null", "string")),
)
WIRE_NAMES = tuple(name for name, _ in WIRE_FIELDS)
REQUIRED_WIRE_FIELDS = ("type", "product_id", "time")
LONG_WIRE_FIELDS = ("sequence", "trade_id")
# Fields some writer schemas carry beyond the version-1 set; decoded, then dropped on load.
EXTRA_WIRE_FIELDS = ("venue",)

WIRE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in LONG_WIRE_FIELDS else T.StringType(), True)
        for name in WIRE_NAMES
    ]
)

# The stored tick table: 15 typed columns in table order.
TICK_COLUMNS = (
    "time", "product_id", "type", "sequence", "price", "open_24h", "volume_24h",
    "low_24h", "high_24h", "volume_30d", "best_bid", "best_ask", "side", "trade_id",
    "last_size",
)


def _tick_type(name: str) -> T.DataType:
    if name == "time":
        return T.TimestampType()
    if name in LONG_WIRE_FIELDS:
        return T.LongType()
    if name in DECIMAL_FIELDS:
        return DECIMAL
    return T.StringType()


TICK_SCHEMA = T.StructType([T.StructField(c, _tick_type(c), True) for c in TICK_COLUMNS])

# Loaded ticks also say whether the event time was imputed, and carry the UTC day.
LOADED_COLUMNS = TICK_COLUMNS + ("time_imputed", "day")

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

REJECT_MALFORMED = "malformed_json"
REJECT_MISSING = "missing_required"
REJECT_WRONG_TYPE = "wrong_type"
REJECT_BAD_DECIMAL = "bad_decimal"
REJECT_UNDECODABLE = "undecodable"
