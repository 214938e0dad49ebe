"""Parse and type wire ticks: JSON frames, event-time text and decimal text.

Everything here is a built-in expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import (
    DECIMAL, DECIMAL_FIELDS, LONG_WIRE_FIELDS, REJECT_BAD_DECIMAL, REJECT_MALFORMED,
    REJECT_MISSING, REJECT_WRONG_TYPE, REQUIRED_WIRE_FIELDS, WIRE_NAMES,
)

# JSON value kinds as the variant type reports them.
_JSON_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_JSON_NULL_KIND = "VOID"

# Accepted event-time text: date, 'T' or space, clock, optional 1-9 digit fraction,
# optional zone 'Z' or +hh:mm / -hh:mm. No zone means UTC.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# Characters trimmed from both ends of text fields and frames: JSON whitespace.
_WHITESPACE = " \t\n\r"


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_WHITESPACE))


def json_kind(variant: Column, field: str) -> Column:
    """Kind of one top-level JSON field: 'STRING', 'BIGINT', 'VOID' (JSON null) ..., NULL if absent."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Per frame: whether it is one JSON object, and each wire field taken by name.

    Text fields come only from JSON strings and ``sequence``/``trade_id`` only from JSON
    integers; any other kind, JSON null or absence gives NULL. The kinds are kept in
    ``_kinds`` for validation. A repeated name keeps its last value (session setting).
    """
    text = F.col("value")
    stripped = _trimmed(text)
    var = F.try_parse_json(text)
    # The variant parser stops after the first value; wrapping the text in brackets and
    # counting array elements proves the text holds exactly one JSON value.
    # Text that closes the brackets itself, as `{} ] [ {}`, is caught as an object's member.
    as_member = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit(',"z":0}')))
    single_value = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        as_member == F.array(F.lit("a"), F.lit("z")))
    is_object = (
        var.isNotNull()
        & F.schema_of_variant(var).startswith("OBJECT")
        & stripped.startswith("{")
        & stripped.endswith("}")
        & single_value
    )
    with_var = frames.withColumn("_v", F.when(is_object, var)).withColumn("is_object", F.coalesce(is_object, F.lit(False)))
    kinds = F.struct(*[json_kind(F.col("_v"), f).alias(f) for f in WIRE_NAMES])
    fields = []
    for f in WIRE_NAMES:
        kind = F.col(f"_kinds.{f}")
        if f in LONG_WIRE_FIELDS:
            ok = kind.isin(*_JSON_INTEGER_KINDS)
            value = F.try_variant_get(F.col("_v"), f"$.{f}", "bigint")
        else:
            ok = kind == F.lit("STRING")
            value = F.variant_get(F.col("_v"), f"$.{f}", "string")
        fields.append(F.when(ok, value).alias(f))
    parsed = with_var.withColumn("_kinds", kinds).select(*frames.columns, "is_object", "_kinds", *fields)
    return evaluate_once(parsed)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so that later filters stay above it.

    Catalyst moves a filter below a projection by substituting the projected
    expressions, which would repeat the JSON parse inside every predicate that tests a
    parsed field. A filter on a generator's output cannot move below the generator, so
    each frame is parsed exactly once however the result is filtered.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def frame_reject_reason() -> Column:
    """First failing rule of a parsed frame, or NULL when it satisfies the wire schema."""
    missing = F.lit(False)
    for f in REQUIRED_WIRE_FIELDS:
        kind = F.col(f"_kinds.{f}")
        missing = missing | kind.isNull() | (kind == _JSON_NULL_KIND)
    wrong = F.lit(False)
    for f in WIRE_NAMES:
        kind = F.col(f"_kinds.{f}")
        allowed = list(_JSON_INTEGER_KINDS) if f in LONG_WIRE_FIELDS else ["STRING"]
        wrong = wrong | (kind.isNotNull() & (kind != _JSON_NULL_KIND) & ~kind.isin(*allowed))
    return (
        F.when(~F.col("is_object"), F.lit(REJECT_MALFORMED))
        .when(missing, F.lit(REJECT_MISSING))
        .when(wrong, F.lit(REJECT_WRONG_TYPE))
    )


def parse_event_time(text: Column, fallback: Column) -> tuple[Column, Column]:
    """``(time, imputed)`` from ISO-8601 text; other text gives ``fallback`` and True.

    The fraction is truncated to microseconds and text without a zone is read as UTC.
    """
    t = _trimmed(text)
    zoned = F.when(t.rlike(_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    parsed = F.when(t.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(zoned))
    return F.coalesce(parsed, fallback), parsed.isNull()


def coerce_decimal(text: Column) -> Column:
    """DECIMAL(20,8) of one decimal text field; NULL for NULL, blank or unusable text.

    Spark's string-to-decimal cast accepts exactly a finite number with optional sign,
    point and exponent, rounds half up to 8 places, and yields NULL at or above 10^12.
    """
    return F.when(_trimmed(text) != "", _trimmed(text).try_cast(DECIMAL)).cast(DECIMAL)


def _unusable(text: Column) -> Column:
    t = _trimmed(text)
    return text.isNotNull() & (t != "") & t.try_cast(DECIMAL).isNull()


def type_wire_ticks(wire: DataFrame, fallback_time: Column) -> DataFrame:
    """Add typed decimals, event time and ``time_imputed``, plus ``_bad_decimal``.

    Any unusable decimal marks the row bad; the caller rejects it as ``bad_decimal``.
    The check is one ``exists`` over the nine texts, so a filter on it stays small.
    """
    bad_any = F.exists(F.array(*[F.col(f) for f in DECIMAL_FIELDS]), _unusable)
    time, imputed = parse_event_time(F.col("time"), fallback_time)
    keep = [c for c in wire.columns if c not in DECIMAL_FIELDS and c != "time"]
    return wire.select(
        *keep,
        time.alias("time"),
        imputed.alias("time_imputed"),
        *[coerce_decimal(F.col(f)).alias(f) for f in DECIMAL_FIELDS],
        bad_any.alias("_bad_decimal"),
    )


def decimal_reject_reason() -> Column:
    return F.when(F.col("_bad_decimal"), F.lit(REJECT_BAD_DECIMAL))
