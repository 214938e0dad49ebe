"""Plain-Python statements of the frame and decimal rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

TEXT = ["type", "product_id", "price", "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d",
        "best_bid", "best_ask", "side", "time", "last_size"]
LONG = ["sequence", "trade_id"]
DEC = ["price", "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d", "best_bid", "best_ask", "last_size"]
_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$")


def frame_reason(text):
    """(reason, parsed object) under the wire-schema rules."""
    if text is None or text.startswith("﻿"):
        return "malformed_json", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    if any(obj.get(f) is None for f in ("type", "product_id", "time")):
        return "missing_required", obj
    for f in TEXT:
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return "wrong_type", obj
    for f in LONG:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**63 <= v < 2**63):
            return "wrong_type", obj
    return None, obj


def decimal_value(text):
    """(value, unusable) of one decimal text field."""
    if text is None or text.strip() == "":
        return None, False
    t = text.strip()
    if not _NUM.match(t):
        return None, True
    q = Decimal(t).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 12:
        return None, True
    return q, False


def event_time(text, fallback):
    """(instant, imputed) of an event-time text."""
    m = _TIME.match(text.strip()) if isinstance(text, str) else None
    if not m:
        return fallback, True
    frac = (m.group(4) or "").ljust(6, "0")[:6]
    zone = m.group(5) or "Z"
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}" + ("+00:00" if zone == "Z" else zone))
    except ValueError:
        return fallback, True
    return t.astimezone(dt.timezone.utc), False


def _varint(buf, i):
    shift = result = 0
    while True:
        if i >= len(buf) or shift >= 70:
            raise ValueError("truncated")
        b = buf[i]
        result |= (b & 0x7F) << shift
        i += 1
        if b < 0x80:
            return (result >> 1) ^ -(result & 1), i
        shift += 7


def avro_record(body: bytes, schema: dict):
    """Decode one flat record of string/long/null unions; None unless it fills ``body``."""
    out, i = {}, 0
    try:
        for field in schema["fields"]:
            branches = field["type"] if isinstance(field["type"], list) else [field["type"]]
            kind = branches[0]
            if isinstance(field["type"], list):
                idx, i = _varint(body, i)
                if not 0 <= idx < len(branches):
                    return None
                kind = branches[idx]
            if kind == "null":
                out[field["name"]] = None
            elif kind == "long":
                out[field["name"]], i = _varint(body, i)
            elif kind == "string":
                n, i = _varint(body, i)
                if n < 0 or i + n > len(body):
                    return None
                out[field["name"]] = body[i:i + n].decode("utf-8")
                i += n
            else:
                return None
    except (ValueError, UnicodeDecodeError):
        return None
    return out if i == len(body) else None


def framed_record(value, schemas: dict):
    """(schema_id, record) of a framed value, or (None, None) when undecodable."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in schemas:
        return None, None
    rec = avro_record(bytes(value[5:]), schemas[sid])
    return (sid, rec) if rec is not None else (None, None)
