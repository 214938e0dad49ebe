"""Avro binary encoding of flat wire ticks, framed with a schema-id header.

A framed value is byte 0, the writer schema id as four big-endian bytes, then the Avro
binary body. The encoder is built from Spark expressions: a zigzag varint is assembled
from 7-bit groups as hex text and turned into bytes with ``unhex``.

Decoding walks variable-length fields one after another, which no built-in expression
does; an Arrow UDF reads each field of a whole batch of records at once. Each record
carries its writer schema as JSON, joined from the schema registry table, so any
registered version decodes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from tickwise.schemas import EXTRA_WIRE_FIELDS, LONG_WIRE_FIELDS, WIRE_FIELDS, WIRE_NAMES

MAGIC_BYTE = 0


def _zigzag_sql(x: str) -> str:
    return f"(shiftleft(CAST({x} AS BIGINT), 1) ^ shiftright(CAST({x} AS BIGINT), 63))"


def _varint_sql(z: str, max_bytes: int = 10) -> str:
    """SQL for the base-128 varint bytes of the unsigned 64-bit value ``z``.

    Bit arithmetic only: each output byte is a 7-bit group with a continuation bit; up
    to eight bytes are packed big-endian into one long, the rest into a second, and the
    hex text of the packed longs is cut to the byte count and turned into bytes.
    """
    def byte(i: int) -> str:
        group = f"(shiftrightunsigned({z}, {7 * i}) & 127)"
        if 7 * (i + 1) >= 64:
            return group
        return f"IF(shiftrightunsigned({z}, {7 * (i + 1)}) != 0, {group} | 128, {group})"

    def packed(indices) -> str:
        terms = " | ".join(f"shiftleft(CAST({byte(i)} AS BIGINT), {56 - 8 * slot})" for slot, i in enumerate(indices))
        return f"lpad(hex({terms}), 16, '0')"

    count = " + ".join(["1"] + [f"IF(shiftrightunsigned({z}, {7 * i}) != 0, 1, 0)" for i in range(1, max_bytes)])
    text = packed(range(min(8, max_bytes)))
    if max_bytes > 8:
        text = f"concat({text}, {packed(range(8, max_bytes))})"
    return f"unhex(substring({text}, 1, ({count}) * 2))"


def zigzag_varint(column: str, max_bytes: int = 10) -> Column:
    """Avro ``long`` encoding (zigzag, then base-128 varint) of the named long column."""
    return F.expr(_varint_sql(_zigzag_sql(f"`{column}`"), max_bytes))


def _inner(avro_type) -> str:
    return avro_type[1] if isinstance(avro_type, tuple) else avro_type


def _field_sql(name: str, avro_type, z: str) -> str:
    """SQL for one field's Avro bytes, given SQL ``z`` for its zigzag long or length."""
    col = f"`{name}`"
    if _inner(avro_type) == "long":
        body = _varint_sql(z)
    else:
        body = f"concat({_varint_sql(z, 5)}, encode({col}, 'UTF-8'))"
    if isinstance(avro_type, tuple):
        return f"IF({col} IS NULL, X'00', concat(X'02', {body}))"
    return body


def _zigzag_input_sql(name: str, avro_type) -> str:
    col = f"`{name}`"
    # octet_length of a string is its UTF-8 byte count.
    return _zigzag_sql(col if _inner(avro_type) == "long" else f"octet_length({col})")


def schema_header(schema_id: int) -> Column:
    """Byte 0 followed by the schema id as four big-endian bytes."""
    return F.expr(_header_sql(schema_id))


def _header_sql(schema_id: int) -> str:
    return f"X'{MAGIC_BYTE:02X}{schema_id & 0xFFFFFFFF:08X}'"


def encode_wire(schema_id: int, fields: Sequence = WIRE_FIELDS) -> Column:
    """Framed Avro value of the wire columns of the current row under ``fields``.

    One expression for the whole record; for many fields prefer ``with_encoded_value``,
    which keeps each generated method small.
    """
    parts = [_field_sql(n, t, _zigzag_input_sql(n, t)) for n, t in fields]
    return F.expr(f"concat({_header_sql(schema_id)}, {', '.join(parts)})")


# Fields encoded per projection step; keeps each generated method well under the JVM limit.
_FIELDS_PER_STEP = 5


def with_encoded_value(df: DataFrame, schema_id: int, out: str = "value", fields: Sequence = WIRE_FIELDS) -> DataFrame:
    """Add ``out``: the framed Avro value of each row's wire columns.

    First the zigzag form of every long and string length is computed as a column;
    then the field bytes are built a few fields per projection. Each step sits behind a
    one-row generator, so Catalyst neither repeats the zigzag arithmetic in every byte
    nor merges the steps into one oversized generated method. Expressions are passed as
    SQL text, one call per step.
    """
    from tickwise.functions.parsing import evaluate_once

    zs = {name: f"_avro_z_{i}" for i, (name, _) in enumerate(fields)}
    df = evaluate_once(df.select("*", *[F.expr(_zigzag_input_sql(n, t)).alias(zs[n]) for n, t in fields]))
    parts = []
    for k in range(0, len(fields), _FIELDS_PER_STEP):
        name = f"_avro_part{k}"
        chunk = fields[k:k + _FIELDS_PER_STEP]
        sql = f"concat({', '.join(_field_sql(n, t, zs[n]) for n, t in chunk)})"
        df = evaluate_once(df.withColumn(name, F.expr(sql)))
        parts.append(name)
    value = F.concat(schema_header(schema_id), *[F.col(p) for p in parts])
    return df.withColumn(out, value).drop(*parts, *zs.values())


def header_schema_id(value: Column) -> Column:
    """Bytes 1-4 as a big-endian signed int when the value has 5+ bytes and byte 0 is 0."""
    ok = value.isNotNull() & (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == "00")
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(ok, signed.cast("int"))


# ---------------------------------------------------------------- decoding

DECODED_NAMES = WIRE_NAMES + EXTRA_WIRE_FIELDS
DECODED_SCHEMA = T.StructType(
    [T.StructField("ok", T.BooleanType(), False)]
    + [
        T.StructField(n, T.LongType() if n in LONG_WIRE_FIELDS else T.StringType(), True)
        for n in DECODED_NAMES
    ]
)

DECODED_TYPES = {n: pa.int64() if n in LONG_WIRE_FIELDS else pa.string() for n in DECODED_NAMES}
# Byte 0 and the schema id.
HEADER_BYTES = 5

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


_SCHEMA_CACHE: dict = {}


def _writer_fields(schema_json: str):
    """``[(name, branch types, is_union)]`` of a flat record schema, or None if unsupported.

    Parsed once per distinct schema text in each Python worker.
    """
    if schema_json not in _SCHEMA_CACHE:
        _SCHEMA_CACHE[schema_json] = _parse_writer_fields(schema_json)
    return _SCHEMA_CACHE[schema_json]


def _parse_writer_fields(schema_json: str):
    try:
        schema = json.loads(schema_json)
    except ValueError:
        return None
    if not isinstance(schema, dict) or schema.get("type") != "record":
        return None
    out = []
    for field in schema.get("fields", []):
        t = field.get("type")
        branches = t if isinstance(t, list) else [t]
        if not all(isinstance(b, str) and b in _PRIMITIVES for b in branches):
            return None
        out.append((field["name"], tuple(branches), isinstance(t, list)))
    return tuple(out)


class Bodies:
    """The bodies of many framed records, read side by side, one field at a time.

    ``at`` is the next byte of each record and ``end`` the byte after its last; ``ok`` is
    cleared for records that turn out not to follow their schema.
    """

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[values.offset:values.offset + len(values) + 1]
        # One more byte, so that a record that breaks off can be read past its end.
        self.data = np.append(np.frombuffer(data or b"", dtype=np.uint8), np.uint8(0))
        self.at, self.end = ends[:-1] + HEADER_BYTES, ends[1:]
        self.ok = (self.at <= self.end) & values.is_valid().to_numpy(zero_copy_only=False)

    def byte(self, rows: np.ndarray) -> np.ndarray:
        return self.data[np.minimum(self.at[rows], len(self.data) - 1)]

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """The next number of the given records: a zigzag varint of at most 64 bits."""
        out, going = np.zeros(len(rows), dtype=np.uint64), np.arange(len(rows))
        for i in range(10):
            r = rows[going]
            byte = self.byte(r)
            good = (self.at[r] < self.end[r]) & ((i < 9) | (byte < 2))
            self.ok[r[~good]] = False
            self.at[r] += 1
            out[going] |= (byte & 127).astype(np.uint64) << np.uint64(7 * i)
            going = going[good & (byte > 127)]
            if not len(going):
                break
        return (out >> np.uint64(1)).view(np.int64) ^ -(out & np.uint64(1)).view(np.int64)

    def skip(self, rows: np.ndarray, size) -> np.ndarray:
        """Pass over the next ``size`` bytes of the given records; returns where they start."""
        start = self.at[rows]
        good = (size >= 0) & (size <= self.end[rows] - start)
        self.ok[rows[~good]] = False
        self.at[rows] += np.where(good, size, 0)
        return start

    def field(self, branches: tuple, is_union: bool, wanted: pa.DataType) -> pa.Array:
        """The next field of all records; NULL where its value is not of the ``wanted`` type."""
        start, size, number = (np.zeros(len(self.ok), dtype=np.int64) for _ in range(3))
        numbers, texts = (np.zeros(len(self.ok), dtype=bool) for _ in range(2))
        rows = np.flatnonzero(self.ok)
        branch = self.longs(rows) if is_union else np.zeros(len(rows), dtype=np.int64)
        self.ok[rows[(branch < 0) | (branch >= len(branches))]] = False
        for i, kind in enumerate(branches):
            chosen = rows[(branch == i) & self.ok[rows]]
            if kind in ("int", "long"):
                number[chosen] = self.longs(chosen)
                numbers[chosen] = True
            elif kind == "boolean":
                self.ok[chosen[self.byte(chosen) > 1]] = False
                self.skip(chosen, 1)
            elif kind in ("float", "double"):
                self.skip(chosen, 4 if kind == "float" else 8)
            elif kind in ("bytes", "string"):
                size[chosen] = self.longs(chosen)
                start[chosen] = self.skip(chosen, size[chosen])
                texts[chosen] = kind == "string"
        # Read even where a number is wanted: broken text breaks the record.
        found = self.texts(start, size, texts)
        return pa.array(number, mask=~(numbers & self.ok)) if wanted == pa.int64() else found

    def texts(self, start: np.ndarray, size: np.ndarray, held: np.ndarray) -> pa.Array:
        """The texts at the given places, NULL where none is ``held``."""
        held = held & self.ok
        size = np.where(held, size, 0)
        ends = np.concatenate([[0], np.cumsum(size)])
        places = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
        raw = pa.Array.from_buffers(pa.large_binary(), len(held), [None, pa.py_buffer(ends), pa.py_buffer(self.data[places])])
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:
            # Some text is no UTF-8. Only then are texts looked at one by one.
            self.ok &= np.array([is_utf8(t) for t in raw.to_pylist()], dtype=bool)
            return self.texts(start, size, held)
        return pc.if_else(pa.array(held), texts, None)


def is_utf8(text: bytes) -> bool:
    try:
        text.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def decode_bodies(values: pa.Array, fields: tuple | None) -> pa.StructArray:
    """Framed ``values`` as rows of ``DECODED_SCHEMA``; ``fields`` are those of their schema.

    ``ok`` is False, and all else NULL, for a value that is not exactly one record.
    """
    bodies = Bodies(values)
    found = {name: bodies.field(branches, is_union, DECODED_TYPES.get(name)) for name, branches, is_union in fields or ()}
    ok = pa.array(bodies.ok & (bodies.at == bodies.end) & (fields is not None))
    columns = [pc.if_else(ok, found[n], None) if n in found else pa.nulls(len(values), t) for n, t in DECODED_TYPES.items()]
    return pa.StructArray.from_arrays([ok, *columns], ["ok", *DECODED_TYPES])


@F.arrow_udf(DECODED_SCHEMA)
def decode_framed(value: pa.Array, schema_json: pa.Array) -> pa.Array:
    """Decode framed values whose header names a schema found in ``schema_json``.

    ``ok`` is False for a NULL value, a missing schema, or a body that is not exactly one
    record of that schema; fields absent from the writer schema are NULL.
    """
    known = schema_json.dictionary_encode()
    schema = known.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    texts = {-1: None, **dict(enumerate(known.dictionary.to_pylist()))}
    rows = [np.flatnonzero(schema == i) for i in texts]
    parts = [decode_bodies(value.take(pa.array(r)), _writer_fields(t) if t else None) for r, t in zip(rows, texts.values())]
    return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(rows))))


# Ship the decoder with its task closure so Python workers need not have this package
# installed; the helpers above travel with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
