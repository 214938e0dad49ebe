"""Tick ordering: by time, then feed sequence number, with a NULL sequence lowest."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^63 + 1: shifts a signed sequence into 1 .. 2^64 so that 0 can stand for NULL.
_SEQUENCE_SHIFT = Decimal(9223372036854775809)
# 10^20 exceeds 2^64, so the time part and the sequence part never overlap.
_TIME_SCALE = Decimal(10**20)


def tick_order_key(time: str | Column = "time", sequence: str | Column = "sequence") -> Column:
    """One DECIMAL(38,0) that sorts like ``(time, sequence)`` with NULL sequence first.

    A single fixed-width key keeps ``min_by``/``max_by`` on the hash-aggregate path; a
    struct key would force a sort-based aggregate over every row.
    """
    time = F.col(time) if isinstance(time, str) else time
    sequence = F.col(sequence) if isinstance(sequence, str) else sequence
    micros = F.unix_micros(time).cast("decimal(38,0)")
    seq_part = F.coalesce(sequence.cast("decimal(38,0)") + F.lit(_SEQUENCE_SHIFT).cast("decimal(38,0)"),
                          F.lit(0).cast("decimal(38,0)"))
    return (micros * F.lit(_TIME_SCALE).cast("decimal(38,0)") + seq_part).cast("decimal(38,0)")


def oldest_first(time: str = "time", sequence: str = "sequence", *more: str) -> list[Column]:
    """Sort order oldest first: time, sequence (NULL first), then any extra columns."""
    return [F.col(time).asc(), F.col(sequence).asc_nulls_first()] + [F.col(c).asc() for c in more]


def newest_first(time: str = "time", sequence: str = "sequence", *more: str) -> list[Column]:
    """Sort order newest first: time, sequence (NULL last), then any extra columns, descending."""
    return [F.col(time).desc(), F.col(sequence).desc_nulls_last()] + [F.col(c).desc() for c in more]
