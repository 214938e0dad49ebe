"""Time expressions: the as_of instant of trailing queries and bucket arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def as_of_column(as_of: str | dt.datetime | Column | None) -> Column:
    """``as_of`` as a timestamp column; ``None`` means the current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of)
    return F.to_timestamp(F.lit(as_of))


def interval(duration: str) -> Column:
    """A day-time interval literal such as ``'1 hour'`` or ``'24 hours'``."""
    return F.expr(f"INTERVAL {duration}")


def bucket_start(time: str | Column, width: str) -> Column:
    """Start of the ``width`` bucket holding ``time``, aligned to 1970-01-01 UTC."""
    time = F.col(time) if isinstance(time, str) else time
    return F.window(time, width).start


def utc_day(time: str | Column = "time") -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    time = F.col(time) if isinstance(time, str) else time
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))
