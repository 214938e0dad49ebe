"""Small tick tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tickwise.schemas import TICK_COLUMNS, TICK_SCHEMA

UTC = dt.timezone.utc


def at(h: int, m: int, s: int = 0, us: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


# (sequence, product_id, time, price): window edges, ties, NULL prices, matching legs,
# a zero divisor, a duplicate and a late row, in arrival order.
GOLDEN = [
    (1, "BTC-USD", at(0, 0), "100"),
    (2, "ETH-USD", at(0, 0), "5"),
    (3, "BTC-EUR", at(0, 0), "80"),
    (4, "BTC-USD", at(0, 0, 59, 999999), "110"),
    (5, "BTC-USD", at(0, 1), None),
    (6, "BTC-USD", at(0, 4, 59), "90"),
    (7, "BTC-USD", at(0, 4, 59), "95"),
    (8, "BTC-USD", at(0, 5), None),
    (9, "BTC-USD", at(0, 6), "120"),
    (10, "BTC-EUR", at(0, 6), "0"),
    (11, "ETH-EUR", at(0, 7), "4"),
    (11, "ETH-EUR", at(0, 7), "4"),
    (12, "ETH-USD", at(0, 0, 30), "7"),
]
GOLDEN_AS_OF = at(1, 0)


def tick_rows(rows):
    out = []
    for seq, product, time, price in rows:
        r = {c: None for c in TICK_COLUMNS}
        r.update(time=time, product_id=product, type="ticker", sequence=seq,
                 price=None if price is None else Decimal(price))
        out.append(tuple(r[c] for c in TICK_COLUMNS))
    return out


def golden_ticks(spark):
    return spark.createDataFrame(tick_rows(GOLDEN), TICK_SCHEMA).repartition(3)
