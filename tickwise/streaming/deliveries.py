"""First deliveries of numbered rows, told by the ranges of numbers already seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import TimestampType

# Sequence numbers that share one state. A busy product's numbers are spread over several
# tasks this way, and a stretch received whole takes up a single range.
BLOCK = 65_536
RANGES = "firsts array<bigint>, lasts array<bigint>"


def seen(numbers: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which ``numbers`` lie in one of the ascending, disjoint ranges."""
    at = np.searchsorted(firsts, numbers, "right") - 1
    return (at >= 0) & (numbers <= np.append(lasts, 0)[at])


def joined(firsts: np.ndarray, lasts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges after new ``numbers`` have been added; neighbours become one range."""
    firsts, lasts = np.concatenate([firsts, numbers]), np.concatenate([lasts, numbers])
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], lasts[order]
    starts = np.append(True, firsts[1:] > lasts[:-1] + 1)
    return firsts[starts], lasts[np.append(starts[1:], True)]


def keep_first(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows whose number is new, and the ranges with those numbers added."""
    firsts, lasts = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [])))
    for rows in frames:
        numbers = rows["sequence"].to_numpy(np.int64)
        rows = rows[~(seen(numbers, firsts, lasts) | rows["sequence"].duplicated().to_numpy())]
        if len(rows):
            firsts, lasts = joined(firsts, lasts, rows["sequence"].to_numpy(np.int64))
            yield rows[["row"]]
    state.update((firsts.tolist(), lasts.tolist()))


def first_deliveries(ticks: DataFrame, block: int = BLOCK) -> DataFrame:
    """Streamed rows whose (product_id, sequence) has not come before; ``sequence`` must not be NULL.

    All columns travel as text, since pandas would turn whole numbers beside NULLs into floats.
    """
    def as_text(field):
        return (F.unix_micros(field.name) if isinstance(field.dataType, TimestampType) else F.col(field.name)).cast("string")

    def from_text(at, field):
        text = F.col("row")[at]
        return F.timestamp_micros(text.cast("bigint")) if isinstance(field.dataType, TimestampType) else text.cast(field.dataType)

    fields = ticks.schema.fields
    packed = ticks.select("product_id", F.floor(F.col("sequence") / block).alias("_block"), "sequence",
                          F.array(*[as_text(f) for f in fields]).alias("row"))
    kept = packed.groupBy("product_id", "_block").applyInPandasWithState(
        keep_first, "row array<string>", RANGES, "append", GroupStateTimeout.NoTimeout)
    return kept.select(*[from_text(i, f).alias(f.name) for i, f in enumerate(fields)])
