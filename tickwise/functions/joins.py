"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (thresholds, schema registry) are far below this; beyond it the
# join falls back to a shuffle join rather than broadcasting a large side.
DEFAULT_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after checking its size."""
    side = F.broadcast(small) if is_small(small, max_rows) else small
    return big.join(side, on, how)
