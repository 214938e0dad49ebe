"""Pieces shared by the equivalent DuckDB SQL of the jobs (over tables named as inputs)."""

TICK_COLUMNS_SQL = (
    "time, product_id, type, sequence, price, open_24h, volume_24h, low_24h, high_24h, "
    "volume_30d, best_bid, best_ask, side, trade_id, last_size"
)
# The newest stored event time: the as_of instant of the replay jobs.
AS_OF_SQL = "(SELECT max(time) FROM ticks)"


def bucket_sql(column: str, width_us: int) -> str:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds holding ``column``."""
    return f"to_timestamp(floor(epoch_us({column}) / {width_us}) * {width_us} / 1000000)"


def utc_day_sql(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
