"""Prices at regular times, and trading rules tested on them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timeexpr import bucket_start, interval
from tickwise.operators.trading import bucket_closes

DEFAULT_WIDTH = "5 minutes"


def regular_prices(ticks: DataFrame, width: str = DEFAULT_WIDTH) -> DataFrame:
    """Each product's price at the end of every ``width`` bucket, carried through gaps.

    Only prices above zero count. A product begins with its first price, and all products end
    with the newest bucket of any of them. ``price_time`` tells how old a price is. Ticks
    shrink to one row per product and bucket first; a gap is then filled by the row before it.
    """
    closes = bucket_closes(ticks, width, F.max("time").alias("price_time"))
    newest = ticks.where("price > 0").agg(F.max("time").alias("time")).select(bucket_start("time", width)).scalar()
    step = interval(width)
    following = F.lead("bucket").over(Window.partitionBy("product_id").orderBy("bucket"))
    return closes.withColumn("until", F.coalesce(following - step, newest)).select(
        "product_id", F.explode(F.sequence("bucket", "until", step)).alias("bucket_start"),
        F.col("close").alias("price"), "price_time")


def backtest_averages(prices: DataFrame, short_lengths: Iterable[int] = (6, 12, 24),
                      long_lengths: Iterable[int] = (48, 144, 288)) -> DataFrame:
    """What holding a product only while its short moving average is above the long one would
    have earned, beside holding it throughout.

    ``prices`` are those of ``regular_prices``. Each step is decided by the prices up to its
    start, from the first one with a full long average. Growth is what one unit of money becomes,
    without fees. Products with too few prices for a long average and one step are left out.

    Averages are compared by exact sums in units of the last decimal place, taken as
    differences of one running total, so a long average costs no more than a short one.
    """
    pairs = [(s, l) for s in sorted(set(short_lengths)) for l in sorted(set(long_lengths))]
    if not pairs or any(not 0 < s < l < 100_000 for s, l in pairs):
        raise ValueError("short averages must be shorter than long ones, and those shorter than 100,000 prices")
    w = Window.partitionBy("product_id").orderBy("bucket_start")
    units = (F.col("price") * F.lit(10**8)).cast("decimal(20,0)")
    rows = prices.select(
        "product_id", "bucket_start", F.col("price").cast("double").alias("p"), F.row_number().over(w).alias("i"),
        (F.lead("price").over(w).cast("double") / F.col("price").cast("double")).alias("step"),
        F.sum(units).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    lengths = sorted({n for pair in pairs for n in pair})
    newest = {f"sum_{n}": F.col("total") - F.coalesce(F.lag("total", n).over(w), F.lit(0).cast("decimal(30,0)")) for n in lengths}
    rows = rows.withColumns(newest)
    times = lambda n: F.lit(n).cast("decimal(5,0)")
    held = {f"held_{s}_{l}": F.coalesce((F.col("i") >= l) & F.col("step").isNotNull() & (F.col(f"sum_{s}") * times(l) > F.col(f"sum_{l}") * times(s)),
                                       F.lit(False)) for s, l in pairs}
    rows = rows.withColumns(held)
    rows = rows.withColumns({f"bought_{name}": F.col(name) & ~F.lag(name, 1, False).over(w) for name in held})
    result = lambda s, l: F.struct(
        F.lit(s).alias("short_length"), F.lit(l).alias("long_length"),
        F.count_if(f"bought_held_{s}_{l}").alias("purchases"),
        F.coalesce(F.product(F.when(F.col(f"held_{s}_{l}"), F.col("step"))), F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("p", "i") / F.max(F.when(F.col("i") == l, F.col("p")))).alias("hold_growth"),
        F.max("i").alias("n"))
    return (
        rows.groupBy("product_id").agg(F.array(*[result(s, l) for s, l in pairs]).alias("results"))
        .select("product_id", F.inline("results")).where("n > long_length").drop("n")
    )
