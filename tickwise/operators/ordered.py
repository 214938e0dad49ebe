"""Previous-row lookups along an order, split so that no group lands whole on one task.

A window partitioned by product alone sends every row of a hot product to one task.
Here rows are windowed within small fine buckets; the last value of each fine bucket is
carried to the next one through a second window over fine buckets within coarse
buckets, and a third over coarse buckets per key. Each window sees a bounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], fine: Column, coarse_of_fine, order: Sequence[Column],
                  value: str, out: str = "previous") -> DataFrame:
    """Add ``out``: the ``value`` of the row just before each row, per ``keys``, in ``order``.

    ``fine`` buckets the order (a non-decreasing function of it); ``coarse_of_fine`` maps a
    fine bucket column to its coarse bucket. ``value`` must be non-NULL. ``order`` must
    break ties deterministically if tied rows can differ in ``value``.
    """
    keys = list(keys)
    df = df.withColumn("_f", fine).withColumn("_c", coarse_of_fine(F.col("_f")))
    w1 = Window.partitionBy(*keys, "_f").orderBy(*order)
    w1_all = w1.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        df.withColumn("_prev", F.lag(value).over(w1))
        .withColumn("_rn", F.row_number().over(w1))
        .withColumn("_last", F.last(value).over(w1_all))
    )
    fine_summary = rows.where(F.col("_rn") == 1).select(*keys, "_f", "_c", "_last")
    w2 = Window.partitionBy(*keys, "_c").orderBy("_f")
    w2_all = w2.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fine_summary = (
        fine_summary.withColumn("_prev_f", F.lag("_last").over(w2))
        .withColumn("_rn_f", F.row_number().over(w2))
        .withColumn("_last_c", F.last("_last").over(w2_all))
    )
    coarse_summary = fine_summary.where(F.col("_rn_f") == 1).select(*keys, "_c", "_last_c")
    w3 = Window.partitionBy(*keys).orderBy("_c")
    coarse_summary = coarse_summary.withColumn("_prev_c", F.lag("_last_c").over(w3)).select(*keys, "_c", "_prev_c")
    carry = (
        fine_summary.join(coarse_summary, [*keys, "_c"], "left")
        .select(*keys, "_f", F.coalesce("_prev_f", F.when(F.col("_rn_f") == 1, F.col("_prev_c"))).alias("_carry"))
    )
    return (
        rows.join(carry, [*keys, "_f"], "left")
        .withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev")))
        .drop("_f", "_c", "_prev", "_rn", "_last", "_carry")
    )


def with_latest(df: DataFrame, keys: Sequence[str], fine: Column, coarse_of_fine, order: Sequence[Column],
                value: str, out: str = "latest") -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row, per ``keys``, in ``order``.

    Buckets and ties are as in ``with_previous``. Rows that ask for a value and rows that hold
    one can be put into one table: that is an as-of join in which no key is too large for a task.
    """
    keys = list(keys)
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    newest = lambda column, window: F.last(column, ignorenulls=True).over(window)
    in_fine = Window.partitionBy(*keys, "_f").orderBy(*order)
    rows = df.withColumn("_f", fine).withColumn("_c", coarse_of_fine(F.col("_f"))).withColumns({
        "_here": newest(value, in_fine.rowsBetween(first, 0)),
        "_last": newest(value, in_fine.rowsBetween(first, last)),
        "_rn": F.row_number().over(in_fine),
    })
    in_coarse = Window.partitionBy(*keys, "_c").orderBy("_f")
    buckets = rows.where("_rn = 1").select(*keys, "_f", "_c", "_last").withColumns({
        "_before": newest("_last", in_coarse.rowsBetween(first, -1)),
        "_last_c": newest("_last", in_coarse.rowsBetween(first, last)),
        "_rn_c": F.row_number().over(in_coarse),
    })
    earlier = Window.partitionBy(*keys).orderBy("_c").rowsBetween(first, -1)
    coarse = buckets.where("_rn_c = 1").select(*keys, "_c", newest("_last_c", earlier).alias("_before_c"))
    carried = buckets.join(coarse, [*keys, "_c"]).select(*keys, "_f", F.coalesce("_before", "_before_c").alias("_carried"))
    return (
        rows.join(carried, [*keys, "_f"])
        .withColumn(out, F.coalesce("_here", "_carried"))
        .drop("_f", "_c", "_here", "_last", "_rn", "_carried")
    )
