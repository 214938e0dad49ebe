"""Spread CPU-heavy narrow work over the cores a session has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's default parallelism when it has fewer
    input partitions than that.

    Parsing, decoding and encoding cost far more CPU than reading, so a small input
    split into few partitions would otherwise run on few cores. A large input already
    has many partitions and is left as it is: no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
