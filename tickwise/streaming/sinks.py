"""Replay-safe micro-batch sinks.

Each micro-batch is written as its own ``batch=<token>-<id>`` partition with dynamic
partition overwrite, so a batch that Spark replays after a failure rewrites the same
files instead of adding rows. The token comes from the checkpoint path: a fresh
checkpoint starts batch ids again at 0 without touching an earlier stream's batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch"


def stream_token(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def batch_label(token: str, batch_id: int) -> str:
    return f"{token}-{batch_id:012d}"


def write_batch(df: DataFrame, path: str, label: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``label`` of the table at ``path``; a rewrite replaces it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def changelog_writer(path: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch's rows to a changelog table."""
    token = stream_token(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_label(token, batch_id))

    return write


def read_changelog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written to a changelog table, with their batch label.

    A stream that has not written yet reads as an empty table of ``schema``.
    """
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, StringType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def newest_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the newest batch per key, with its batch label.

    ``row_number() == 1`` plans with a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return changelog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current value of an updated aggregate per key: that of its newest batch."""
    return newest_rows(changelog, keys).drop(BATCH_COLUMN)
