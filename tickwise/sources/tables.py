"""Read the input tables of a folder laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import TICK_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table by name. Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tick table with its 15 columns."""
    return read_table(spark, base_dir, "ticks").select(*TICK_COLUMNS)


def newest_time(ticks: DataFrame) -> Column:
    """The newest event time of ``ticks`` as a scalar subquery column.

    Jobs that replay stored data use it as ``as_of``: the moment the data was current.
    """
    return ticks.select(F.max("time")).scalar()
