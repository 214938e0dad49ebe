"""Landed feed frames: one JSON text per frame, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import FRAME_SCHEMA


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Frames of a landed Parquet table, unchanged: frame id, landing time and text."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)
