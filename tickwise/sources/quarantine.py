"""Rejected topic records, kept in a catalog table until they can be loaded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import new_work_dir

QUARANTINE_COLUMNS = {"partition": "int", "offset": "bigint", "reason": "string", "payload": "binary", "timestamp": "timestamp"}


def create_quarantine(spark: SparkSession, name: str, location: str) -> str:
    columns = ", ".join(f"`{c}` {kind}" for c, kind in QUARANTINE_COLUMNS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return name


def add_rejects(spark: SparkSession, name: str, rejects: DataFrame) -> None:
    """Add the rejects whose place in the topic the quarantine lacks, so a repeated load adds none twice."""
    spark.catalog.refreshTable(name)
    held = spark.table(name).select("partition", "offset")
    rejects.join(held, ["partition", "offset"], "left_anti").select(*QUARANTINE_COLUMNS).write.insertInto(name)


def replace_rejects(spark: SparkSession, name: str, rejects: DataFrame) -> None:
    """Make the quarantine hold exactly ``rejects``, by switching it to a new folder in one step."""
    folder = new_work_dir(spark, f"quarantine-{uuid.uuid4().hex[:8]}")
    rejects.select(*QUARANTINE_COLUMNS).write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
