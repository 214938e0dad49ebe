"""Streaming sources: ticks and topic envelopes from landing folders or from Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwise.schemas import ENVELOPE_SCHEMA, TICK_SCHEMA
from tickwise.sources.tables import table_path


def stream_files(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` matching ``glob`` as an unbounded table."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as an unbounded one, be it a single file or a folder of part files.

    The last letter of the name is written as a pattern: a file source takes a folder as its
    landing zone, but what a pattern matches as tables or files to read.
    """
    stem = table_path(tables_dir, name).removesuffix(".parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{stem[:-1]}[{stem[-1]}].parquet")


def stream_ticks(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed ticks as a stream, in stored row order within each file.

    Reads the ``ticks`` table of ``folder``, or with ``glob`` the files landing there.
    """
    if glob is None:
        return stream_table(spark, folder, "ticks", TICK_SCHEMA, max_files_per_trigger)
    return stream_files(spark, folder, TICK_SCHEMA, glob, max_files_per_trigger)


def stream_topic(spark: SparkSession, folder: str | None = None, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, kafka_options: dict | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic envelopes as a stream.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` and any
    ``kafka.sasl.*`` settings) records come from Kafka starting at the earliest offset
    the checkpoint has not consumed; otherwise from Parquet envelope files in ``folder``.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**kafka_options)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(*ENVELOPE_SCHEMA.names)
    return stream_files(spark, folder, ENVELOPE_SCHEMA, glob, max_files_per_trigger)
