"""Helpers shared by the corpus operators: staging, Arrow batch size, connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.session import new_work_dir

# Rows handed to a Python worker at a time. Documents may hold many kilobytes each, so a
# batch is kept small enough for a worker's memory.
ROWS_PER_BATCH = 256


def small_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Bound the Arrow batches of long-text columns for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run within as soon as it ends.

    For jobs of several steps that stage what they hand on, so that storage holds the
    shuffles of one step at a time.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Used where several later steps need the same costly rows, so that neither a second
    use nor a lost executor runs the work again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: Sequence[str | Column], purpose: str) -> DataFrame:
    """``rows``, written once, with each row's ``position`` in its group, counted from 0,
    and the group's ``size``.

    ``group`` must not be NULL. A range sort deals even a group that holds most rows over many
    tasks. ``slice`` tells the task that sorted a row; a group's rows in earlier slices are
    counted per slice and added to the place within the row's own.
    """
    ranked = stage_table(rows.orderBy(group, *order).withColumn("_id", F.monotonically_increasing_id()), purpose)
    ranked = ranked.select("*", F.shiftright("_id", 33).alias("slice"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_at")).drop("_id")
    runs = ranked.groupBy(group, "slice").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "slice", F.sum("_n").over(Window.partitionBy(group)).alias("size"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return join_small(ranked, runs, [group, "slice"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_shift")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``); a component is
    named by its smallest node.

    Alternates two star contractions: each node passes its smallest neighbour first to
    its larger neighbours, then to its smaller ones. Neighbourhoods are only ever reduced
    to a minimum, with map-side combining, so a node with very many links is no hot spot.
    Every round is checkpointed to shared storage.
    """
    spark = edges.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_work_dir(spark, "components"))
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = links.checkpoint()
    seen = None
    for _ in range(max_rounds):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = inward.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        seen = state
    raise RuntimeError("connected components did not settle")
