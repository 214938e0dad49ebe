"""Correct stored ticks by the topic records they came from."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.functions.timeexpr import utc_day
from tickwise.operators import records as RC
from tickwise.plans.tables import table_copy
from tickwise.schemas import TICK_COLUMNS
from tickwise.session import stage_table
from tickwise.sources import ticktable
from tickwise.sources.tables import read_table

KEY = ["product_id", "sequence"]


def tick_sources(typed: DataFrame) -> DataFrame:
    """Per product and sequence, the values of the earliest accepted record, as ``source``.

    A time that the record doesn't state itself is left out.
    """
    first = Window.partitionBy(*KEY).orderBy("timestamp", "partition", "offset", "topic")
    values = [F.when(~F.col("time_imputed"), F.col("time")).alias("time") if c == "time" else F.col(c) for c in TICK_COLUMNS if c not in KEY]
    return (
        typed.where("reject_reason IS NULL AND sequence IS NOT NULL")
        .withColumn("_rn", F.row_number().over(first)).where("_rn = 1").select(*KEY, F.struct(*values).alias("source"))
    )


def corrected(matched: DataFrame) -> DataFrame:
    """Ticks matched with their ``source``, if any: its values replace the stored ones, except NULLs."""
    new = {c: F.coalesce(f"source.{c}", c) for c in TICK_COLUMNS if c not in KEY}
    if "time_imputed" in matched.columns:
        new["time_imputed"] = F.col("time_imputed") & F.col("source.time").isNull()
    return matched.withColumns(new).withColumn("day", utc_day("time")).drop("source")


def repair_job(spark: SparkSession, records: DataFrame, registry: DataFrame, name: str, work: str) -> list[dt.date]:
    """Write the values of ``records`` into the stored ticks that differ from them; returns the days rewritten.

    Only days that lose, gain or change a tick are rewritten, sorted, under ``work``; then the
    table switches to them. Loads of this application wait meanwhile. A repair that broke off
    during the switch is finished by the next one. While days are switched, a query may still
    see a moved tick on its old day. The replaced files stay for queries that are reading them.
    """
    ticktable.finish_switch(spark, name)
    sources = stage_table(tick_sources(RC.typed_records(records, registry)), "tick-sources")
    with ticktable.changing(name):
        spark.catalog.refreshTable(name)
        stored = spark.table(name)
        differs = F.lit(False)
        for c in TICK_COLUMNS:
            if c not in KEY:
                differs |= F.col(f"source.{c}").isNotNull() & ~F.col(f"source.{c}").eqNullSafe(F.col(c))
        wrong = join_small(stored, sources, KEY).where(differs)
        moves = wrong.select("day", utc_day(F.coalesce("source.time", "time")).alias("to")).distinct().collect()
        days = sorted({d for move in moves for d in move})
        if days:
            rows = stored.where(F.col("day").isin(days))
            # Ticks without a sequence have no source; kept out of the join, they don't meet on one task.
            keyed = join_small(rows.where("sequence IS NOT NULL"), sources, KEY, "left")
            repaired = corrected(keyed).select(*stored.columns).unionByName(rows.where("sequence IS NULL"))
            root = f"{work}/{ticktable.CLUSTERED_PREFIX}{uuid.uuid4().hex[:8]}"
            ticktable.laid_out(repaired).write.partitionBy("day").parquet(root)
            ticktable.switch_days(spark, name, root, days)
    return days


def repair_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ticks, corrected by the topic."""
    work, name, _ = table_copy(spark, tables_dir, "repair_ticks")
    repair_job(spark, read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "schema_versions"), name, work)
    return spark.table(name).select(*TICK_COLUMNS)
