"""Replaying the quarantine, and rebuilding a lost tick table from a backup."""

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import records as RC
from tickwise.plans import ingest, recovery
from tickwise.schemas import LOADED_COLUMNS, TICK_COLUMNS
from tickwise.session import configure, new_work_dir
from tickwise.sources.tables import read_table, read_ticks


@pytest.fixture(scope="module")
def topic(spark):
    configure(spark)
    return [read_table(spark, data_dir("sf0.001"), t) for t in ("topic_records", "schema_versions")]


def load(spark, records, registry, name, work):
    ingest.load_topic_job(spark, records, registry, name, f"{work}/ticks", f"{name}_held", f"{work}/held", f"{work}/progress")


def test_replay_ends_as_a_load_with_all_schemas(spark, topic):
    records, registry = topic
    work = new_work_dir(spark, "replay")
    load(spark, records, registry.where("version = 1"), "late_schema", work)
    before = spark.table("late_schema_held").count()
    typed = RC.typed_records(records, registry)
    want = spark_rows(RC.accepted_ticks(typed)), spark_rows(RC.rejected_records(typed).select("partition", "offset", "reason"))
    assert before > len(want[1])
    for _ in range(2):  # the second replay changes nothing
        recovery.replay_quarantine_job(spark, registry, "late_schema", "late_schema_held")
        assert same_rows(spark_rows(spark.table("late_schema").select(*LOADED_COLUMNS)), want[0])
        assert same_rows(spark_rows(spark.table("late_schema_held").select("partition", "offset", "reason")), want[1])


def test_replay_reports_every_reject(spark, topic):
    records, registry = topic
    reasons = [RC.rejected_records(RC.typed_records(records, r)).select("partition", "offset", "reason")
               for r in (registry.where("version = 1"), registry)]
    want = reasons[0].join(reasons[1].withColumnRenamed("reason", "last"), ["partition", "offset"], "left")
    assert same_rows(spark_rows(recovery.replay_quarantine(spark, data_dir("sf0.001"))), spark_rows(want))


def test_a_load_that_lost_its_progress_adds_nothing(spark, topic):
    work = new_work_dir(spark, "again")
    load(spark, *topic, "loaded_again", work)
    counts = [spark.table(t).count() for t in ("loaded_again", "loaded_again_held")]
    ingest.load_topic_job(spark, *topic, "loaded_again", f"{work}/ticks", "loaded_again_held", f"{work}/held", f"{work}/no-progress")
    for table, n in zip(("loaded_again", "loaded_again_held"), counts):
        spark.catalog.refreshTable(table)
        assert spark.table(table).count() == n


def test_recovered_table_equals_the_lost_one(spark, topic):
    base = data_dir("sf0.001")
    want = read_ticks(spark, base).select(*TICK_COLUMNS).union(RC.accepted_ticks(RC.typed_records(*topic)).select(*TICK_COLUMNS))
    assert same_rows(spark_rows(recovery.recover_ticks(spark, base)), spark_rows(want))


def test_backup_at_any_time_and_broken_off(spark, topic):
    records, registry = topic
    want = spark_rows(RC.accepted_ticks(RC.typed_records(records, registry)))
    for i, share in enumerate((0.0, 0.3, 1.0)):
        work, name = new_work_dir(spark, f"backup{i}"), f"backed_up_{i}"
        end = records.select(F.percentile("offset", F.lit(share)).cast("long")).first()[0]
        load(spark, records.where(F.col("offset") <= end), registry, name, work)
        recovery.back_up(spark, name, f"{work}/progress", f"{work}/backups")
        # A later backup that broke off: rows without a place in the list of complete ones.
        spark.table(name).limit(1).write.parquet(f"{work}/backups/broken/rows")
        recovery.restore(spark, f"{work}/backups", records, registry, f"{name}_new", f"{work}/restored")
        assert same_rows(spark_rows(spark.table(f"{name}_new").select(*LOADED_COLUMNS)), want)
