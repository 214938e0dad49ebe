"""Loading the tick table while its days are rewritten and expired, and what a repeated load reads."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.functions.timeexpr import utc_day
from tickwise.operators import records as RC
from tickwise.plans import tables, upkeep
from tickwise.schemas import TICK_COLUMNS
from tickwise.session import configure
from tickwise.sources import ticktable
from tickwise.sources.tables import newest_time, read_table


def accepted(spark, base):
    typed = RC.typed_records(read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions"))
    return RC.accepted_ticks(typed).select(*TICK_COLUMNS)


def stored(spark, table):
    spark.catalog.refreshTable(table)
    return spark_rows(spark.table(table).select(*TICK_COLUMNS))


@pytest.mark.parametrize("at", ["between copy and switch", "during the switch"])
def test_rows_appended_during_a_rewrite_survive(spark, monkeypatch, at):
    configure(spark)
    base = data_dir("sf0.001")
    work, table, ticks = tables.table_copy(spark, base, "rewrite")
    more = accepted(spark, base)
    listing = ticktable.files_in
    calls = []

    def files_in(spark_, folder):
        """An append from elsewhere lands just before the chosen look at the old folders."""
        calls.append(folder)
        looks = calls.count(calls[0])
        if folder == calls[0] and looks == (2 if at == "between copy and switch" else 3):
            in_place = ticktable.in_table_columns(spark, table, more)
            in_place.write.mode("append").partitionBy("day").parquet(f"{work}/ticks")
        return listing(spark_, folder)

    in_table = {str(r[0]) for r in more.select(utc_day("time")).distinct().collect()}
    for day in in_table - {d.isoformat() for d in ticktable.partition_days(spark, table)}:
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (day = DATE'{day}')")
    monkeypatch.setattr(ticktable, "files_in", files_in)
    old = ticktable.cluster_days(spark, table, ticktable.partition_days(spark, table), f"{work}/clustered-x")
    assert old and same_rows(stored(spark, table), spark_rows(ticks) + spark_rows(more))


@pytest.mark.parametrize("writes", [1, 5])
def test_load_beside_maintenance(spark, writes):
    base = data_dir("sf0.001")
    got = upkeep.load_beside_maintenance(spark, base, writes=writes)
    ticks = read_table(spark, base, "ticks").select(*TICK_COLUMNS)
    first = tables.cutoff_day(spark, tables.DEFAULT_KEEP, newest_time(ticks))
    want = [r for df in (ticks, accepted(spark, base)) for r in spark_rows(df.where(utc_day("time") >= first))]
    assert same_rows(spark_rows(got), want)
    files = got.inputFiles()
    root = files[0].removeprefix("file://").split("/clustered-")[0]
    left = {d for d, _, names in os.walk(root) if "/clustered-" in d or "/ticks/day=" in d for n in names if n.endswith(".parquet")}
    assert left == {os.path.dirname(f.removeprefix("file://")) for f in files}


def test_maintenance_needs_a_period(spark):
    with pytest.raises(ValueError):
        upkeep.load_beside_maintenance(spark, data_dir("sf0.001"), keep=None)


def test_only_a_repeated_load_reads_the_table(spark):
    configure(spark)
    base = data_dir("sf0.001")
    work, table, _ = tables.table_copy(spark, base, "places", with_source=True)
    typed = RC.typed_records(read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions"))
    typed.where("reject_reason IS NULL").select(*TICK_COLUMNS, "day", "partition", "offset").write.parquet(f"{work}/typed")
    rows = spark.read.parquet(f"{work}/typed").withColumnsRenamed({"partition": "topic_partition", "offset": "topic_offset"})

    def reads_table(df):
        return any("/ticks/" in f for f in df.inputFiles())

    first, second = rows.where("topic_offset < 20"), rows.where("topic_offset >= 20")
    new = ticktable.unseen(spark, table, first)
    assert not reads_table(new)
    ticktable.append_ticks(spark, table, new)
    new = ticktable.unseen(spark, table, second)
    assert not reads_table(new) and new.count() == second.count()
    again = ticktable.unseen(spark, table, rows)  # the second part was announced, but never written
    assert reads_table(again) and again.count() == second.count()
    ticktable.append_ticks(spark, table, again)
    assert ticktable.unseen(spark, table, rows).isEmpty()


def test_a_merge_that_broke_off_before_its_commit_adds_nothing_twice(spark, monkeypatch):
    configure(spark)
    base = data_dir("sf0.01")
    topic, registry = (read_table(spark, base, t) for t in ("topic_records", "schema_versions"))
    work, table, _ = tables.table_copy(spark, base, "broken_merge", with_source=True)

    real = RC.typed_records

    def without_some_sequences(*args):
        typed = real(*args)
        return typed.withColumn("sequence", F.when(F.col("offset") % 5 != 0, F.col("sequence")))

    monkeypatch.setattr(RC, "typed_records", without_some_sequences)

    def broken(*_):
        raise OSError("the application was stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_commit", broken)
        with pytest.raises(OSError):
            tables.merge_topic_job(spark, topic, registry, table, f"{work}/q", f"{work}/p")
    merged = stored(spark, table)
    tables.merge_topic_job(spark, topic, registry, table, f"{work}/q", f"{work}/p")
    assert accepted(spark, base).where("sequence IS NULL").count() and same_rows(stored(spark, table), merged)
