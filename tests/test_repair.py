"""Correcting stored ticks by their topic records, against plain Python."""

import pytest
from pyspark.sql import functions as F

from tests.compare import first_difference, same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import records as RC
from tickwise.plans import repair, tables
from tickwise.schemas import TICK_COLUMNS
from tickwise.sources import ticktable
from tickwise.sources.tables import read_table


def topic(spark, base):
    return read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions")


def brute(spark, base, ticks):
    """What the stored rows become, one at a time."""
    sources = {}
    typed = RC.typed_records(*topic(spark, base)).where("reject_reason IS NULL")
    for r in sorted(typed.collect(), key=lambda r: (r.timestamp, r.partition, r.offset, r.topic)):
        if r.sequence is not None:
            sources.setdefault((r.product_id, r.sequence), r)
    out = []
    for row in ticks.collect():
        source = sources.get((row.product_id, row.sequence))
        keep = lambda c: source is None or source[c] is None or (c == "time" and source.time_imputed)
        out.append(tuple(row[c] if keep(c) else source[c] for c in TICK_COLUMNS))
    return spark.createDataFrame(out, ticks.schema)


def stored(spark, name):
    return spark_rows(spark.table(name).select(*TICK_COLUMNS))


@pytest.fixture
def damaged(spark):
    """A stored table with the topic's ticks, many under another time or price. The damage is made up for the test."""
    def make(folder):
        base = data_dir(folder)
        work, name, _ = tables.table_copy(spark, base, "damaged")
        tables.append_batch_job(spark, *topic(spark, base), name)
        late = F.col("time") + F.expr("INTERVAL 5 days")
        rows = spark.table(name).select(*TICK_COLUMNS).withColumns({
            "time": F.when(F.col("sequence") % 3 == 0, late).otherwise(F.col("time")),
            "price": F.when(F.col("sequence") % 5 != 0, F.col("price"))})
        name = tables.copy_into_table(spark, rows, f"{name}_2", f"{work}/damaged")
        return base, work, name
    return make


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair(spark, damaged, folder):
    base, work, name = damaged(folder)
    want = spark_rows(brute(spark, base, spark.table(name).select(*TICK_COLUMNS)))
    before = stored(spark, name)
    days = repair.repair_job(spark, *topic(spark, base), name, work)
    got = stored(spark, name)
    assert days and not same_rows(before, got)
    assert same_rows(got, want), first_difference(got, want)
    assert spark.table(name).where("day != to_date(time)").isEmpty()
    assert repair.repair_job(spark, *topic(spark, base), name, work) == []


def test_a_broken_switch_is_finished(spark, damaged, monkeypatch):
    base, work, name = damaged("sf0.001")
    want = spark_rows(brute(spark, base, spark.table(name).select(*TICK_COLUMNS)))
    listing, calls = ticktable.files_in, []

    def files_in(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("the application was stopped")
        return listing(*args)

    with monkeypatch.context() as patch:
        patch.setattr(ticktable, "files_in", files_in)
        with pytest.raises(OSError):
            repair.repair_job(spark, *topic(spark, base), name, work)
    repair.repair_job(spark, *topic(spark, base), name, work)
    assert same_rows(stored(spark, name), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_ticks(spark, folder):
    base = data_dir(folder)
    got, want = spark_rows(repair.repair_ticks(spark, base)), spark_rows(brute(spark, base, read_table(spark, base, "ticks").select(*TICK_COLUMNS)))
    assert same_rows(got, want), first_difference(got, want)
