"""The newest rows of the stored table, found without reading its history."""

from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import topk
from tickwise.plans import recent, tables
from tickwise.sources.ticktable import partition_days


def test_searches_the_newest_day_first(spark, monkeypatch):
    _, table, ticks = tables.table_copy(spark, data_dir("sf0.01"), "recent")
    days = partition_days(spark, table)
    assert len(days) > 4
    real, reads = topk.latest_price, []

    def latest_price(rows, products):
        reads.append({f.split("day=")[1][:10] for f in rows.inputFiles()})
        return real(rows, products)

    monkeypatch.setattr(topk, "latest_price", latest_price)
    quoted = [r[0] for r in spark.table(table).where(F.col("day") == days[-1]).select("product_id").distinct().limit(3).collect()]
    assert same_rows(spark_rows(recent.latest_prices(spark, table, quoted)), spark_rows(real(ticks, quoted)))
    assert reads == [{days[-1].isoformat()}]

    # A product last quoted on the oldest day, and one that never was.
    old = ticks.where(F.col("time") < F.lit(days[1])).limit(5).withColumn("product_id", F.lit("OLD-USD"))
    tables.ticktable.append_ticks(spark, table, old)
    asked = [*quoted, "OLD-USD", "NEVER-USD"]
    reads.clear()
    assert same_rows(spark_rows(recent.latest_prices(spark, table, asked)), spark_rows(real(ticks.union(old), asked)))
    assert len(reads) == len(list(recent.spans_back(days))) < len(days)


def test_newest_ticks_equal_those_of_the_whole_history(spark):
    _, table, ticks = tables.table_copy(spark, data_dir("sf0.001"), "newest")
    for n in (1, 20, 10_000):
        got, want = recent.newest_ticks(spark, table, n), topk.latest_quotes(ticks, n)
        assert [r.time for r in got.collect()] == [r.time for r in want.collect()]


def test_an_empty_table_has_no_prices(spark):
    _, table, ticks = tables.table_copy(spark, data_dir("sf0.001"), "no_prices")
    tables.apply_retention_job(spark, table, "1 day", "2030-01-01 00:00:00")
    assert recent.latest_prices(spark, table).count() == 0 == recent.newest_ticks(spark, table).count()
