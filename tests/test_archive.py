"""Candles of the whole history, while ticks are loaded and deleted."""

import pytest

from tests.compare import duck, duck_rows, first_difference, same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import records as RC
from tickwise.plans import archive, tables
from tickwise.schemas import TICK_COLUMNS
from tickwise.sources import ticktable
from tickwise.sources.tables import newest_time, read_table

# Hourly candles of the stored ticks and those that the topic holds (table ``loaded``).
HISTORY_SQL = """
SELECT product_id, date_trunc('hour', time) AS hour_start,
       first(price ORDER BY time, sequence NULLS FIRST, price NULLS FIRST) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY time DESC, sequence DESC NULLS LAST, price DESC NULLS LAST) AS close, count(*) AS tick_count
FROM (SELECT time, product_id, sequence, price FROM ticks UNION ALL SELECT time, product_id, sequence, price FROM loaded)
GROUP BY ALL
"""


def history(spark, base, columns):
    con = duck(base)
    typed = RC.typed_records(read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions"))
    con.register("loaded", RC.accepted_ticks(typed).select(*TICK_COLUMNS).toArrow())
    return duck_rows(con, HISTORY_SQL, columns)


@pytest.mark.parametrize("folder, keep, writes", [("sf0.01", "3 days", 2), ("odd", "3 days", 1), ("sf0.001", "1 hour", 3), ("sf0.001", "9000 days", 1)])
def test_deleting_ticks_changes_no_candle(spark, folder, keep, writes):
    got = archive.archive_candles(spark, data_dir(folder), keep, writes)
    want = history(spark, data_dir(folder), got.columns)
    got = spark_rows(got)
    assert same_rows(got, want), first_difference(got, want)


def test_a_period_is_required(spark):
    with pytest.raises(ValueError):
        archive.archive_candles(spark, data_dir("sf0.001"), keep=None)


def test_runs_that_break_off_or_repeat_count_nothing_twice(spark, monkeypatch):
    base = data_dir("sf0.001")
    work, table, ticks = tables.table_copy(spark, base, "broken_archive", with_source=True)
    store = archive.create_archive(spark, f"{table}_candles", f"{work}/candles")
    want = spark_rows(archive.candle_history(spark, table, store))
    run = lambda: archive.archive_days(spark, table, store, f"{work}/candles", f"{work}/progress", "1 day", newest_time(ticks))

    def broken(*_):
        raise OSError("the application was stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ticktable, "drop_days_before", broken)
        with pytest.raises(OSError):
            run()
    assert same_rows(spark_rows(archive.candle_history(spark, table, store)), want)
    assert run() and run() == []
    assert same_rows(spark_rows(archive.candle_history(spark, table, store)), want)


def test_an_open_load_holds_deletion_back(spark):
    base = data_dir("sf0.001")
    work, table, ticks = tables.table_copy(spark, base, "open_load", with_source=True)
    store = archive.create_archive(spark, f"{table}_candles", f"{work}/candles")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{ticktable.LOADED_TO}0' = '5')")
    run = lambda: archive.archive_days(spark, table, store, f"{work}/candles", f"{work}/progress", "1 day", newest_time(ticks))
    assert run() == []
    spark.createDataFrame([(0, 6)], "partition int, committed_offset bigint").write.parquet(f"{work}/progress")
    assert run()
