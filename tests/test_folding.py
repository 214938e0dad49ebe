"""Changelogs that are folded while their stream runs, and when it stops in the middle of it."""

import glob

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import analytics as A
from tickwise.session import configure, new_work_dir
from tickwise.sources.tables import read_ticks
from tickwise.streaming import analytics as SA
from tickwise.streaming import folding
from tickwise.streaming.sources import stream_ticks

BATCHES = 12


@pytest.fixture
def landed(spark, monkeypatch):
    """The ticks as files that a stream takes one by one; folding is looked at after every third."""
    configure(spark)
    work = new_work_dir(spark, "folding")
    ticks = read_ticks(spark, data_dir("sf0.001"))
    ticks.repartition(BATCHES).write.parquet(f"{work}/landing")
    monkeypatch.setattr(folding.folding_writer, "__defaults__", (*folding.folding_writer.__defaults__[:-1], 3))
    return work, ticks, lambda: stream_ticks(spark, f"{work}/landing", "*.parquet", max_files_per_trigger=1)


def test_minute_statistics(spark, landed):
    work, ticks, stream = landed
    df = SA.minute_stats_stream(stream())
    SA.run_update(df, f"{work}/out", f"{work}/checkpoint", keys=["product_id", "window_start"]).awaitTermination()
    want = A.minute_stats(ticks)
    assert same_rows(spark_rows(SA.current(spark, f"{work}/out", df, ["product_id", "window_start"])), spark_rows(want))
    assert len(glob.glob(f"{work}/out/batch=*")) < BATCHES
    assert folding.read_folded(spark, f"{work}/out", df.schema).count() <= 1.5 * want.count() + 3 * (ticks.count() / BATCHES)


def test_late_legs_of_a_cross_rate(spark, landed):
    work, ticks, stream = landed
    SA.run_cross_rate(stream(), f"{work}/out", f"{work}/checkpoint", "ETH-USD", "BTC-USD").awaitTermination()
    assert folding.newest_fold(spark, f"{work}/out")
    want = A.cross_rate(ticks, "ETH-USD", "BTC-USD", None, None)
    assert same_rows(spark_rows(SA.current_cross_rate(spark, f"{work}/out")), spark_rows(want))


def test_a_stream_that_stops_while_folding_loses_nothing(spark, landed, monkeypatch):
    work, ticks, stream = landed
    real, calls = folding.fold_changelog, []

    def stops_once(spark_, path, schema, merge):
        """The second fold writes its snapshot, but does not get to listing it."""
        calls.append(path)
        if len(calls) == 2:
            merge(folding.read_folded(spark_, path, schema)).limit(1).write.parquet(f"{path}-folds/snapshot-{1:09d}")
            raise OSError("the application was stopped")
        return real(spark_, path, schema, merge)

    monkeypatch.setattr(folding, "fold_changelog", stops_once)
    df = SA.freshness_stream(stream())
    with pytest.raises(StreamingQueryException):
        SA.run_update(df, f"{work}/out", f"{work}/checkpoint", keys=["product_id"]).awaitTermination()
    SA.run_update(df, f"{work}/out", f"{work}/checkpoint", keys=["product_id"]).awaitTermination()
    assert len(calls) > 2
    want = ticks.groupBy("product_id").agg({"time": "max"})
    assert same_rows(spark_rows(SA.current(spark, f"{work}/out", df, ["product_id"])), spark_rows(want))
