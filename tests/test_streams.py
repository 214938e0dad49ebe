"""Streams drained with availableNow equal the batch jobs over the same input."""

import os

import pytest

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import analytics as A
from tickwise.plans import analytics as PA
from tickwise.plans import ingest as PI
from tickwise.sources.tables import read_ticks
from tickwise.streaming import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("stream,batch", [
    (jobs.stream_minute_stats, PA.minute_stats),
    (jobs.stream_product_counts, PA.product_counts),
    (jobs.stream_distinct_products, PA.distinct_products),
    (jobs.stream_candles, lambda s, d: A.candles(read_ticks(s, d))),
    (jobs.stream_freshness, lambda s, d: A.freshness(read_ticks(s, d)).drop("lag_seconds")),
    (jobs.stream_latest_quotes, PA.latest_quotes),
    (jobs.stream_dashboard, PA.gauge_bands),
    (jobs.stream_cross_rate, lambda s, d: A.cross_rate(read_ticks(s, d), "ETH-USD", "BTC-USD", None, None)),
    (jobs.stream_ingest, PI.load_topic),
])
def test_stream_equals_batch(spark, stream, batch, folder):
    base = data_dir(folder)
    got = stream(spark, base)
    want = batch(spark, base)
    cols = want.columns
    if folder == "odd" and stream is jobs.stream_candles:
        cols = ["product_id", "bucket_start", "high", "low", "tick_count"]
    assert same_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))


def test_watermarked_windows_are_final(spark):
    got = jobs.stream_minute_stats_watermarked(spark, data_dir("sf0.001"))
    full = {(r.product_id, r.window_start): r.tick_count for r in PA.minute_stats(spark, data_dir("sf0.001")).collect()}
    rows = got.collect()
    assert rows and all(full[(r.product_id, r.window_start)] >= r.tick_count for r in rows)
    assert len({(r.product_id, r.window_start) for r in rows}) == len(rows)


def test_feed_landing_copies_frames(spark):
    got = PI.read_feed(spark, data_dir("odd"))
    want = spark.read.parquet(os.path.join(data_dir("odd"), "feed_frames.parquet"))
    assert same_rows(spark_rows(got), spark_rows(want.select("frame_id", "received_at", "value")))


def test_stream_dedupe_matches_batch_dedupe_keys(spark):
    from tickwise.operators import quality
    from tickwise.schemas import TICK_COLUMNS
    from tickwise.session import new_work_dir
    from tickwise.streaming import analytics as SA
    from tickwise.streaming.sources import stream_ticks

    base = data_dir("odd")
    work = new_work_dir(spark, "dedupe_stream")
    q = SA.run_update(SA.dedupe_stream(stream_ticks(spark, base)), f"{work}/out", f"{work}/ck", mode="append")
    q.awaitTermination()
    from tickwise.streaming.sinks import read_changelog
    got = read_changelog(spark, f"{work}/out", read_ticks(spark, base).schema).select(*TICK_COLUMNS)
    want = quality.dedupe_ticks(read_ticks(spark, base))
    assert got.count() == want.count()
    assert same_rows(spark_rows(got.select("product_id", "sequence")), spark_rows(want.select("product_id", "sequence")))
