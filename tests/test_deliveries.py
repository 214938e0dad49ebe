"""Redelivered ticks in a stream, remembered as ranges of sequence numbers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import quality
from tickwise.schemas import TICK_COLUMNS
from tickwise.session import configure, new_work_dir
from tickwise.sources.tables import read_ticks
from tickwise.streaming import deliveries
from tickwise.streaming.analytics import dedupe_stream
from tickwise.streaming.sources import stream_ticks


def test_ranges_equal_a_set_of_numbers():
    rng = random.Random(4)
    firsts = lasts = np.array([], np.int64)
    held = set()
    for _ in range(300):
        batch = np.array(sorted({rng.randrange(-50, 400) for _ in range(rng.randrange(1, 9))}), np.int64)
        known = deliveries.seen(batch, firsts, lasts)
        assert known.tolist() == [n in held for n in batch.tolist()]
        held |= set(batch.tolist())
        firsts, lasts = deliveries.joined(firsts, lasts, batch[~known]) if (~known).any() else (firsts, lasts)
        assert len(firsts) == sum(n - 1 not in held for n in held)


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_keeps_one_row_per_key_in_any_order(spark, seed):
    configure(spark)
    work = new_work_dir(spark, "deliveries")
    ticks = read_ticks(spark, data_dir("sf0.001"))
    ticks.orderBy(F.rand(seed)).repartition(6).write.parquet(f"{work}/landing")
    stream = dedupe_stream(stream_ticks(spark, f"{work}/landing", "*.parquet", max_files_per_trigger=2))
    (stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    got, want = spark.read.parquet(f"{work}/out"), quality.dedupe_ticks(ticks)
    keys = ["product_id", "sequence"]
    assert same_rows(spark_rows(got.select(*keys)), spark_rows(want.select(*keys)))
    assert got.select(*TICK_COLUMNS).exceptAll(ticks.select(*TICK_COLUMNS)).isEmpty()


def test_state_holds_gaps_not_ticks(spark):
    configure(spark)
    work = new_work_dir(spark, "ranges")
    one = read_ticks(spark, data_dir("sf0.001")).limit(1)
    rows = one.drop("sequence").crossJoin(spark.range(3000).where("id % 1000 <> 7").withColumnRenamed("id", "sequence"))
    rows.select(*TICK_COLUMNS).orderBy(F.rand(3)).repartition(3).write.parquet(f"{work}/landing")
    stream = dedupe_stream(stream_ticks(spark, f"{work}/landing", "*.parquet", max_files_per_trigger=1))
    (stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    state = spark.read.format("statestore").load(f"{work}/checkpoint").select("value.*")
    held = [r for r in state.collect()]
    assert len(held) == 1 and "1007" not in str(held[0]) and str(held[0]).count(",") < 20
    assert spark.read.parquet(f"{work}/out").count() == 2997
