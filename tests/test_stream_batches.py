"""Streams over several landed files: late rows, watermarks, restarts, replay-safe sinks."""

from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.fixtures import GOLDEN, golden_ticks, tick_rows
from tickwise.operators import analytics as A
from tickwise.schemas import TICK_SCHEMA
from tickwise.session import configure, new_work_dir
from tickwise.streaming import analytics as SA


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(tick_rows(rows), TICK_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _stream(spark, folder):
    # One landed file per micro-batch; each batch folder holds one Parquet file.
    return (spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


def test_late_row_updates_its_window_in_a_later_batch(spark):
    configure(spark)
    work = new_work_dir(spark, "late_rows")
    # The golden rows arrive in three files; the late ETH-USD tick comes last.
    _land(spark, f"{work}/in", [GOLDEN[:6], GOLDEN[6:12], GOLDEN[12:]])
    df = SA.minute_stats_stream(_stream(spark, f"{work}/in"))
    q = SA.run_update(df, f"{work}/out", f"{work}/ck", {"availableNow": True})
    q.awaitTermination()
    got = SA.current(spark, f"{work}/out", df, ["product_id", "window_start"])
    want = A.minute_stats(golden_ticks(spark))
    assert same_rows(spark_rows(got), spark_rows(want))
    batches = spark.read.parquet(f"{work}/out").select("batch").distinct().count()
    assert batches == 3


def test_watermark_drops_the_late_row(spark):
    configure(spark)
    work = new_work_dir(spark, "watermark")
    _land(spark, f"{work}/in", [GOLDEN[:12]])
    df = SA.minute_stats_stream(_stream(spark, f"{work}/in"), watermark="5 seconds")
    q = SA.run_update(df, f"{work}/out", f"{work}/ck", {"availableNow": True}, mode="append")
    q.awaitTermination()
    # A second run from the same checkpoint delivers the late tick.
    spark.createDataFrame(tick_rows(GOLDEN[12:]), TICK_SCHEMA).coalesce(1).write.parquet(f"{work}/in/part99")
    q = SA.run_update(SA.minute_stats_stream(_stream(spark, f"{work}/in"), watermark="5 seconds"),
                      f"{work}/out", f"{work}/ck", {"availableNow": True}, mode="append")
    q.awaitTermination()
    rows = {(r.product_id, r.window_start.minute): r.tick_count for r in spark.read.parquet(f"{work}/out").collect()}
    assert rows[("ETH-USD", 0)] == 1
    assert ("BTC-USD", 5) not in rows and ("BTC-USD", 6) not in rows


def test_replayed_batch_rewrites_its_own_files(spark):
    configure(spark)
    from tickwise.streaming.sinks import batch_label, stream_token, write_batch
    work = new_work_dir(spark, "replay")
    rows = golden_ticks(spark).select("product_id", "price")
    label = batch_label(stream_token(f"{work}/ck"), 0)
    write_batch(rows, f"{work}/out", label)
    write_batch(rows, f"{work}/out", label)
    assert spark.read.parquet(f"{work}/out").count() == rows.count()
    write_batch(rows.where(F.col("price").isNotNull()), f"{work}/out", batch_label(stream_token(f"{work}/ck"), 1))
    assert spark.read.parquet(f"{work}/out").count() == rows.count() + rows.where("price IS NOT NULL").count()
