"""The stream into the tick table, the streamed price chart, and gaps between topic and table."""

from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import records as RC
from tickwise.plans import analytics, monitoring
from tickwise.plans import tables
from tickwise.schemas import ENVELOPE_SCHEMA, TICK_COLUMNS
from tickwise.session import configure
from tickwise.sources import ticktable
from tickwise.sources.tables import read_table, read_ticks
from tickwise.streaming import jobs
from tickwise.streaming.ingest import start_table_load, stop_between_batches
from tickwise.streaming.sources import stream_table, stream_topic


def accepted(spark, base):
    return RC.accepted_ticks(RC.typed_records(read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions")))


def test_stream_fills_the_table_once(spark):
    configure(spark)
    base = data_dir("sf0.001")
    work, table, ticks = tables.table_copy(spark, base, "live", with_source=True)
    want = spark_rows(ticks.union(accepted(spark, base).select(*TICK_COLUMNS)))
    for attempt in range(2):  # a second stream, with its own checkpoint, replays every batch
        query = start_table_load(stream_table(spark, base, "topic_records", ENVELOPE_SCHEMA), lambda: read_table(spark, base, "schema_versions"),
                                 table, f"{work}/quarantine{attempt}", f"{work}/checkpoint{attempt}", {"availableNow": True})
        query.awaitTermination()
        spark.catalog.refreshTable(table)
        assert same_rows(spark_rows(spark.table(table).select(*TICK_COLUMNS)), want)
    # The other jobs on the table also take streamed rows.
    days = ticktable.partition_days(spark, table)
    assert tables.cluster_job(spark, table, work) == days
    assert same_rows(spark_rows(spark.table(table).select(*TICK_COLUMNS)), want)
    tables.reload_days_job(spark, read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions"), table, days[-1:], f"{work}/staged")
    ticktable.drop_days_before(spark, table, days[-1])
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == accepted(spark, base).where(F.col("day") == days[-1]).count()


def test_streamed_chart_equals_the_stored_one(spark):
    base = data_dir("sf0.01")
    got, want = (spark_rows(job(spark, base)) for job in (jobs.stream_dashboard_series, analytics.price_series))
    assert want and same_rows(got, want) and [r[:2] for r in got] == [r[:2] for r in want]


def test_unloaded_stretches(spark, monkeypatch):
    monkeypatch.setattr("tickwise.operators.monitoring.OFFSET_BLOCK", 7)
    base = data_dir("sf0.001")
    configure(spark)
    typed = RC.typed_records(read_table(spark, base, "topic_records"), read_table(spark, base, "schema_versions"))
    stored = {(r.product_id, r.sequence) for r in read_ticks(spark, base).select("product_id", "sequence").collect()}
    want, last = [], None
    for r in typed.where("reject_reason IS NULL AND sequence IS NOT NULL").orderBy("partition", "offset").select(
            "partition", "offset", "product_id", "sequence").collect():
        if (r.product_id, r.sequence) in stored:
            last = None
        elif last and last[0] == r.partition:
            last[2:] = [r.offset, last[3] + 1]
        else:
            last = [r.partition, r.offset, r.offset, 1]
            want.append(last)
    assert want and sorted(map(tuple, want)) == sorted(map(tuple, monitoring.find_unloaded(spark, base).collect()))


def test_a_stopped_load_goes_on_where_it_was(spark):
    configure(spark)
    base = data_dir("sf0.001")
    work, table, ticks = tables.table_copy(spark, base, "stopped", with_source=True)
    read_table(spark, base, "topic_records").repartitionByRange(5, "offset").write.parquet(f"{work}/landing")

    def load(trigger):
        return start_table_load(stream_topic(spark, f"{work}/landing", max_files_per_trigger=1), lambda: read_table(spark, base, "schema_versions"),
                                table, f"{work}/quarantine", f"{work}/checkpoint", trigger)

    stop_between_batches(load({"processingTime": "2 seconds"}), after=1)
    spark.catalog.refreshTable(table)
    want = ticks.count() + accepted(spark, base).count()
    assert ticks.count() < spark.table(table).count() < want
    load({"availableNow": True}).awaitTermination()
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == want


def test_a_load_that_never_rests_is_stopped_behind_the_batch_under_way():
    class Busy:  # a made-up load that ends a batch between any two looks at it
        isActive, status, batches, stopped = True, {"isTriggerActive": True}, 0, None

        @property
        def recentProgress(self):
            self.batches += 1
            return [{"batchId": i, "numInputRows": 10} for i in range(self.batches)]

        def stop(self):
            self.stopped = self.batches

    load = Busy()
    stop_between_batches(load, after=2, timeout_s=5)
    assert load.stopped == 3
