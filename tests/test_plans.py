"""Physical plans: pruning at the scan, hash aggregation, top-k limits, no Python in analytics."""

from tests.conftest import data_dir
from tickwise.functions.timeexpr import as_of_column
from tickwise.operators import analytics as A
from tickwise.operators import filters, topk
from tickwise.operators.records import typed_records
from tickwise.session import configure, new_work_dir
from tickwise.sources import ticktable
from tickwise.sources.tables import read_ticks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_read_prunes_days(spark):
    configure(spark)
    path = new_work_dir(spark, "plan_pruning")
    ticktable.write_partitioned(read_ticks(spark, data_dir("sf0.001")), path)
    table = spark.read.parquet(path)
    p = plan(filters.filter_trailing(table, as_of_column("2026-03-07 12:00:00"), "1 hour"))
    assert "PartitionFilters: [isnotnull(day" in p and "PushedFilters: [IsNotNull(time), GreaterThan(time" in p


def test_product_filter_and_columns_reach_the_scan(spark):
    p = plan(A.minute_stats(read_ticks(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [In(product_id" in p
    assert "ReadSchema: struct<time:timestamp,product_id:string,price:decimal(20,8)>" in p


def test_candles_use_hash_aggregation(spark):
    p = plan(A.ohlc_all_products(read_ticks(spark, data_dir("sf0.001"))))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_top_n_per_product_limits_before_shuffle(spark):
    p = plan(topk.latest_per_product(read_ticks(spark, data_dir("sf0.001")), 3))
    assert "WindowGroupLimit" in p


def test_newest_rows_take_ordered(spark):
    p = plan(topk.latest_quotes(read_ticks(spark, data_dir("sf0.001"))))
    assert "TakeOrderedAndProject" in p


def test_analytics_plans_have_no_python(spark):
    ticks = read_ticks(spark, data_dir("sf0.001"))
    for df in (A.minute_stats(ticks), A.ohlc_all_products(ticks), A.daily_product_summary(ticks),
               A.cross_rate_buckets(ticks), topk.latest_price(ticks)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_records_are_decoded_once_however_filtered(spark):
    records = spark.createDataFrame([(None, b"x", "t", 0, 1, None)], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    registry = spark.createDataFrame([(1, "{}")], "schema_id int, schema_json string")
    accepted = typed_records(records, registry).where("reject_reason IS NULL AND sequence IS NOT NULL").select("offset", "product_id", "sequence")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
