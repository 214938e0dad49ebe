"""Results do not depend on how the input is partitioned."""

import pytest

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import analytics as A
from tickwise.operators import quality, topk
from tickwise.sources.tables import read_table, read_ticks

OPERATORS = {
    "minute_stats": lambda t, g: A.minute_stats(t),
    "daily_product_summary": lambda t, g: A.daily_product_summary(t).drop("open", "close"),
    "latest_price": lambda t, g: topk.latest_price(t).drop("value"),
    "duplicate_report": lambda t, g: quality.duplicate_report(t),
    "sequence_gaps": lambda t, g: quality.sequence_gaps(t),
    "price_alerts": lambda t, g: quality.price_alerts(t, g),
    "data_quality_checks": lambda t, g: quality.data_quality_checks(t),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_for_any_partitioning(spark, name):
    base = data_dir("odd")
    ticks = read_ticks(spark, base)
    thresholds = read_table(spark, base, "gauge_thresholds")
    op = OPERATORS[name]
    results = [spark_rows(op(ticks.repartition(n), thresholds)) for n in (1, 3, 17)]
    assert same_rows(results[0], results[1]) and same_rows(results[0], results[2])
