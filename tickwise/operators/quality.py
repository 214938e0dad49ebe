"""Data-quality views of the tick table: duplicates, sequence gaps, rule checks, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.bands import band_of, band_table
from tickwise.functions.joins import join_small
from tickwise.functions.timeexpr import utc_day
from tickwise.operators.ordered import with_previous
from tickwise.schemas import TICK_COLUMNS, TICKER_TYPE

# Width of the fine and coarse sequence buckets: at most 2^20 distinct values each.
_SEQ_FINE_BITS = 20
_SEQ_COARSE_BITS = 20


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per (product_id, sequence), the one with the smallest time.

    Rows with a NULL sequence are all kept. ``row_number() == 1`` plans with a window
    group limit, so duplicates are cut on the map side before the shuffle.
    """
    cols = list(TICK_COLUMNS)
    keyed = ticks.where(F.col("sequence").isNotNull())
    w = Window.partitionBy("product_id", "sequence").orderBy(F.col("time").asc())
    kept = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)
    return kept.unionByName(ticks.where(F.col("sequence").isNull()).select(*cols))


def duplicate_report(ticks: DataFrame) -> DataFrame:
    """Per product: rows, extra rows by (product, sequence) key and by full content, and
    sequences whose copies disagree.

    Two pre-aggregations (distinct full rows, then per sequence) shrink the data before
    the per-product totals; no step holds a whole product on one task.
    """
    cols = list(TICK_COLUMNS)
    full = ticks.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_seq = full.groupBy("product_id", "sequence").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    keyed = F.col("sequence").isNotNull()
    return per_seq.groupBy("product_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(keyed, F.col("_rows") - 1)), F.lit(0)).cast("bigint").alias("keyed_extra"),
        (F.sum("_rows") - F.sum("_variants")).cast("bigint").alias("exact_extra"),
        F.count(F.when(keyed & (F.col("_variants") > 1), F.lit(1))).alias("conflicting"),
    )


def sequence_gaps(ticks: DataFrame) -> DataFrame:
    """Missing runs of feed sequence numbers per product.

    Distinct non-NULL sequences are compared with their predecessor; a step above one is
    a gap of ``before - after - 1`` numbers.
    """
    seqs = ticks.where(F.col("sequence").isNotNull()).select("product_id", "sequence").distinct()
    fine = F.shiftright(F.col("sequence"), _SEQ_FINE_BITS)
    prev = with_previous(
        seqs, ["product_id"], fine, lambda f: F.shiftright(f, _SEQ_COARSE_BITS),
        [F.col("sequence")], "sequence", "after_sequence",
    )
    return (
        prev.where(F.col("after_sequence").isNotNull() & (F.col("sequence") - F.col("after_sequence") > 1))
        .select(
            "product_id", "after_sequence", F.col("sequence").alias("before_sequence"),
            (F.col("sequence") - F.col("after_sequence") - 1).alias("missing"),
        )
    )


def data_quality_checks(ticks: DataFrame) -> DataFrame:
    """Rule violations per product and UTC day, counted in one aggregation."""
    price = F.col("price")
    ranged = price.isNotNull() & F.col("low_24h").isNotNull() & F.col("high_24h").isNotNull()
    return ticks.groupBy("product_id", utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when((F.col("type") == TICKER_TYPE) & price.isNull(), 1)).alias("null_price"),
        F.count(F.when(price == 0, 1)).alias("zero_price"),
        F.count(F.when(F.col("best_bid") > F.col("best_ask"), 1)).alias("crossed_book"),
        F.count(F.when(ranged & ((price < F.col("low_24h")) | (price > F.col("high_24h"))), 1)).alias("outside_range"),
        F.count(F.when(F.col("sequence").isNull(), 1)).alias("null_sequence"),
    )


def price_alerts(ticks: DataFrame, thresholds: DataFrame) -> DataFrame:
    """An alert per priced row of a gauge product whose band differs from the previous row's.

    Rows are ordered by time then sequence (NULL first); price breaks remaining ties, so
    tied rows that could alert differently are ordered the same way every time.
    """
    bands = band_table(thresholds)
    rows = join_small(ticks.where(F.col("price").isNotNull()), bands, "product_id", "inner").select(
        "product_id", "time", "sequence", "price", band_of(F.col("price"), F.col("_bands")).alias("band")
    )
    fine = F.unix_seconds(F.col("time"))
    prev = with_previous(
        rows, ["product_id"], fine, lambda f: F.floor(f / F.lit(3600)),
        [F.col("time").asc(), F.col("sequence").asc_nulls_first(), F.col("price").asc()],
        "band", "from_band",
    )
    return prev.where(F.col("from_band").isNotNull() & (F.col("from_band") != F.col("band"))).select(
        "product_id", "time", "sequence", "price", "from_band", F.col("band").alias("to_band")
    )
