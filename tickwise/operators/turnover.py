"""Money moved per product, with every trade converted to dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.functions.timeexpr import utc_day
from tickwise.operators.ordered import with_latest
from tickwise.operators.trading import distinct_trades

HOME = "USD"


def currency_of(product: str) -> Column:
    """What a product is paid in: the text after its last ``-``; NULL without one."""
    return F.when(F.contains(F.col(product), F.lit("-")), F.substring_index(product, "-", -1))


def rate_products(currency: Column) -> dict[str, Column]:
    """The products whose prices lead from a currency to dollars: directly, or through bitcoin."""
    return {"direct": F.concat(currency, F.lit(f"-{HOME}")), "bitcoin": F.lit(f"BTC-{HOME}"), "foreign": F.concat(F.lit("BTC-"), currency)}


def dollar_rates(ticks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Dollars per unit of each ``wanted`` currency at its time, by the newest prices up to then.

    ``wanted`` holds distinct (``currency``, ``time``). Where the currency has no price in dollars
    so far, the price of bitcoin in dollars over that in the currency counts; NULL without these.
    """
    legs = lambda currency: F.explode(F.array(*[
        F.struct(F.lit(leg).alias("leg"), product.alias("product_id")) for leg, product in rate_products(currency).items()]))
    asked = wanted.select("currency", "time", legs(F.col("currency")).alias("asked")).select("currency", "time", "asked.*")
    # A handful of products lead to dollars; the ticks of all others are left out before any shuffle.
    currencies = ticks.select(currency_of("product_id").alias("currency")).distinct().where(F.col("currency") != HOME)
    leading = currencies.select(legs(F.col("currency")).alias("asked")).select("asked.product_id").distinct()
    prices = join_small(ticks.where("price > 0").select("product_id", "time", "sequence", "price"), leading, "product_id", "left_semi")
    found = with_latest(
        prices.unionByName(asked, allowMissingColumns=True), ["product_id"], F.unix_seconds("time"), lambda f: F.floor(f / F.lit(3600)),
        [F.col("time"), F.col("leg").asc_nulls_first(), F.col("sequence").asc_nulls_first(), F.col("price")], "price")
    price = lambda leg: F.max(F.when(F.col("leg") == leg, F.col("latest"))).cast("double")
    return found.where("leg IS NOT NULL").groupBy("currency", "time").agg(
        F.coalesce(price("direct"), price("bitcoin") / price("foreign")).alias("rate"))


def dollar_turnover(ticks: DataFrame) -> DataFrame:
    """Dollars traded per product and UTC day, and the product's share of the day's total.

    Redelivered trades count once. A trade is converted at the rate of its moment; those
    without a rate are counted as ``unconverted`` and add nothing to the turnover.
    """
    trades = distinct_trades(ticks).select(
        "product_id", "time", currency_of("product_id").alias("currency"),
        (F.col("price").cast("double") * F.col("last_size").cast("double")).alias("paid"))
    rates = dollar_rates(ticks, trades.where(F.col("currency") != HOME).select("currency", "time").distinct())
    rate = F.when(F.col("currency") == HOME, F.lit(1.0)).otherwise(F.col("rate"))
    days = trades.join(rates, ["currency", "time"], "left").withColumn("rate", rate).groupBy("product_id", utc_day("time").alias("day")).agg(
        F.count("*").alias("trades"), F.count_if(F.col("rate").isNull()).alias("unconverted"),
        F.sum(F.col("paid") * F.col("rate")).alias("turnover"))
    return days.withColumn("share", F.col("turnover") / F.sum("turnover").over(Window.partitionBy("day")))
