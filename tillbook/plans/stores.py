"""Store performance measured fairly: by days open, and against the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product
from tillbook.plans.warehouse import Warehouse

PERIOD = dt.date(2025, 1, 1), dt.date(2026, 12, 31)


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("long")


def revenue_by_store_day(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Revenue per store and day of sale from ``first`` to ``last``, both included."""
    day = F.col("transaction_date")
    return (fact.filter(day.between(F.lit(first), F.lit(last))).groupBy("store_id", "transaction_date")
            .agg(F.sum(long_product(F.col("selling_price"), F.col("quantity"))).alias("revenue")))


def sales_per_day_open(fact: DataFrame, stores: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Revenue per store and day open from ``first`` to ``last``; stores without sales included.

    Tills and online orders use a store's id before it opens. Such sales are reported
    on their own and don't count towards its revenue per day. A store without an opening date
    keeps all sales in ``revenue`` and has no number of days.
    """
    opened = F.greatest(F.col("opened_on"), F.lit(first))
    days_open = F.when(F.col("opened_on").isNotNull(), F.greatest(F.datediff(F.lit(last), opened) + 1, F.lit(0)))
    early = F.coalesce(F.col("transaction_date") < F.col("opened_on"), F.lit(False))
    joined = stores.select("store_id", "opened_on").join(revenue_by_store_day(fact, first, last), "store_id", "left")
    totals = joined.groupBy("store_id", "opened_on").agg(
        _total(F.when(~early, F.col("revenue"))).alias("revenue"),
        _total(F.when(early, F.col("revenue"))).alias("revenue_before_opening"))
    return totals.select(
        "store_id", "opened_on", days_open.cast("int").alias("days_open"), "revenue", "revenue_before_opening",
        F.try_divide(F.col("revenue").cast("double"), days_open.cast("double")).alias("revenue_per_day"))


def like_for_like(fact: DataFrame, stores: DataFrame, year: int) -> DataFrame:
    """Revenue per region and month of ``year`` against the same month a year before, over the
    stores that were already open when that earlier month began.

    Sales of both years are first summed per store and month, with those of the earlier year
    moved forward by twelve months, so that one join brings both to the store.
    """
    days = revenue_by_store_day(fact, dt.date(year - 1, 1, 1), dt.date(year, 12, 31))
    before = F.year("transaction_date") == year - 1
    month = F.trunc(F.when(before, F.add_months("transaction_date", 12)).otherwise(F.col("transaction_date")), "month")
    sold = days.groupBy("store_id", month.alias("sale_month")).agg(
        F.sum(F.when(~before, F.col("revenue"))).alias("_now"), F.sum(F.when(before, F.col("revenue"))).alias("_before"))
    months = F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1)), F.expr("interval 1 month"))
    compared = stores.select("store_id", "region", "opened_on", F.explode(months).alias("sale_month")).filter(
        F.col("opened_on") <= F.add_months("sale_month", -12))
    totals = compared.join(sold, ["store_id", "sale_month"], "left").groupBy("region", "sale_month").agg(
        F.count("*").alias("stores"), _total(F.col("_now")).alias("revenue"),
        _total(F.col("_before")).alias("revenue_year_before"))
    growth = F.try_divide(F.col("revenue").cast("double"), F.col("revenue_year_before").cast("double")) - 1
    return totals.withColumn("growth", growth)


def store_sales_per_day_open(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return sales_per_day_open(w.fact_sales, w.raw("stores"), *PERIOD)


def like_for_like_sales(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return like_for_like(w.fact_sales, w.raw("stores"), 2026)
