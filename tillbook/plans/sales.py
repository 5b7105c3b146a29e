"""Sales-line analytics: baskets, sketches, orphans, late and duplicate lines."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product
from tillbook.operators.asof import as_of_lookup
from tillbook.operators.basket import frequent_pairs
from tillbook.operators.changes import END_AT, START_AT
from tillbook.operators.gold import CALENDAR_END, CALENDAR_START
from tillbook.operators.metrics import lookup_join
from tillbook.plans.warehouse import Warehouse

BUSINESS_COLUMNS = ["transaction_id", "opportunity_name", "product_id", "store_id", "quantity",
                    "selling_price", "discount_amount", "transaction_timestamp", "payment_mode",
                    "sales_channel"]
LATE_AFTER = dt.timedelta(days=7)
#: So many groups of repeated lines are sent to all tasks; more are shuffled.
MOST_BROADCAST = 100_000


def value_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 of sale value per channel.

    Sale values are first summed per (sale, channel); the percentiles come from
    mergeable quantile summaries (rank error at most n / accuracy), so no group
    is ever sorted or collected whole.
    """
    sales = (transactions.filter(F.col("transaction_id").isNotNull() & F.col("gross_amount").isNotNull())
             .groupBy("transaction_id", "sales_channel").agg(F.sum("gross_amount").alias("_value")))
    q = F.percentile_approx("_value", [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("sales_channel").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("sales_channel", "sales", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def top_products(transactions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products by number of sale lines.

    Line counts are combined per task before the shuffle (one row per product
    and task), and the ranking is a distributed top-k, so the counts are exact
    at the cost of one aggregation pass.
    """
    counts = (transactions.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("approx_lines")))
    best = counts.orderBy(F.col("approx_lines").desc(), F.col("product_id")).limit(top)
    rank = Window.orderBy(F.col("approx_lines").desc(), F.col("product_id"))
    return best.select(F.row_number().over(rank).cast("int").alias("rank"), "product_id",
                       F.col("approx_lines").cast("long"))


def orphan_lines(fact: DataFrame, products: DataFrame, customers: DataFrame,
                 calendar: DataFrame) -> DataFrame:
    """Lines whose product, deal, customer or calendar date cannot be found."""
    rows = lookup_join(fact, products.select("product_id", F.lit(True).alias("found")),
                       "product_id", "product_id", ["found"], "p")
    rows = lookup_join(rows, customers.select("customer_id", F.lit(True).alias("found")),
                       "customer_id", "customer_id", ["found"], "c")
    days = F.broadcast(calendar.select(F.col("date_key").alias("_d"), F.lit(True).alias("k__found")))
    rows = rows.join(days, rows["transaction_date"] == days["_d"], "left")
    revenue = long_product(F.col("selling_price"), F.col("quantity"))
    reasons = {
        "no_product": F.col("p__found").isNull(),
        "no_deal": F.col("name").isNull(),
        "no_customer": F.col("name").isNotNull() & F.col("c__found").isNull(),
        "no_date": F.col("k__found").isNull(),
    }
    aggs = []
    for i, flag in enumerate(reasons.values()):
        aggs += [F.count_if(flag).alias(f"_l{i}"), F.sum(F.when(flag, revenue)).alias(f"_r{i}")]
    totals = rows.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("reason"), F.col(f"_l{i}").cast("long").alias("lines"),
                        F.col(f"_r{i}").cast("long").alias("total_revenue"))
               for i, name in enumerate(reasons)]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def late_lines(rows: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
               late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Per month of sale: lines, lines the calendar cannot place, and lines
    loaded more than ``late_after`` after the sale with their revenue.
    ``rows`` are silver lines carrying their ``ingestion_timestamp``."""
    day = F.to_date("transaction_timestamp")
    late = F.coalesce(F.col("ingestion_timestamp") > F.col("transaction_timestamp")
                      + F.make_dt_interval(F.lit(late_after.days)), F.lit(False))
    outside = day.isNull() | (day < F.lit(start)) | (day > F.lit(end))
    return rows.groupBy(F.trunc(day, "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(outside).alias("outside_calendar"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("gross_amount"))).cast("long").alias("late_revenue"))


def duplicate_lines(bronze: DataFrame) -> DataFrame:
    """Business-identical lines landed more than once, with copies and loads.

    All lines are shuffled once. The first and last load of a group tell how many
    there were, unless three or more copies have different ones. Only the lines of
    those groups are counted load by load.
    """
    time = F.col("ingestion_timestamp")
    groups = (bronze.groupBy(*BUSINESS_COLUMNS)
              .agg(F.count(F.lit(1)).alias("copies"), F.count(time).alias("_times"),
                   F.min(time).alias("_first"), F.max(time).alias("_last"))
              .filter(F.col("copies") > 1)).checkpoint()
    loads = (F.when(F.col("_times") == 0, 0).when(F.col("_first") == F.col("_last"), 1)
             .when(F.col("_times") == 2, 2).cast("long"))
    groups = groups.select(*BUSINESS_COLUMNS, "copies", loads.alias("loads"))
    unclear = groups.where("loads is null").select(*[F.col(c).alias(f"_{c}") for c in BUSINESS_COLUMNS])
    if unclear.count() <= MOST_BROADCAST:
        unclear = F.broadcast(unclear)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BUSINESS_COLUMNS])
    counted = bronze.join(unclear, same, "left_semi").groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(time).cast("long").alias("loads"))
    return groups.where("loads is not null").unionByName(counted)


def price_vs_catalog(transactions: DataFrame, product_history: DataFrame) -> DataFrame:
    """Selling price against the catalog price valid when each line was sold.

    Each line is matched to the product version whose validity interval holds
    the sale time (a point-in-time join on product_id), so a later price change
    never rewrites how an old sale compares. Per product: lines, lines with a
    priced version, lines sold below that price, and the average ratio of
    selling price to catalog price.
    """
    lines = transactions.filter(F.col("product_id").isNotNull() & F.col("selling_price").isNotNull())
    matched = as_of_lookup(lines, product_history, "product_id", "transaction_timestamp", "product_id",
                           START_AT, END_AT, ["unit_price"], "cat",
                           spread_by=("transaction_id", "store_id", "transaction_timestamp"))
    price = F.col("cat__unit_price")
    priced = price.isNotNull() & (price > 0)
    ratio = F.when(priced, F.col("selling_price").cast("double") / price.cast("double"))
    return matched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(priced).alias("matched_lines"),
        F.count_if(priced & (F.col("selling_price") < price)).alias("below_catalog_lines"),
        F.avg(ratio).alias("avg_price_ratio"))


def basket_sizes(transactions: DataFrame) -> DataFrame:
    """Per sales channel: sales, lines, and average lines, units and revenue per
    sale. Lines are first summed per (sale, channel), so each sale is one row
    whatever its size; the per-channel step then averages those rows."""
    per_sale = (transactions.filter(F.col("transaction_id").isNotNull())
                .groupBy("transaction_id", "sales_channel")
                .agg(F.count(F.lit(1)).alias("_lines"),
                     F.sum(F.col("quantity").cast("long")).alias("_units"),
                     F.sum("gross_amount").alias("_revenue")))
    return per_sale.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("_lines").cast("long").alias("lines"),
        F.avg("_lines").alias("avg_lines_per_sale"), F.avg("_units").alias("avg_units_per_sale"),
        F.avg("_revenue").alias("avg_revenue_per_sale"))


def basket_size_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return basket_sizes(Warehouse.of(spark, base).silver_transactions)


def frequent_product_pairs(spark: SparkSession, base: str, min_baskets: int = 20) -> DataFrame:
    return frequent_pairs(Warehouse.of(spark, base).silver_transactions, "transaction_id",
                          "product_id", min_baskets)


def approx_transaction_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return value_quantiles(Warehouse.of(spark, base).silver_transactions)


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    return top_products(Warehouse.of(spark, base).silver_transactions)


def orphan_sales_report(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return orphan_lines(w.fact_sales, w.dim_product, w.dim_customer, w.dim_calendar)


def late_sales_report(spark: SparkSession, base: str) -> DataFrame:
    return late_lines(Warehouse.of(spark, base).silver_lines)


def selling_price_vs_catalog(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return price_vs_catalog(w.silver_transactions, w.bronze_product_catalog)


def duplicate_transaction_lines(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_lines(Warehouse.of(spark, base).bronze_transactions)
