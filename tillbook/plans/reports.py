"""Report queries over the sales star.

The first sixteen are the dashboard tiles; the rest slice the same metric
model by other dimensions. Each takes a session and the folder of landed
tables and returns a lazy DataFrame; all of them are one aggregation over the
fact joined to just the dimensions they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.metrics import MEASURES, metrics, metrics_by_each, star_rows
from tillbook.plans.warehouse import Warehouse


def _m(spark: SparkSession, base: str, dims=(), measures=("total_revenue",), names=None) -> DataFrame:
    return metrics(Warehouse.of(spark, base).star, dims, measures, names)


# ------------------------------------------------------------ dashboard tiles

#: The tiles of the sales dashboard: the dimension each groups by (none for counters) and its measures.
TILES: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "total_revenue_counter": (None, ("total_revenue",)),
    "transaction_count_counter": (None, ("transaction_count",)),
    "unique_customers_counter": (None, ("unique_customers",)),
    "avg_transaction_value_counter": (None, ("avg_transaction_value",)),
    "total_quantity_counter": (None, ("total_quantity",)),
    "total_discount_counter": (None, ("total_discount",)),
    "revenue_trend": ("calendar_month", ("total_revenue",)),
    "transactions_by_month": ("year_month", ("transaction_count",)),
    "revenue_by_category": ("product_category", ("total_revenue",)),
    "revenue_by_channel": ("sales_channel", ("total_revenue",)),
    "top_brands": ("brand", ("total_revenue",)),
    "customer_type_analysis": ("customer_type", ("total_revenue",)),
    "payment_mode_analysis": ("payment_mode", ("total_revenue",)),
    "industry_analysis": ("industry", ("total_revenue",)),
    "country_analysis": ("billing_country", ("total_revenue",)),
    "geographic_table": ("billing_state", ("total_revenue", "transaction_count", "unique_customers")),
}


def _tile(spark: SparkSession, base: str, name: str, **names: str) -> DataFrame:
    dimension, measures = TILES[name]
    return _m(spark, base, (dimension,) if dimension else (), measures, names)


def total_revenue_counter(spark: SparkSession, base: str) -> DataFrame:
    """Total revenue (selling price times quantity) over all sales lines."""
    return _tile(spark, base, "total_revenue_counter")


def transaction_count_counter(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct sales."""
    return _tile(spark, base, "transaction_count_counter")


def unique_customers_counter(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct customers with sales."""
    return _tile(spark, base, "unique_customers_counter")


def avg_transaction_value_counter(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per distinct sale."""
    return _tile(spark, base, "avg_transaction_value_counter")


def revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar month (first instant of the month); sales outside
    the calendar share one NULL month."""
    return _tile(spark, base, "revenue_trend", calendar_month="month")


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per product category."""
    return _tile(spark, base, "revenue_by_category")


def revenue_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per sales channel."""
    return _tile(spark, base, "revenue_by_channel")


def top_brands(spark: SparkSession, base: str, top: int | None = None) -> DataFrame:
    """Revenue per brand; by default every brand with sales, unranked. With
    ``top=n``, the n brands with the most revenue (ties by brand name), found
    by a distributed top-k."""
    brands = _tile(spark, base, "top_brands")
    if top is None:
        return brands
    return brands.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("brand")).limit(top)


def customer_type_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per customer type."""
    return _tile(spark, base, "customer_type_analysis")


def payment_mode_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per payment mode as recorded."""
    return _tile(spark, base, "payment_mode_analysis")


def geographic_table(spark: SparkSession, base: str, top: int | None = None) -> DataFrame:
    """Revenue, distinct sales and distinct customers per billing state; all
    states (and the NULL group of sales without a customer) by default, or with
    ``top=n`` the n named states with the most revenue (ties by state name)."""
    states = _tile(spark, base, "geographic_table")
    if top is None:
        return states
    return states.filter(F.col("billing_state").isNotNull()).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("billing_state")).limit(top)


def industry_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per customer industry."""
    return _tile(spark, base, "industry_analysis")


def total_quantity_counter(spark: SparkSession, base: str) -> DataFrame:
    """Total units sold."""
    return _tile(spark, base, "total_quantity_counter")


def total_discount_counter(spark: SparkSession, base: str) -> DataFrame:
    """Total discount given."""
    return _tile(spark, base, "total_discount_counter")


def country_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per billing country."""
    return _tile(spark, base, "country_analysis")


def transactions_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sales per calendar year-month."""
    return _tile(spark, base, "transactions_by_month")


# ------------------------------------------------------------ other slices

def revenue_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct sales per calendar day."""
    return _m(spark, base, ("transaction_date",), ("total_revenue", "transaction_count"))


def revenue_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, discount and units per calendar year."""
    return _m(spark, base, ("year",), ("total_revenue", "total_discount", "total_quantity"))


def revenue_by_month_of_year(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per month number across years, for seasonality."""
    return _m(spark, base, ("month",))


def revenue_by_opportunity_stage(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct sales per stage of the matched deal."""
    return _m(spark, base, ("opportunity_stage",), ("total_revenue", "transaction_count"))


def revenue_by_owner(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct sales per owner of the matched deal."""
    return _m(spark, base, ("owner_id",), ("total_revenue", "transaction_count"))


def revenue_by_customer_name(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and distinct sales per customer name."""
    return _m(spark, base, ("customer_name",), ("total_revenue", "transaction_count"))


def revenue_by_billing_city(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per billing city as recorded."""
    return _m(spark, base, ("billing_city",))


def revenue_by_product_segment(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, units and distinct sales per product price segment."""
    return _m(spark, base, ("product_segment",),
              ("total_revenue", "total_quantity", "transaction_count"))


def revenue_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Store performance: revenue, units, distinct sales and distinct customers per store."""
    return _m(spark, base, ("store_id",),
              ("total_revenue", "total_quantity", "transaction_count", "unique_customers"))


def revenue_by_store_month(spark: SparkSession, base: str) -> DataFrame:
    """Per store and month of the sale's own date (not limited to the calendar)."""
    fact = Warehouse.of(spark, base).fact_sales
    return fact.groupBy(
        "store_id", F.trunc("transaction_date", "month").alias("sale_month")).agg(
        *[MEASURES[m]().alias(m) for m in ("total_revenue", "total_quantity", "transaction_count")])


def discount_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Discount relative to revenue per product category."""
    by_cat = _m(spark, base, ("product_category",), ("total_revenue", "total_discount"))
    return by_cat.withColumn(
        "discount_rate",
        F.try_divide(F.col("total_discount").cast("double"),
                     F.nullif(F.col("total_revenue"), F.lit(0)).cast("double")))


def monthly_revenue_growth(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month growth. Each month's total is given to itself and to the
    following month, so a month without sales leaves the next one without a
    previous value and the sales are read once."""
    trend = revenue_trend(spark, base).filter(F.col("month").isNotNull())
    revenue, none = F.col("total_revenue"), F.lit(None).cast("long")
    both = F.array(
        F.struct("month", F.lit(True).alias("own"), revenue.alias("total"), none.alias("prev")),
        F.struct(F.add_months("month", 1).cast("timestamp").alias("month"), F.lit(False).alias("own"),
                 none.alias("total"), revenue.alias("prev")))
    joined = trend.select(F.inline(both)).groupBy("month").agg(
        F.max("own").alias("own"), F.max("total").alias("total_revenue"), F.max("prev").alias("prev_revenue")).where("own")
    growth = F.try_divide(
        (F.col("total_revenue") - F.col("prev_revenue")).cast("double") * F.lit(100.0),
        F.nullif(F.col("prev_revenue"), F.lit(0)).cast("double"))
    return joined.select("month", "total_revenue", "prev_revenue", growth.alias("growth_pct"))


def cumulative_revenue_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue with its year-to-date running total (a window per year)."""
    daily = _m(spark, base, ("transaction_date",)).filter(F.col("transaction_date").isNotNull())
    ytd = Window.partitionBy(F.year("transaction_date")).orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("transaction_date", "total_revenue",
                        F.sum("total_revenue").over(ytd).cast("long").alias("ytd_revenue"))


def revenue_rollup_year_month_category(spark: SparkSession, base: str) -> DataFrame:
    """(year, month, category), (year, month), (year) and the grand total in one
    rollup; grouping_level 0..3 tells the levels apart from data NULLs. Revenue
    adds up, so the rollup runs over the finest level's totals, not over sales."""
    finest = _m(spark, base, ("year", "month", "product_category"))
    rolled = finest.rollup("year", "month", "product_category").agg(
        F.sum("total_revenue").cast("long").alias("total_revenue"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select("year", "month", "product_category", level.cast("int").alias("grouping_level"),
                         "total_revenue")


def top_states(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` billing states by revenue (ties by state name): a distributed
    top-k over the per-state result, then a rank over those few rows."""
    states = geographic_table(spark, base).filter(F.col("billing_state").isNotNull())
    best = states.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("billing_state")).limit(top)
    rank = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("billing_state"))
    return best.select(F.row_number().over(rank).cast("int").alias("rank"), "billing_state",
                       "total_revenue", "transaction_count", "unique_customers")


def metrics_all_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """All six measures for every value of each of the fifteen model dimensions."""
    return metrics_by_each(Warehouse.of(spark, base).star)


def approx_unique_customers_by_month(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers per year-month from HyperLogLog sketches.

    Sketches are built per task and merged, so memory per group is fixed
    (2^lg_config_k registers) however many customers there are; small groups
    are kept as exact coupon lists by the sketch and come out exact.
    """
    rows = star_rows(Warehouse.of(spark, base).star, ("year_month",))
    return rows.groupBy(F.col("calendar__year_month").alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_config_k))
        .cast("long").alias("approx_customers"))
