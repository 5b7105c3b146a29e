"""Stock reports over the inventory fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import bronze, quality, silver
from tillbook.operators.metrics import lookup_join
from tillbook.plans.warehouse import Warehouse


def low_stock(fact_inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Positions below their reorder level, with product details and the shortfall."""
    low = fact_inventory.filter(F.col("inventory_status") == "LOW_STOCK")
    joined = lookup_join(low, products, "product_id", "product_id", ["product_name", "category"],
                         "p", spread_by=("inventory_id",))
    return joined.select(
        "inventory_id", "product_id", F.col("p__product_name").alias("product_name"),
        F.col("p__category").alias("category"), "warehouse_location", "stock_quantity",
        "reorder_level", (F.col("reorder_level") - F.col("stock_quantity")).alias("shortfall"))


def status_summary(fact_inventory: DataFrame) -> DataFrame:
    return fact_inventory.groupBy("warehouse_location", "inventory_status").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("stock_quantity").cast("long")).alias("total_stock"))


def sell_through(transactions: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """Units sold against units on hand per product.

    Both sides are reduced to one row per product first (partial aggregation),
    so the full outer join only sees per-product totals.
    """
    sold = (transactions.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum(F.col("quantity").cast("long")).alias("_sold")))
    held = (fact_inventory.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum(F.col("stock_quantity").cast("long")).alias("_held")))
    both = sold.join(held, "product_id", "full_outer")
    units_sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("long")
    on_hand = F.coalesce(F.col("_held"), F.lit(0)).cast("long")
    return both.select(
        "product_id", units_sold.alias("units_sold"), on_hand.alias("units_on_hand"),
        F.try_divide(units_sold.cast("double"),
                     F.nullif(units_sold + on_hand, F.lit(0)).cast("double")).alias("sell_through"))


COVER_WINDOW_DAYS = 28


def cover_days(inventory: DataFrame, lines: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days of stock on hand per position at the recent daily sell rate.

    The rate is units sold of the position's product at its store over the
    ``window_days`` days ending at the latest sale date; only cleaned lines
    (silver lines carrying their load time) recorded no earlier than they
    happened count, so a future-dated entry
    error cannot move the window. Sales are reduced to one row per (product,
    store) before the join.
    """
    lines = lines.filter(F.col("transaction_timestamp") <= F.col("ingestion_timestamp")).select(
        "product_id", "store_id", "quantity", F.to_date("transaction_timestamp").alias("_day"))
    last_day = lines.agg(F.max("_day")).scalar()
    recent = lines.filter(F.col("_day") > F.date_sub(last_day, window_days))
    sold = recent.groupBy("product_id", "store_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units_last_window"))
    joined = inventory.join(sold, ["product_id", "store_id"], "left")
    units = F.coalesce(F.col("units_last_window"), F.lit(0)).cast("long")
    rate = units.cast("double") / F.lit(float(window_days))
    return joined.select(
        "inventory_id", "product_id", "store_id", "stock_quantity", units.alias("units_last_window"),
        rate.alias("daily_rate"),
        F.when(rate > 0, F.col("stock_quantity").cast("double") / rate).alias("cover_days"))


def inventory_cover_days(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return cover_days(w.silver_inventory, w.silver_lines)


def low_stock_alerts(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return low_stock(w.fact_inventory, w.dim_product)


def inventory_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return status_summary(Warehouse.of(spark, base).fact_inventory)


def sell_through_by_product(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return sell_through(w.silver_transactions, w.fact_inventory)


MONTH_ENDS = dt.date(2025, 1, 31), dt.date(2026, 12, 31)


def inventory_month_end(spark: SparkSession, base: str) -> DataFrame:
    """The state of every stock position at each month end, kept as a table of the warehouse.
    A position appears from its first month on; states without a usable product are left out."""
    def build(w: Warehouse) -> DataFrame:
        states = bronze.inventory_at_month_ends(w.raw("stock_changes"), *MONTH_ENDS)
        rows = silver.inventory_projection(states, keep=("month_end",))
        return quality.enforce(rows, quality.inventory_rules()).select(
            "month_end", "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level", "inventory_status",
            "warehouse_location", "last_stock_update")
    return Warehouse.of(spark, base).kept("inventory_month_end", build)
