"""Gold star schema: two facts and three dimensions.

``fact_sales`` enriches each sale line with the CRM deal whose normalised name
matches its ``opportunity_name``. The deal table grows with the data, so the
rows of both sides meet by a shuffle once the deals are too many to broadcast. Most
lines name one of few deals, though (or ``Walk-in``). The most frequent names are
counted first, and their deals are broadcast to the lines, which stay where they
are; only lines with rarer names are shuffled. Lines without a name can never match;
instead of piling them into the one partition NULL hashes to, they get a join key that
no deal has, spread by a hash of the line. A stream cannot count its own names ahead, so it
is given those that are frequent among the files it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import normalise_name
from tillbook.operators.changes import latest_per_key

CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2028, 12, 31)

# Unmatched-name lines are spread over this many join keys.
NULL_KEY_SPREAD = 4096

#: So many of the most frequent deal names are joined without a shuffle of their lines.
FREQUENT_NAMES = 10_000


def _deal_side(opportunities: DataFrame) -> DataFrame:
    return (opportunities
            .select(F.lit(False).alias("_unnamed"), normalise_name(F.col("name")).alias("_key"),
                    "name", "stage_name", "owner_id", "amount",
                    F.col("account_id").alias("customer_id"))
            .filter(F.col("_key").isNotNull()))


def frequent_names(transactions: DataFrame) -> DataFrame:
    """The join keys of the deal names that most sale lines carry, in a number that does not grow with the lines."""
    names = transactions.select(F.lit(False).alias("_unnamed"), normalise_name(F.col("opportunity_name")).alias("_key"))
    return (names.where("_key is not null").groupBy("_unnamed", "_key").agg(F.count("*").alias("_n"))
            .orderBy(F.desc("_n"), "_key").limit(FREQUENT_NAMES).select("_unnamed", "_key"))


def enrich_with_deals(transactions: DataFrame, deals: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """Left join of sale lines to deal rows on the normalised name.

    A line matching k deals gives k rows; a line matching none gives one row
    with NULL deal columns. ``frequent`` are the ``frequent_names`` of streamed lines;
    without them, all lines of a name meet in one task.
    """
    key = normalise_name(F.col("opportunity_name"))
    spread = (F.abs(F.xxhash64(*[F.col(c) for c in transactions.columns])) % NULL_KEY_SPREAD)
    lines = transactions.select(
        "*", key.isNull().alias("_unnamed"),
        F.coalesce(key, spread.cast("string")).alias("_key"))
    by_name = ["_unnamed", "_key"]
    if frequent is None and not transactions.isStreaming:
        frequent = frequent_names(transactions)
    if frequent is None:
        joined = lines.join(deals, by_name, "left")
    else:
        frequent = F.broadcast(frequent)
        popular = F.broadcast(deals.join(frequent, by_name, "left_semi"))
        joined = (lines.join(frequent, by_name, "left_semi").join(popular, by_name, "left")
                  .unionByName(lines.join(frequent, by_name, "left_anti").join(deals, by_name, "left")))
    return joined.select(
        "transaction_id", "opportunity_name", "product_id", "store_id", "quantity",
        "selling_price", "discount_amount", "transaction_timestamp",
        F.to_date("transaction_timestamp").alias("transaction_date"),
        "payment_mode", "sales_channel", "name", "stage_name", "owner_id", "amount", "customer_id")


def fact_sales(transactions: DataFrame, opportunities: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """Sales fact: every matching deal, deleted deals included (a name shared by
    two deals doubles the line, as the CRM model does)."""
    return enrich_with_deals(transactions, _deal_side(opportunities), frequent)


def one_live_deal_per_name(opportunities: DataFrame) -> DataFrame:
    """The latest live (not deleted) deal of each normalised name, ties to the greater id,
    with that name as ``deal_name_key``. Reduced map-side per name before the shuffle."""
    live = opportunities.filter(F.col("is_deleted") == F.lit(False))
    keyed = live.withColumn("deal_name_key", normalise_name(F.col("name"))).filter(F.col("deal_name_key").isNotNull())
    return latest_per_key(keyed, ["deal_name_key"], [F.col("last_modified_date"), F.col("id")])


def latest_live_deals(opportunities: DataFrame) -> DataFrame:
    """The deal side of a sales fact that matches each line to at most one deal."""
    return _deal_side(one_live_deal_per_name(opportunities))


def fact_sales_latest_live_deal(transactions: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Sales fact matching each line to at most one deal, so revenue is not doubled."""
    return enrich_with_deals(transactions, latest_live_deals(opportunities))


def dim_customer(accounts: DataFrame) -> DataFrame:
    """Current, non-deleted account versions: one row per customer."""
    current = accounts.filter(F.col("is_active") & (F.col("is_deleted") == F.lit(False)))
    return current.select(
        F.col("id").alias("customer_id"), "customer_name", F.col("type").alias("customer_type"),
        F.col("billing_city").alias("customer_city"), F.col("billing_state").alias("customer_state"),
        F.col("billing_country").alias("customer_country"), "phone", "website", "industry",
        "annual_revenue", "number_of_employees", "description")


def dim_product(products: DataFrame) -> DataFrame:
    """Current product versions, without the history columns."""
    return products.filter(F.col("is_active")).select(
        "product_id", "product_name", "category", "subcategory", "brand", "product_segment",
        "unit_price", "supplier_name", "launch_date", "updated_at")


def dim_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with date attributes.

    Its size is the number of days in the range, known before it is built, so
    it is safe to broadcast into any join.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_key"))
    texts = {"day_name": "EEEE", "month_name": "MMMM", "year_month": "yyyy-MM", "year_quarter": "yyyy-'Q'q"}
    weekend = "weekday(date_key) >= 5"
    parts = {"year": "year(date_key)", "quarter": "quarter(date_key)", "month": "month(date_key)",
             "day": "day(date_key)", "week_of_year": "weekofyear(date_key)", "day_of_week": "dayofweek(date_key)",
             **{name: f'date_format(date_key, "{form}")' for name, form in texts.items()},
             "is_weekend": weekend, "is_weekday": f"not {weekend}",
             "date_string": "cast(date_key as string)", "date_timestamp": "unix_timestamp(date_key)"}
    return days.selectExpr("date_key", *[f"{how} as {name}" for name, how in parts.items()])


def fact_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory fact: silver inventory without the store and the load stamp."""
    return inventory.select("inventory_id", "product_id", "stock_quantity", "reorder_level",
                            "inventory_status", "warehouse_location", "last_stock_update")
