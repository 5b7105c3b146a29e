"""How far reported revenue can be trusted: mistyped, repeated and doubly matched sale lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import normalise_name
from tillbook.operators import silver
from tillbook.operators.medians import exact_medians
from tillbook.plans.sales import BUSINESS_COLUMNS
from tillbook.plans.warehouse import Warehouse

# A line is suspect if it brings more than this many times its product's typical amount.
SUSPECT_FACTOR = 100


def typical_amounts(transactions: DataFrame) -> DataFrame:
    """The median amount of each product's sale lines, over lines that brought anything."""
    return exact_medians(transactions.filter(F.col("gross_amount") > 0), ["product_id"], "gross_amount", "typical_amount")


def with_typical_amount(transactions: DataFrame, typical: DataFrame) -> DataFrame:
    """Sale lines with their product's ``typical_amount``; lines without a product share one."""
    known = typical.select(F.col("product_id").alias("_product"), "typical_amount")
    return transactions.join(known, F.col("product_id").eqNullSafe(F.col("_product")), "left").drop("_product")


def is_suspect(factor: float = SUSPECT_FACTOR) -> Column:
    """Whether a line's amount is far beyond its product's ``typical_amount``."""
    return F.coalesce(F.col("gross_amount") > F.lit(factor) * F.col("typical_amount"), F.lit(False))


def stored_typical_amounts(w: Warehouse) -> DataFrame:
    return w.kept("typical_amounts", lambda w: typical_amounts(w.silver_transactions))


def suspect_sale_lines(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines whose amount is over a hundred times what their product usually brings."""
    w = Warehouse.of(spark, base)
    lines = with_typical_amount(w.silver_transactions, stored_typical_amounts(w))
    return lines.filter(is_suspect()).select(
        "transaction_id", "product_id", "store_id", "transaction_timestamp", "quantity", "selling_price",
        "gross_amount", "typical_amount")


def revenue_bridge(landed: DataFrame, opportunities: DataFrame, typical: DataFrame) -> DataFrame:
    """Split each month's reported revenue into what is counted twice and what remains.

    The sales fact holds a line once for each deal of its name. Of those rows all but one are
    ``double_matched_revenue``; of equal landed lines all but one are ``repeated_revenue``;
    lines with a suspect amount come next, and the rest is ``net_revenue``.

    Equal lines are counted first, then summed per month and deal name. So the join with the
    deals sees one row per name and month, however popular a name is, and the fact isn't built.
    """
    copies = landed.filter(F.col("transaction_id").isNotNull()).groupBy(*BUSINESS_COLUMNS).agg(F.count("*").alias("_copies"))
    lines = with_typical_amount(silver.transactions_projection(copies, keep=("_copies",)), typical)
    amount = F.coalesce(F.col("gross_amount"), F.lit(0))
    month = F.trunc(F.to_date("transaction_timestamp"), "month")
    sums = lines.groupBy(month.alias("sale_month"), normalise_name(F.col("opportunity_name")).alias("_name")).agg(
        F.sum(amount * F.col("_copies")).alias("_landed"),
        F.sum(amount * (F.col("_copies") - 1)).alias("_repeated"),
        F.sum(F.when(is_suspect(), amount).otherwise(0)).alias("_suspect"))
    deals = opportunities.groupBy(normalise_name(F.col("name")).alias("_name")).agg(F.count("*").alias("_deals"))
    matches = F.coalesce(F.col("_deals"), F.lit(1))
    parts = {"reported_revenue": F.col("_landed") * matches, "double_matched_revenue": F.col("_landed") * (matches - 1),
             "repeated_revenue": F.col("_repeated"), "suspect_revenue": F.col("_suspect"),
             "net_revenue": F.col("_landed") - F.col("_repeated") - F.col("_suspect")}
    return sums.join(deals, "_name", "left").groupBy("sale_month").agg(
        *[F.sum(part).cast("long").alias(name) for name, part in parts.items()])


def revenue_bridge_by_month(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return revenue_bridge(w.bronze_transactions, w.silver_opportunity, stored_typical_amounts(w))
