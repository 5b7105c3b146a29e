"""What to order for each store: stock on hand against the demand of the coming four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.revenue_checks import is_suspect, stored_typical_amounts, with_typical_amount
from tillbook.plans.warehouse import Warehouse

HORIZON_DAYS = 28
# 13 times four weeks, so that every weekday and season counts once.
YEAR_DAYS = 13 * HORIZON_DAYS


def _units(first: dt.date, days: int) -> Column:
    """Units sold in the ``days`` days from ``first`` on."""
    within = F.col("_day").between(F.lit(first), F.lit(first + dt.timedelta(days - 1)))
    return F.coalesce(F.sum(F.when(within, F.col("quantity"))), F.lit(0))


def _season(sold: DataFrame, start: dt.date) -> Column:
    """How the four weeks from ``start`` on compare with average ones: units sold a year before
    them, relative to the year around that time. One year is thin evidence, so half of
    the difference counts; 1 where there were no sales."""
    then = start - dt.timedelta(YEAR_DAYS)
    around = then - dt.timedelta(YEAR_DAYS // 2 - HORIZON_DAYS // 2)
    usual = _units(around, YEAR_DAYS) * HORIZON_DAYS / YEAR_DAYS
    factor = F.when(usual > 0, (F.greatest(_units(then, HORIZON_DAYS), F.lit(0)) / usual + 1) / 2).otherwise(F.lit(1.0))
    return sold.agg(factor.cast("double")).scalar()


def expected_units(sold: DataFrame, places: DataFrame, start: dt.date, name: str) -> DataFrame:
    """``places`` (product_id, store_id) with the units expected to sell in the four weeks from
    ``start`` on, learned from the sales before it only.

    Most products sell rarely at a single store, so its own last year is a poor guide. The
    estimate is the mean of that and of what the product's sales everywhere and the store's
    share of all sales suggest, times the season.
    """
    year = _units(start - dt.timedelta(YEAR_DAYS), YEAR_DAYS)
    here = sold.groupBy("product_id", "store_id").agg(year.alias("_here"))
    product = here.groupBy("product_id").agg(F.sum("_here").alias("_product"))
    store = here.groupBy("store_id").agg(F.sum("_here").alias("_store"))
    everywhere = here.agg(F.sum("_here").cast("double")).scalar()
    known = (places.join(here, ["product_id", "store_id"], "left").join(product, "product_id", "left")
             .join(store, "store_id", "left").na.fill(0, ["_here", "_product", "_store"]))
    share = F.when(everywhere > 0, F.col("_product") * F.col("_store").cast("double") / everywhere).otherwise(0.0)
    units = _season(sold, start) * (F.col("_here") + share) / 2 * HORIZON_DAYS / YEAR_DAYS
    return known.select(*places.columns, F.greatest(units, F.lit(0.0)).alias(name))


def order_proposals(inventory: DataFrame, sold: DataFrame, start: dt.date) -> DataFrame:
    """Units to order per product and store, so that stock covers the reorder level and the
    demand expected in the four weeks from ``start`` on. ``backtest_units`` is what the same
    estimate gave for the four weeks before, for comparison with what was sold then."""
    stock = inventory.filter(F.col("store_id").isNotNull()).groupBy("product_id", "store_id").agg(
        *[F.coalesce(F.sum(source), F.lit(0)).cast("long").alias(name)
          for source, name in (("stock_quantity", "stock_on_hand"), ("reorder_level", "reorder_level"))])
    ahead = expected_units(sold, stock, start, "expected_units")
    both = expected_units(sold, ahead, start - dt.timedelta(HORIZON_DAYS), "backtest_units")
    needed = F.ceil(F.col("reorder_level") + F.col("expected_units")) - F.col("stock_on_hand")
    return both.select("product_id", "store_id", "stock_on_hand", "reorder_level", "expected_units",
                       F.greatest(needed, F.lit(0)).cast("long").alias("order_quantity"), "backtest_units")


def replenishment_plan(spark: SparkSession, base: str) -> DataFrame:
    """Orders for January 2027. Lines with a suspect amount don't count as demand."""
    def units_per_day(w: Warehouse) -> DataFrame:
        lines = with_typical_amount(w.silver_transactions, stored_typical_amounts(w)).filter(~is_suspect())
        return lines.groupBy("product_id", "store_id", F.to_date("transaction_timestamp").alias("_day")).agg(
            F.sum(F.col("quantity").cast("long")).alias("quantity"))
    w = Warehouse.of(spark, base)
    return order_proposals(w.silver_inventory, w.kept("units_per_day", units_per_day), dt.date(2027, 1, 1))
