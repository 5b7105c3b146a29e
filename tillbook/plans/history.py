"""Questions about change over time: feeds, cursor pulls, snapshots, price moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import bronze
from tillbook.operators.changes import END_AT, START_AT, change_feed, rows_since, with_neighbours
from tillbook.plans.warehouse import Warehouse

UTC = dt.timezone.utc
CHANGES_SINCE = dt.datetime(2026, 12, 1, tzinfo=UTC)
SNAPSHOT_AT = dt.datetime(2026, 1, 1, tzinfo=UTC)


def account_changes(extracts: DataFrame, before: int, after: int) -> DataFrame:
    """Row-level changes of the account table from the state after extract
    ``before`` to the state after extract ``after``."""
    state_b = bronze.latest_accounts(extracts.filter(F.col("extract_id") <= before))
    state_a = bronze.latest_accounts(extracts.filter(F.col("extract_id") <= after))
    return change_feed(state_b, state_a, ["Id"], after)


def inventory_changes_since(pulls: DataFrame, since: dt.datetime) -> DataFrame:
    """Positions whose current state changed at or after ``since``, with the new
    cursor. The newest state of a position is at or after ``since`` exactly when
    some delivered state is, so the cursor filter runs first and reaches the scan."""
    changed = bronze.inventory_latest(rows_since(pulls, "last_stock_update", since))
    return changed.withColumn("new_cursor", changed.agg(F.max("last_stock_update")).scalar())


def snapshot_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Each product's version valid at ``at``."""
    t = F.lit(at).cast("timestamp")
    valid = (F.col(START_AT) <= t) & (F.col(END_AT).isNull() | (F.col(END_AT) > t))
    return history.filter(valid).select(*bronze.PRODUCT_COLUMNS)


def price_changes(history: DataFrame) -> DataFrame:
    """One row per version whose price differs from the previous version's
    (NULL counts as a value)."""
    rows = with_neighbours(history.select("product_id", "updated_at", "unit_price", START_AT),
                           ["product_id"], START_AT, prev_cols=["unit_price", START_AT])
    changed = rows.filter(F.col(f"_prev_{START_AT}").isNotNull()
                          & ~F.col("_prev_unit_price").eqNullSafe(F.col("unit_price")))
    old, new = F.col("_prev_unit_price").cast("double"), F.col("unit_price").cast("double")
    pct = F.when(F.col("_prev_unit_price") != 0, (new - old) / old * F.lit(100.0))
    return changed.select("product_id", F.col("updated_at").alias("changed_at"),
                          F.col("_prev_unit_price").alias("old_price"),
                          F.col("unit_price").alias("new_price"), pct.alias("change_pct"))


def account_change_feed(spark: SparkSession, base: str, before: int = 12, after: int = 13) -> DataFrame:
    return account_changes(Warehouse.of(spark, base).raw("account_extracts"), before, after)


def extract_changes_since(spark: SparkSession, base: str, since: dt.datetime = CHANGES_SINCE) -> DataFrame:
    return inventory_changes_since(Warehouse.of(spark, base).raw("stock_changes"), since)


def catalog_snapshot_as_of(spark: SparkSession, base: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    return snapshot_as_of(Warehouse.of(spark, base).bronze_product_catalog, at)


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    return price_changes(Warehouse.of(spark, base).bronze_product_catalog)
