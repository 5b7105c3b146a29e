"""Bronze tables rebuilt from the landed source extracts.

* Opportunities: latest state per CRM ``Id`` from monthly full / incremental
  extracts (SCD type 1).
* Accounts: full version history per ``Id`` (SCD type 2), closing a version
  when a later full extract no longer holds the account.
* Product catalog: version history per ``product_id`` from cursor pulls on
  ``updated_at`` (SCD type 2; pulls cannot see hard deletes).
* Inventory: latest stock state per ``inventory_id`` from daily cursor pulls
  on ``last_stock_update`` (SCD type 1).

The functions take the extract DataFrames and return the bronze table; they
are idempotent (replaying an extract changes nothing) and give the same result
whether extracts are applied one by one or together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.changes import (
    END_AT, START_AT, close_missing_from_snapshots, history_from_versions,
    last_full_extract_filter, latest_per_key, sync_extract,
)

OPPORTUNITY_COLUMNS = [
    "Id", "IsDeleted", "AccountId", "Name", "Description", "StageName", "Amount",
    "Probability", "CloseDate", "Type", "NextStep", "LeadSource", "IsClosed", "IsWon",
    "ForecastCategory", "OwnerId", "CreatedDate", "LastModifiedDate",
]

ACCOUNT_COLUMNS = [
    "Id", "IsDeleted", "Name", "Type", "ParentId", "BillingStreet", "BillingCity",
    "BillingState", "BillingPostalCode", "BillingCountry", "ShippingStreet", "ShippingCity",
    "ShippingState", "ShippingPostalCode", "ShippingCountry", "Phone", "Website", "Industry",
    "AnnualRevenue", "NumberOfEmployees", "Description", "CreatedDate", "LastModifiedDate",
]

PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "brand", "unit_price",
    "supplier_name", "launch_date", "is_active", "updated_at",
]

INVENTORY_COLUMNS = [
    "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
    "warehouse_location", "last_stock_update",
]

# Version order of a CRM record: last-modified time, then the later extract.
CRM_VERSION_ORDER = ("LastModifiedDate", "extract_id")
# Tie rules of a stock state: newest update, later pull, then the greater
# product, store and quantity (NULL lowest).
INVENTORY_ORDER = ("last_stock_update", "extract_id", "product_id", "store_id", "stock_quantity")


def sync_opportunities(extracts: DataFrame) -> DataFrame:
    """Latest-state opportunity table after applying every extract in order.

    Net effect of "a full extract replaces, an incremental one upserts": rows
    from the greatest full extract onwards, newest version per non-NULL Id.
    """
    rows = extracts.filter(F.col("Id").isNotNull() & last_full_extract_filter(extracts))
    latest = latest_per_key(rows.select(*OPPORTUNITY_COLUMNS, "extract_id"), ["Id"],
                            [F.col(c) for c in CRM_VERSION_ORDER])
    return latest.select(*OPPORTUNITY_COLUMNS)


def apply_opportunity_extract(current: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Apply one extract (all rows share an ``extract_mode``) to a current table
    that carries ``extract_id`` alongside the CRM columns."""
    mode = extract.select("extract_mode").limit(1).collect()
    full = bool(mode) and mode[0][0] == "full"
    batch = extract.filter(F.col("Id").isNotNull()).select(*OPPORTUNITY_COLUMNS, "extract_id")
    return sync_extract(current, batch, ["Id"], [F.col(c) for c in CRM_VERSION_ORDER], full)


def account_history(extracts: DataFrame) -> DataFrame:
    """Account history, one row per kept version, valid over [__START_AT, __END_AT).

    A version is one (Id, LastModifiedDate); copies collapse to the latest
    extract. A version identical to the previous one in every CRM column but
    LastModifiedDate adds no row. The open version is closed at the first later
    full extract that lacks the account.
    """
    rows = extracts.filter(F.col("Id").isNotNull())
    compare = [c for c in ACCOUNT_COLUMNS if c != "LastModifiedDate"]
    history = history_from_versions(rows.select(*ACCOUNT_COLUMNS, "extract_id"), ["Id"],
                                    "LastModifiedDate", compare=compare,
                                    collapse_order=[F.col("extract_id")])
    history = history.select(*ACCOUNT_COLUMNS, START_AT, END_AT)
    full = extracts.filter(F.col("extract_mode") == "full")
    return close_missing_from_snapshots(
        history, full.filter(F.col("Id").isNotNull()).select("Id", "extract_id"),
        full.select("extract_id", "extracted_at"), key="Id", snapshot_id="extract_id",
        snapshot_time="extracted_at")


def latest_accounts(extracts: DataFrame) -> DataFrame:
    """Account state after the extracts given: rows from the last full extract on,
    newest version per non-NULL Id (the same rule as opportunities)."""
    rows = extracts.filter(F.col("Id").isNotNull() & last_full_extract_filter(extracts))
    latest = latest_per_key(rows.select(*ACCOUNT_COLUMNS, "extract_id"), ["Id"],
                            [F.col(c) for c in CRM_VERSION_ORDER])
    return latest.select(*ACCOUNT_COLUMNS)


def product_history(pulls: DataFrame) -> DataFrame:
    """Product catalog history from cursor pulls: one row per (product_id,
    updated_at), copies collapsing to the latest pull; each version ends where
    the product's next version starts."""
    history = history_from_versions(pulls.select(*PRODUCT_COLUMNS, "extract_id"),
                                    ["product_id"], "updated_at",
                                    collapse_order=[F.col("extract_id")])
    return history.select(*PRODUCT_COLUMNS, START_AT, END_AT)


def inventory_latest(pulls: DataFrame) -> DataFrame:
    """Latest stock state per non-NULL inventory_id (a blank id is a key too)."""
    rows = pulls.filter(F.col("inventory_id").isNotNull()).select(*INVENTORY_COLUMNS, "extract_id")
    latest = latest_per_key(rows, ["inventory_id"], [F.col(c) for c in INVENTORY_ORDER])
    return latest.select(*INVENTORY_COLUMNS)


def inventory_at_month_ends(pulls: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The latest state per inventory_id at each month end from ``first`` to ``last`` (both
    month ends), as ``month_end`` and the inventory columns.

    Only the last state of each position and month is kept, and carried forward to the
    month before the position's next one.
    """
    month = F.greatest(F.last_day("last_stock_update"), F.lit(first))
    rows = pulls.where(F.col("inventory_id").isNotNull()).select(*INVENTORY_COLUMNS, "extract_id", month.alias("_month"))
    kept = latest_per_key(rows.where(F.col("_month") <= F.lit(last)), ["inventory_id", "_month"],
                          [F.col(c) for c in INVENTORY_ORDER])
    # One row per month and position.
    following = F.lead("_month").over(Window.partitionBy("inventory_id").orderBy("_month"))
    until = F.coalesce(F.add_months(F.trunc(following, "month"), -1), F.trunc(F.lit(last), "month"))
    starts = F.sequence(F.trunc("_month", "month"), F.col("_until"), F.expr("interval 1 month"))
    return kept.withColumn("_until", until).withColumn("_month", F.explode(starts)).select(F.last_day("_month").alias("month_end"), *INVENTORY_COLUMNS)


def upsert_inventory(current: DataFrame | None, pull: DataFrame) -> DataFrame:
    """Apply one stock pull to a current table carrying ``extract_id``."""
    batch = pull.filter(F.col("inventory_id").isNotNull()).select(*INVENTORY_COLUMNS, "extract_id")
    return sync_extract(current, batch, ["inventory_id"], [F.col(c) for c in INVENTORY_ORDER],
                        full=False)
