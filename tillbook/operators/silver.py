"""Silver tables: typed, renamed and rule-checked copies of the bronze tables.

Each table has a ``*_projection`` (every output column, no row removed) and a
``clean_*`` that applies the table's drop rules to it. The audit and the
quarantine evaluate the rules on the projection, so rule counts are taken
before any row is dropped. All functions are plain column expressions, so they
run unchanged on batch and streaming input and stay inside whole-stage codegen.
``counts`` takes up the rule counts while a table is written (see ``quality.enforce``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.bands import deal_size, inventory_status, is_current, product_segment
from tillbook.functions.numbers import long_product, to_int_truncated
from tillbook.functions.text import default, title_case
from tillbook.functions.timeparse import parse_sale_timestamp
from tillbook.operators import quality
from tillbook.operators.changes import END_AT, START_AT


def _stamp(at=None):
    return (F.current_timestamp() if at is None else F.lit(at).cast("timestamp"))


# ---------------------------------------------------------------- transactions

def transactions_projection(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales lines; ``keep`` carries extra bronze columns along."""
    quantity = to_int_truncated(F.col("quantity"))
    price = to_int_truncated(F.col("selling_price"))
    return bronze.select(
        "transaction_id", "opportunity_name", "product_id", "store_id",
        quantity.alias("quantity"), price.alias("selling_price"),
        long_product(quantity, price).alias("gross_amount"),
        to_int_truncated(F.col("discount_amount")).alias("discount_amount"),
        parse_sale_timestamp(F.col("transaction_timestamp")).alias("transaction_timestamp"),
        "payment_mode", "sales_channel", *keep,
    )


def clean_transactions(bronze: DataFrame, keep: tuple[str, ...] = (), counts: Observation | None = None) -> DataFrame:
    """Silver sales lines: typed amounts, parsed sale time, no NULL transaction id.
    Repeated lines stay; nothing is trimmed. ``keep`` carries bronze columns along."""
    return quality.enforce(transactions_projection(bronze, keep), quality.transactions_rules(), counts)


# ---------------------------------------------------------------- opportunity

def opportunity_projection(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("Id").alias("id"), F.col("IsDeleted").alias("is_deleted"),
        F.col("AccountId").alias("account_id"), F.col("Name").alias("name"),
        F.col("Description").alias("description"), F.col("StageName").alias("stage_name"),
        F.col("Amount").alias("amount"), deal_size(F.col("Amount")).alias("deal_size"),
        F.col("Probability").alias("probability"), F.col("CloseDate").alias("close_date"),
        F.col("Type").alias("type"), F.col("NextStep").alias("next_step"),
        F.col("LeadSource").alias("lead_source"), F.col("IsClosed").alias("is_closed"),
        F.col("IsWon").alias("is_won"), F.col("ForecastCategory").alias("forecast_category"),
        F.col("OwnerId").alias("owner_id"), F.col("CreatedDate").alias("created_date"),
        F.col("LastModifiedDate").alias("last_modified_date"),
    )


def clean_opportunities(bronze: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Silver deals: snake-case names and a deal-size band; deleted deals kept."""
    return quality.enforce(opportunity_projection(bronze), quality.opportunity_rules(), counts)


# ---------------------------------------------------------------- account

def account_projection(bronze_history: DataFrame, at=None) -> DataFrame:
    return bronze_history.select(
        F.col("Id").alias("id"), F.col("IsDeleted").alias("is_deleted"),
        F.upper(F.trim(F.col("Name"))).alias("customer_name"),
        F.col("Type").alias("type"), F.col("ParentId").alias("parent_id"),
        F.col("BillingStreet").alias("billing_street"), F.col("BillingCity").alias("billing_city"),
        F.col("BillingState").alias("billing_state"),
        F.col("BillingPostalCode").alias("billing_postal_code"),
        F.col("BillingCountry").alias("billing_country"),
        F.col("ShippingStreet").alias("shipping_street"), F.col("ShippingCity").alias("shipping_city"),
        F.col("ShippingState").alias("shipping_state"),
        F.col("ShippingPostalCode").alias("shipping_postal_code"),
        F.col("ShippingCountry").alias("shipping_country"),
        F.col("Phone").alias("phone"), F.col("Website").alias("website"),
        default(F.col("Industry"), "UNKNOWN").alias("industry"),
        F.col("AnnualRevenue").alias("annual_revenue"),
        F.col("NumberOfEmployees").alias("number_of_employees"),
        F.col("Description").alias("description"),
        is_current(F.col(END_AT)).alias("is_active"),
        _stamp(at).alias("silver_ingestion_time"),
    )


def clean_accounts(bronze_history: DataFrame, at=None, counts: Observation | None = None) -> DataFrame:
    """Silver accounts: one row per history version with a non-NULL id; the
    customer name trimmed and upper-cased, industry defaulted, current flag."""
    return quality.enforce(account_projection(bronze_history, at), quality.account_rules(), counts)


# ---------------------------------------------------------------- product

def product_projection(bronze_history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Business-active versions, cleaned; no drop rule applied, no load stamp."""
    price = F.col("unit_price")
    return bronze_history.filter(F.col("is_active")).select(
        "product_id",
        title_case(F.col("product_name")).alias("product_name"),
        title_case(F.col("category")).alias("category"),
        default(title_case(F.col("subcategory")), "Unknown").alias("subcategory"),
        default(title_case(F.col("brand")), "Unknown").alias("brand"),
        F.round(price, 2).cast("decimal(18,2)").alias("unit_price"),
        product_segment(price).alias("product_segment"),
        title_case(F.col("supplier_name")).alias("supplier_name"),
        is_current(F.col(END_AT)).alias("is_active"),
        "launch_date", "updated_at", START_AT, END_AT, *keep,
    )


def clean_products(bronze_history: DataFrame, at=None, counts: Observation | None = None) -> DataFrame:
    """Silver products: rules applied, whole-row duplicates removed, then the load
    time stamped (so the stamp cannot hide a duplicate)."""
    kept = quality.enforce(product_projection(bronze_history), quality.product_category_rules(), counts)
    return kept.dropDuplicates().withColumn("silver_ingestion_time", _stamp(at))


# ---------------------------------------------------------------- inventory

def inventory_projection(bronze: DataFrame, at=None, keep: tuple[str, ...] = ()) -> DataFrame:
    return bronze.select(
        "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
        inventory_status(F.col("stock_quantity"), F.col("reorder_level")).alias("inventory_status"),
        "warehouse_location", "last_stock_update",
        _stamp(at).alias("silver_ingestion_time"), *keep,
    )


def clean_inventory(bronze: DataFrame, at=None, counts: Observation | None = None) -> DataFrame:
    """Silver inventory: positions with a usable product, plus stock status."""
    return quality.enforce(inventory_projection(bronze, at), quality.inventory_rules(), counts)
