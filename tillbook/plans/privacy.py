"""Erasing the contact data of deleted customers from all stored tables.

An account that the CRM has deleted keeps what revenue reports need: its id, type,
state, country, industry and figures. Names, addresses and other contact data are set
to NULL in every stored table and version. The ids are kept, and the daily job
applies them to each new history, since the CRM's extracts still hold the old values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import bronze, gold, silver
from tillbook.operators.changes import END_AT
from tillbook.session import warehouse_root
from tillbook.sources.tables import delete_superseded, is_published, publish, read_published, read_table, stored_state

ERASED = "privacy.erased_accounts"

#: Per stored table, the column that names the account and those that hold contact data.
CONTACT_DATA = {
    "bronze.account": ("Id", ["Name", "BillingStreet", "BillingCity", "BillingPostalCode", "ShippingStreet", "ShippingCity",
                              "ShippingPostalCode", "Phone", "Website", "Description"]),
    "silver.account": ("id", ["customer_name", "billing_street", "billing_city", "billing_postal_code", "shipping_street",
                              "shipping_city", "shipping_postal_code", "phone", "website", "description"]),
    "gold.dim_customer": ("customer_id", ["customer_name", "customer_city", "phone", "website", "description"]),
}


def deleted_accounts(history: DataFrame) -> DataFrame:
    """Ids without a current version, or whose current version is marked as deleted."""
    live = F.col(END_AT).isNull() & ~F.coalesce("IsDeleted", F.lit(False))
    return history.groupBy("Id").agg(F.bool_or(live).alias("live")).where("not live").select(F.col("Id").alias("account"))


def without_contact_data(rows: DataFrame, accounts: DataFrame, table: str) -> DataFrame:
    """``rows`` of a table with the contact data of ``accounts`` set to NULL; all else is unchanged."""
    key, columns = CONTACT_DATA[table]
    joined = rows.join(accounts, F.col(key) == F.col("account"), "left")
    return joined.select(*[F.when(F.col("account").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def erased_before(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{ERASED}"
    return read_published(spark, path) if is_published(spark, path) else spark.createDataFrame([], "account string")


def account_history(extracts: DataFrame, root: str) -> DataFrame:
    """The account history as it may be stored below ``root``: without what was erased there."""
    return without_contact_data(bronze.account_history(extracts), erased_before(extracts.sparkSession, root), "bronze.account")


def erase_stored_contact_data(spark: SparkSession, root: str) -> list[str]:
    """Erase the contact data of deleted accounts from the daily job's tables below ``root``.

    The ids are stored first, so that a job stopped midway is made good by the next
    run. Versions that this process wrote are deleted; the paths of older ones, which
    still hold the data, are returned, and whoever looks after the storage deletes them.
    """
    history = read_published(spark, f"{root}/bronze.account")
    publish(deleted_accounts(history).union(erased_before(spark, root)).distinct(), f"{root}/{ERASED}")
    accounts, left = erased_before(spark, root), []
    for table in CONTACT_DATA:
        path = f"{root}/{table}"
        if is_published(spark, path):
            publish(without_contact_data(read_published(spark, path), accounts, table), path, state=stored_state(spark, path))
            left += delete_superseded(spark, path)
    return left


def erase_deleted_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Bring the stored account tables up to date and erase the contact data of deleted
    accounts from them; returns the account history that is left."""
    root = f"{warehouse_root(spark, base)}/accounts"
    publish(account_history(read_table(spark, base, "account_extracts"), root), f"{root}/bronze.account")
    publish(silver.clean_accounts(read_published(spark, f"{root}/bronze.account")), f"{root}/silver.account")
    publish(gold.dim_customer(read_published(spark, f"{root}/silver.account")), f"{root}/gold.dim_customer")
    erase_stored_contact_data(spark, root)
    return read_published(spark, f"{root}/bronze.account")
