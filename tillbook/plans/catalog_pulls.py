"""Pulls from the product database as a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import bronze
from tillbook.session import warehouse_root
from tillbook.sources.pulls import CATALOG, SOURCES, STOCK, pull, pull_log
from tillbook.sources.tables import publish


def pull_product_database(spark: SparkSession, base: str) -> DataFrame:
    """Apply all new pulls of catalog and stock, write the two bronze tables, and
    return the log: one row per pull ever applied."""
    root = f"{warehouse_root(spark, base)}/product_database"
    publish(bronze.product_history(pull(spark, CATALOG, base, root)), f"{root}/bronze.product_catalog")
    publish(bronze.inventory_latest(pull(spark, STOCK, base, root)), f"{root}/bronze.inventory")
    return reduce(DataFrame.unionByName, [pull_log(spark, source, root) for source in SOURCES])
