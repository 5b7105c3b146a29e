"""Every bronze, silver and gold table as a job of (session, folder of landed tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import gold
from tillbook.plans.warehouse import Warehouse


def sync_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Bronze opportunity: latest state per CRM Id after all extracts."""
    return Warehouse.of(spark, base).bronze_opportunity


def sync_account_history(spark: SparkSession, base: str) -> DataFrame:
    """Bronze account: one row per account version with its validity interval."""
    return Warehouse.of(spark, base).bronze_account


def extract_product_history(spark: SparkSession, base: str) -> DataFrame:
    """Bronze product catalog: one row per product version with its interval."""
    return Warehouse.of(spark, base).bronze_product_catalog


def extract_inventory_latest(spark: SparkSession, base: str) -> DataFrame:
    """Bronze inventory: latest stock state per position."""
    return Warehouse.of(spark, base).bronze_inventory


def silver_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Silver sales lines: typed amounts, parsed sale time, lines without a sale id dropped."""
    return Warehouse.of(spark, base).silver_transactions


def silver_opportunity(spark: SparkSession, base: str) -> DataFrame:
    """Silver deals: snake-case columns and a deal-size band; deals without an id dropped."""
    return Warehouse.of(spark, base).silver_opportunity


def silver_account(spark: SparkSession, base: str) -> DataFrame:
    """Silver accounts: one row per history version, normalised name, default industry, current flag."""
    return Warehouse.of(spark, base).silver_account


def silver_product_category(spark: SparkSession, base: str) -> DataFrame:
    """Silver products: business-active versions, title-cased text, rounded price, segment, current flag."""
    return Warehouse.of(spark, base).silver_product_category


def silver_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Silver inventory: positions with a usable product, with their stock status."""
    return Warehouse.of(spark, base).silver_inventory


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension: the current, non-deleted version of each account."""
    return Warehouse.of(spark, base).dim_customer


def dim_product(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension: the current version of each product."""
    return Warehouse.of(spark, base).dim_product


def dim_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dimension: one row per day of 2025-2028 with its date attributes."""
    return Warehouse.of(spark, base).dim_calendar


def fact_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Inventory fact: silver inventory without the store and load-time columns."""
    return Warehouse.of(spark, base).fact_inventory


def fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales fact: silver lines joined to every deal whose normalised name matches."""
    return Warehouse.of(spark, base).fact_sales


def fact_sales_latest_live_deal(spark: SparkSession, base: str) -> DataFrame:
    """Sales fact matching each line to at most one deal: the latest live deal
    with that normalised name."""
    w = Warehouse.of(spark, base)
    return gold.fact_sales_latest_live_deal(w.silver_transactions, w.silver_opportunity)
