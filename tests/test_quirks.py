"""Behaviour of the cleaning and history rules on small made-up extracts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tillbook.operators import bronze, gold, silver

UTC = dt.timezone.utc


def _rows(spark, base, table, rows):
    schema = spark.read.parquet(os.path.join(base, f"{table}.parquet")).schema
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_account_that_moves_gives_two_versions_and_one_customer(spark, sf0001):
    t1, t2 = dt.datetime(2025, 1, 5, tzinfo=UTC), dt.datetime(2025, 3, 5, tzinfo=UTC)
    common = {"Id": "001A", "IsDeleted": False, "Name": " acme ", "BillingState": "S",
              "BillingStreet": "1 Road", "BillingPostalCode": "1", "BillingCountry": "C",
              "CreatedDate": t1}
    rows = [
        {**common, "extract_id": 1, "extract_mode": "full", "extracted_at": dt.datetime(2025, 2, 1, tzinfo=UTC),
         "BillingCity": "Ashford", "LastModifiedDate": t1},
        {**common, "extract_id": 2, "extract_mode": "incremental",
         "extracted_at": dt.datetime(2025, 4, 1, tzinfo=UTC), "BillingCity": "ashford ", "LastModifiedDate": t2},
        # The same version sent again in a later extract changes nothing.
        {**common, "extract_id": 3, "extract_mode": "incremental",
         "extracted_at": dt.datetime(2025, 5, 1, tzinfo=UTC), "BillingCity": "ashford ", "LastModifiedDate": t2},
    ]
    history = bronze.account_history(_rows(spark, sf0001, "account_extracts", rows))
    got = sorted((r["BillingCity"], r["__START_AT"], r["__END_AT"]) for r in history.collect())
    assert [(c, s.replace(tzinfo=None), e and e.replace(tzinfo=None)) for c, s, e in got] == [
        ("Ashford", dt.datetime(2025, 1, 5), dt.datetime(2025, 3, 5)),
        ("ashford ", dt.datetime(2025, 3, 5), None)]
    customers = gold.dim_customer(silver.clean_accounts(history)).collect()
    assert [(r["customer_id"], r["customer_name"], r["customer_city"]) for r in customers] == [
        ("001A", "ACME", "ashford ")]


def test_product_whose_newest_version_is_inactive_leaves_the_dimension(spark, sf0001):
    pull = dt.datetime(2025, 2, 1, tzinfo=UTC)
    base = {"product_id": "P1", "product_name": "thing", "category": "toys", "unit_price": Decimal("10"),
            "supplier_name": "s", "launch_date": dt.date(2024, 1, 1), "pulled_at": pull}
    rows = [{**base, "is_active": True, "updated_at": dt.datetime(2024, 5, 1, tzinfo=UTC), "extract_id": 1},
            {**base, "is_active": False, "updated_at": dt.datetime(2024, 9, 1, tzinfo=UTC), "extract_id": 2},
            {**base, "product_id": "P2", "is_active": True,
             "updated_at": dt.datetime(2024, 9, 1, tzinfo=UTC), "extract_id": 2}]
    df = _rows(spark, sf0001, "catalog_changes", rows)
    products = silver.clean_products(bronze.product_history(df))
    assert sorted((r["product_id"], r["is_active"]) for r in products.collect()) == [("P1", False), ("P2", True)]
    assert [r["product_id"] for r in gold.dim_product(products).collect()] == ["P2"]


def test_inventory_drop_rule_tests_the_product_not_the_position_blank(spark, sf0001):
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    base = {"stock_quantity": 5, "reorder_level": 10, "warehouse_location": "WH", "last_stock_update": at,
            "extract_id": 1, "pulled_at": at, "store_id": "ST-1"}
    rows = [{**base, "inventory_id": None, "product_id": "P1"},
            {**base, "inventory_id": " ", "product_id": "P1"},
            {**base, "inventory_id": "INV-2", "product_id": None},
            {**base, "inventory_id": "INV-3", "product_id": "  "},
            {**base, "inventory_id": "INV-4", "product_id": "P4", "stock_quantity": 10}]
    latest = bronze.inventory_latest(_rows(spark, sf0001, "stock_changes", rows))
    assert latest.count() == 4
    kept = {r["inventory_id"]: r["inventory_status"] for r in silver.clean_inventory(latest).collect()}
    assert kept == {" ": "LOW_STOCK", "INV-4": "HEALTHY"}
