"""Streaming refresh of the sales fact: enrichment at arrival, restarts, empty runs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.streaming import refresh

LINE_SCHEMA = ("transaction_id string, opportunity_name string, product_id string, store_id string, "
               "quantity string, selling_price string, discount_amount string, "
               "transaction_timestamp string, payment_mode string, sales_channel string")
DEAL_SCHEMA = ("id string, is_deleted boolean, account_id string, name string, stage_name string, "
               "amount decimal(18,2), owner_id string, last_modified_date timestamp")


def test_deal_arriving_after_its_sale_leaves_that_line_unmatched(spark):
    root = tempfile.mkdtemp(prefix="tillbook-stream-")
    # Made-up till lines and deals for the test.
    first = spark.createDataFrame([("T1", "Acme", "P1", "S1", "1", "10", "0", "05-Jan-2025 01.00.00 PM",
                                    "UPI", "Store")], LINE_SCHEMA)
    second = spark.createDataFrame([("T2", "acme ", "P1", "S1", "2", "10", "0", "06-Jan-2025 01.00.00 PM",
                                     "UPI", "Store")], LINE_SCHEMA)
    no_deals = spark.createDataFrame([], DEAL_SCHEMA)
    deals = spark.createDataFrame([("O1", False, "A1", "ACME", "Closed Won", Decimal("5"), "U1",
                                    dt.datetime(2025, 1, 5))], DEAL_SCHEMA)

    def run(deal_table):
        refresh.refresh_fact_sales(spark, f"{root}/landing", first.schema, deal_table, f"{root}/fact",
                                   f"{root}/_checkpoint")

    first.write.mode("append").parquet(f"{root}/landing")
    run(no_deals)
    second.write.mode("append").parquet(f"{root}/landing")
    run(deals)
    run(deals)
    got = sorted((r["transaction_id"], r["customer_id"], r["transaction_date"])
                 for r in spark.read.parquet(f"{root}/fact").collect())
    assert got == [("T1", None, dt.date(2025, 1, 5)), ("T2", "A1", dt.date(2025, 1, 6))]


def test_streamed_lines_of_a_popular_deal_do_not_meet_in_one_task(spark):
    root = tempfile.mkdtemp(prefix="tillbook-stream-")
    # Made-up lines and deals: nearly all lines name one deal, which two deals share; others have none.
    names = ["Acme "] * 4000 + ["bolt", "Walk-in", None]
    lines = spark.createDataFrame([(f"T{i}", n, "P1", "S1", "1", "10", "0", "05-Jan-2025 01.00.00 PM", "UPI", "Store")
                                   for i, n in enumerate(names)], LINE_SCHEMA)
    deals = spark.createDataFrame([(i, False, i, n, "Closed Won", Decimal("5"), "U1", dt.datetime(2025, 1, 5))
                                   for i, n in (("A1", "ACME"), ("A2", "acme"), ("B1", "Bolt"))], DEAL_SCHEMA)
    lines.repartition(4).write.parquet(f"{root}/landing")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        refresh.refresh_fact_sales(spark, f"{root}/landing", lines.schema, deals, f"{root}/fact", f"{root}/_checkpoint")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    fact = spark.read.parquet(f"{root}/fact")
    matched = {r["customer_id"]: r["count"] for r in fact.groupBy("customer_id").count().collect()}
    assert matched == {"A1": 4000, "A2": 4000, "B1": 1, None: 2}
    in_one_file = fact.where("customer_id = 'A1'").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert in_one_file < 3000


def _product(number: int, day: dt.datetime):
    return (f"P{number}", "Lamp", "Home", None, None, Decimal("5"), "Acme", day.date(), True, day)


PRODUCT_SCHEMA = ("product_id string, product_name string, category string, subcategory string, brand string, "
                  "unit_price decimal(18,4), supplier_name string, launch_date date, is_active boolean, updated_at timestamp")


def test_product_versions_are_compared_with_their_own_month_only(spark):
    root = tempfile.mkdtemp(prefix="tillbook-stream-")

    def arrive(*rows):
        spark.createDataFrame(rows, PRODUCT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        refresh.refresh_clean_products(spark, f"{root}/landing", spark.read.parquet(f"{root}/landing").schema, f"{root}/out",
                                       f"{root}/_checkpoint")

    january, february = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    arrive(_product(1, january), _product(1, january), _product(2, february))
    broken = glob.glob(f"{root}/out/*/month=2026-01/*.parquet")
    whole = {path: open(path, "rb").read() for path in broken}
    for path in broken:  # any read of January fails from here on
        os.remove(path.replace("part-", ".part-") + ".crc")
        with open(path, "wb") as out:
            out.write(b"unreadable")
    arrive(_product(2, february), _product(3, february))
    for path, content in whole.items():
        with open(path, "wb") as out:
            out.write(content)
    got = sorted((r.product_id, r.updated_at) for r in refresh.clean_products_table(spark, f"{root}/out").collect())
    assert broken and got == [("P1", january), ("P2", february), ("P3", february)]


def test_late_lines_count_once_in_their_hour(spark):
    root = tempfile.mkdtemp(prefix="tillbook-stream-")
    at = "05-Jan-2025 01.10.00 PM"
    # Made-up till lines: two of one sale arrive in different runs, and one without a sale id.
    lines = [("T1", None, "P1", "S1", "1", "10", "0", at, "UPI", "Store"), ("T1", None, "P2", "S1", "2", "10", "0", at, "UPI", "Store"),
             ("T2", None, "P1", "S1", "x", "10", "0", at, "UPI", "Store"), (None, None, "P1", "S1", "1", "10", "0", at, "UPI", "Store")]
    for some in (lines[:1], lines[1:], None):
        if some:
            spark.createDataFrame(some, LINE_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        refresh.refresh_sales_by_hour(spark, f"{root}/landing", spark.read.parquet(f"{root}/landing").schema, f"{root}/out",
                                      f"{root}/_checkpoint")
    got = [tuple(r) for r in refresh.sales_by_hour_table(spark, f"{root}/out").collect()]
    assert got == [("S1", dt.datetime(2025, 1, 5, 13), 30, 3, 2)]


STOCK_SCHEMA = ("inventory_id string, product_id string, store_id string, stock_quantity int, reorder_level int, "
                "warehouse_location string, last_stock_update timestamp, extract_id long")


def test_late_stock_states_split_and_end_low_stock_episodes(spark):
    root = tempfile.mkdtemp(prefix="tillbook-stream-")

    def arrive(*states):
        """Pulls of (position, day, stock, pull); the reorder level is 10. Returns the episodes after them."""
        if states:
            rows = [(i, "P1", "S1", stock, 10, "W", dt.datetime(2026, 1, day), pull) for i, day, stock, pull in states]
            spark.createDataFrame(rows, STOCK_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        refresh.refresh_low_stock(spark, f"{root}/landing", spark.read.parquet(f"{root}/landing").schema, f"{root}/out",
                                  f"{root}/_checkpoint")
        return sorted((r.inventory_id, r.low_from.day, r.low_until and r.low_until.day, r.lowest_stock)
                      for r in refresh.low_stock_table(spark, f"{root}/out").collect())

    first = [("I1", 1, 5, 1), ("I1", 5, 3, 1), ("I2", 1, 4, 1), (None, 1, 4, 1)]
    assert arrive(*first) == [("I1", 1, None, 3), ("I2", 1, None, 4)]
    assert arrive(*first) == arrive() == [("I1", 1, None, 3), ("I2", 1, None, 4)]
    # A state between the two low ones splits the episode; a corrected state leaves the other position without one.
    assert arrive(("I1", 3, 20, 2), ("I2", 1, 40, 2)) == [("I1", 1, 3, 5), ("I1", 5, None, 3)]
