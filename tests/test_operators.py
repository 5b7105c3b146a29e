"""Edge rows for the column helpers and the DataFrame operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.functions.bands import deal_size, inventory_status, product_segment
from tillbook.functions.numbers import to_int_truncated
from tillbook.functions.text import default, is_blank, title_case
from tillbook.functions.timeparse import parse_sale_timestamp
from tillbook.operators import gold
from tillbook.operators.changes import change_feed, history_from_versions, latest_per_key, with_neighbours
from tillbook.operators.hierarchy import forest_roots
from tillbook.operators.metrics import TOTALS, Star, metrics, metrics_by_each
from tillbook.plans.sales import BUSINESS_COLUMNS, duplicate_lines


def test_sale_time_parsing(spark):
    # Made-up till text for the test, including deliberately malformed times.
    rows = [("05-JAN-2025 01.02.03 pm",), ("05-Jan-2025 12.00.00 AM",), ("31-Feb-2025 01.02.03 PM",),
            ("5-Jan-2025 1.02.03 PM",), ("2025-01-05 13:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_sale_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2025, 1, 5, 13, 2, 3), dt.datetime(2025, 1, 5, 0, 0, 0), None, None, None, None]


def test_amount_text_to_int(spark):
    # Made-up till text for the test, including deliberately corrupted amounts.
    rows = [("12.90",), ("abc",), ("N/A",), (" 7 ",), ("-1",), ("2147483648",), ("-0.5",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(to_int_truncated(F.col("s"))).collect()]
    assert got == [12, None, None, 7, -1, None, 0, None]


def test_bands(spark):
    df = spark.createDataFrame(
        [(Decimal("5000"), Decimal("24999"), 9, 10), (Decimal("5000.004"), Decimal("99999.99"), 10, 10),
         (Decimal("10000"), Decimal("100000"), None, 10), (Decimal("10000.01"), None, 5, None),
         (None, Decimal("-1"), 1, 2)],
        "price decimal(18,4), amount decimal(18,2), stock int, reorder int")
    got = df.select(product_segment(F.col("price")), deal_size(F.col("amount")),
                    inventory_status(F.col("stock"), F.col("reorder"))).collect()
    assert [tuple(r) for r in got] == [
        ("BUDGET", "SMALL", "LOW_STOCK"), ("MID_RANGE", "SMALL", "HEALTHY"),
        ("MID_RANGE", "MID_MARKET", "HEALTHY"), ("PREMIUM", "MID_MARKET", "HEALTHY"),
        ("BUDGET", "SMALL", "LOW_STOCK")]


def test_text_helpers(spark):
    df = spark.createDataFrame([(None,), ("  ",), ("  uSB-c  cable ",)], "s string")
    got = df.select(default(F.col("s"), "Unknown"), is_blank(F.col("s")), title_case(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("Unknown", True, None), ("  ", True, ""),
                                       ("  uSB-c  cable ", False, "Usb-c  Cable")]


def test_latest_per_key_prefers_newest_then_greatest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, "x"), ("a", 2, 1, "old-late"), ("a", 2, 3, None), ("a", 2, 3, "y"),
         ("b", 1, 1, "z"), ("b", 1, 1, "z")], "k string, seq int, ext int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("seq"), F.col("ext")]).collect())
    assert got == [("a", 2, 3, "y"), ("b", 1, 1, "z")]


def test_history_skips_unchanged_and_splits_on_late_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "x"), ("a", 5, "y"), ("a", 2, "w"), ("b", 1, None), ("b", 2, None)],
        "k string, seq int, v string")
    hist = history_from_versions(df, ["k"], "seq", compare=["k", "v"])
    got = sorted(tuple(r) for r in hist.collect())
    # a: 1 x, 2 w (late row splits 1..5), 3 x (differs from w), 5 y; b: one version
    assert got == [("a", 1, "x", 1, 2), ("a", 2, "w", 2, 3), ("a", 3, "x", 3, 5),
                   ("a", 5, "y", 5, None), ("b", 1, None, 1, None)]


def test_change_feed_round_trip(spark):
    before = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "Id string, v string")
    after = spark.createDataFrame([("1", "a"), ("2", "B"), ("4", "d"), ("3", None)], "Id string, v string")
    feed = change_feed(before, after, ["Id"], 7)
    got = sorted(tuple(r) for r in feed.collect())
    assert got == [("2", "B", "update_postimage", 7), ("2", "b", "update_preimage", 7),
                   ("4", "d", "insert", 7)]
    # Applying the feed to the old state gives the new state.
    state = {r["Id"]: r["v"] for r in before.collect()}
    for r in feed.collect():
        if r["change_type"] in ("delete", "update_preimage"):
            state.pop(r["Id"], None)
    for r in feed.collect():
        if r["change_type"] in ("insert", "update_postimage"):
            state[r["Id"]] = r["v"]
    assert state == {r["Id"]: r["v"] for r in after.collect()}


def _walk(parents: dict):
    """Brute-force root and depth by following parents."""
    out = {}
    for node in parents:
        path, seen, cur = [node], {node}, node
        while parents.get(cur) in parents and parents[cur] not in seen:
            cur = parents[cur]
            path.append(cur)
            seen.add(cur)
        nxt = parents.get(cur)
        if nxt in parents:
            cycle = path[path.index(nxt):]
            root = min(cycle)
            out[node] = (root, path.index(root) if root in path else None)
        else:
            out[node] = (cur, len(path) - 1)
    return out


def test_forest_roots_matches_brute_force(spark):
    parents = {"a": None, "b": "a", "c": "b", "d": "c", "e": "zz", "f": "e",
               "g": "h", "h": "i", "i": "g", "j": "g", "k": "k", "l": "m", "m": "l", "n": "j"}
    nodes = spark.createDataFrame(list(parents.items()), "id string, parent_id string")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in forest_roots(nodes).collect()}
    want = _walk(parents)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}


def test_fact_sales_fans_out_on_shared_deal_names(spark):
    # Made-up lines and deals for the test.
    lines = spark.createDataFrame(
        [("T1", " acme ", "P1", "S1", 2, 10, 0, dt.datetime(2025, 3, 1, 10), "UPI", "Store"),
         ("T2", None, "P1", "S1", 1, 5, 0, dt.datetime(2024, 12, 31, 10), "UPI", "Store")],
        "transaction_id string, opportunity_name string, product_id string, store_id string, "
        "quantity int, selling_price int, discount_amount int, transaction_timestamp timestamp, "
        "payment_mode string, sales_channel string")
    deals = spark.createDataFrame(
        [("O1", False, "A1", "Acme", "Closed Won", Decimal("10"), "U1", dt.datetime(2025, 1, 1)),
         ("O2", True, "A2", "ACME", "Closed Lost", Decimal("20"), "U2", dt.datetime(2025, 2, 1))],
        "id string, is_deleted boolean, account_id string, name string, stage_name string, "
        "amount decimal(18,2), owner_id string, last_modified_date timestamp")
    fact = gold.fact_sales(lines, deals)
    assert fact.count() == 3
    star = Star(fact, calendar=gold.dim_calendar(spark))
    total = metrics(star, (), ("total_revenue", "transaction_count")).first()
    assert (total["total_revenue"], total["transaction_count"]) == (45, 2)
    by_date = {r["transaction_date"]: r["total_revenue"]
               for r in metrics(star, ("transaction_date",), ("total_revenue",)).collect()}
    assert by_date == {dt.date(2025, 3, 1): 40, None: 5}
    one = gold.fact_sales_latest_live_deal(lines, deals)
    assert sorted((r["transaction_id"], r["name"]) for r in one.collect()) == [("T1", "Acme"), ("T2", None)]


def test_lines_of_frequent_deal_names_are_not_shuffled(spark, monkeypatch):
    # Made-up lines and deals: one name on most lines, one on a few, one without a deal, and none at all.
    monkeypatch.setattr(gold, "FREQUENT_NAMES", 1)
    names = ["Acme "] * 6 + ["bolt"] * 2 + ["Walk-in", None]
    lines = spark.createDataFrame([(f"T{i}", n) for i, n in enumerate(names)], "transaction_id string, opportunity_name string").selectExpr(
        "*", "'P' product_id", "'S' store_id", "1 quantity", "1 selling_price", "0 discount_amount",
        "timestamp'2025-03-01' transaction_timestamp", "'UPI' payment_mode", "'Store' sales_channel")
    deals = spark.createDataFrame([("ACME", "A1"), ("acme", "A2"), ("Bolt", "B1")], "name string, account_id string").selectExpr(
        "*", "'Closed Won' stage_name", "'U' owner_id", "1 amount")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.fact_sales(lines, deals)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        found = sorted((r["transaction_id"], r["customer_id"] or "") for r in fact.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == sorted([(f"T{i}", a) for i in range(6) for a in ("A1", "A2")]
                           + [("T6", "B1"), ("T7", "B1"), ("T8", ""), ("T9", "")])
    assert "LeftOuter, BuildRight" in plan


def test_measures_by_each_dimension_equal_those_of_one(spark):
    # Made-up sales: one of two deals and customers, one repeated within a deal, and rows without a sale or customer.
    rows = [("T1", "C1", "P1", "Won", 10), ("T1", "C2", "P1", "Won", 10), ("T1", "C2", "P2", "Lost", 5), ("T2", "C1", "P1", "Won", 7),
            ("T2", "C1", "P1", "Won", 7), ("T3", None, "P2", None, 3), (None, "C1", "P9", "Won", 1), (None, None, None, None, None)]
    fact = spark.createDataFrame(rows, "transaction_id string, customer_id string, product_id string, stage_name string, "
                                       "selling_price int").selectExpr(
        "*", "2 quantity", "1 discount_amount", "date'2025-03-01' transaction_date", "timestamp'2025-03-01' transaction_timestamp")
    customers = spark.createDataFrame([("C1", "Acme"), ("C2", "Acme")], "customer_id string, customer_name string")
    products = spark.createDataFrame([("P1", "Home"), ("P2", "Home")], "product_id string, category string")
    star = Star(fact, customers, products, gold.dim_calendar(spark))
    dimensions = ("year", "customer_name", "opportunity_stage", "product_category")
    got = metrics_by_each(star, dimensions)
    want = {(d, None if r[0] is None else str(r[0]), *r[1:]) for d in dimensions for r in metrics(star, (d,)).collect()}
    found = got.collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    # No row is multiplied for each kind of distinct count.
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
    # Totals are the same without telling sales apart.
    totals = metrics_by_each(star, dimensions, TOTALS)
    assert {tuple(r) for r in totals.collect()} == {tuple(r) for r in got.select("dimension", "value", *TOTALS).collect()}
    assert "Window" not in totals._jdf.queryExecution().optimizedPlan().toString()


def test_empty_fact_gives_one_row(spark):
    fact = spark.createDataFrame([], "transaction_id string, selling_price int, quantity int, "
                                     "discount_amount int, customer_id string")
    row = metrics(Star(fact), (), ("total_revenue", "transaction_count", "avg_transaction_value",
                                   "unique_customers")).collect()
    assert [tuple(r) for r in row] == [(None, 0, None, 0)]


def test_calendar_edges(spark):
    cal = {r["date_key"]: r for r in gold.dim_calendar(spark).collect()}
    assert len(cal) == 1461
    assert (cal[dt.date(2027, 1, 1)]["week_of_year"], cal[dt.date(2027, 1, 1)]["year"]) == (53, 2027)
    assert dt.date(2028, 2, 29) in cal
    sunday = cal[dt.date(2027, 1, 3)]
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["day_name"]) == (1, True, "Sunday")


def test_frequent_pairs_split_large_baskets_exactly(spark):
    from itertools import combinations

    from tillbook.operators.basket import frequent_pairs
    # Made-up baskets: one very large basket next to many small ones.
    rows = [("big", f"p{i:02d}") for i in range(40)]
    rows += [(f"s{j}", f"p{(j + k) % 40:02d}") for j in range(60) for k in range(3)]
    rows += [("s0", "p00"), (None, "p01"), ("s1", None)]
    lines = spark.createDataFrame(rows, "b string, i string")
    baskets: dict = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    counts: dict = {}
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] = counts.get(pair, 0) + 1
    want = {p: c for p, c in counts.items() if c >= 3}
    for chunk in (4, 7, 256):
        got = {(r["product_a"], r["product_b"]): r["baskets"]
               for r in frequent_pairs(lines, "b", "i", 3, chunk_items=chunk).collect()}
        assert got == want, chunk


def test_top_brands_option_ranks_by_revenue(spark, sf0001):
    from tillbook.plans import reports
    everything = {r["brand"]: r["total_revenue"] for r in reports.top_brands(spark, sf0001).collect()}
    best = [r["brand"] for r in reports.top_brands(spark, sf0001, top=3).collect()]
    ranked = sorted(everything, key=lambda b: (-(everything[b] or -1), b or ""))
    assert best == ranked[:3]


def test_only_unclear_repeats_are_counted_load_by_load(spark):
    # Made-up sale lines: (sale, seconds of the load), all other columns alike or NULL.
    loads = {"once": [1], "same": [5, 5, 5], "twice": [1, 2], "unclear": [1, 2, 2], "three": [1, 2, 3], "none": [None, None],
             None: [4, None, 6]}
    rows = spark.createDataFrame([(k, t) for k, times in loads.items() for t in times], "transaction_id string, t long").select(
        "transaction_id", *[F.lit(None).cast("string").alias(c) for c in BUSINESS_COLUMNS[1:]],
        F.timestamp_seconds("t").alias("ingestion_timestamp"))
    found = duplicate_lines(rows)
    assert sorted(((r["transaction_id"], r["copies"], r["loads"]) for r in found.collect()), key=str) == sorted(
        ((k, len(t), len(set(t) - {None})) for k, t in loads.items() if len(t) > 1), key=str)
    assert "LeftSemi, BuildRight" in found._jdf.queryExecution().executedPlan().toString()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbours_come_from_few_rows_where_a_key_goes_on_in_another_piece(spark):
    # Made-up versions: one key with most of them, many with few, and one that is NULL.
    rows = [("hot", i) for i in range(500)] + [(f"k{i:03d}", j) for i in range(150) for j in range(1 + i % 3)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(8)
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_neighbours(df, ["k"], "n", prev_cols=["n"], next_cols=["n"])
        assert "SortMergeJoin" not in _plan(found)
        got = {(r["k"], r["n"]): (r["_prev_n"], r["_next_n"]) for r in found.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    known = set(rows)
    assert got == {(k, n): (n - 1 if (k, n - 1) in known else None, n + 1 if (k, n + 1) in known else None) for k, n in rows}


def test_lines_of_popular_items_are_paired_without_a_shuffle_by_item(spark, monkeypatch):
    from tillbook.operators import basket, popular
    monkeypatch.setattr(popular, "MOST_WANTED", 2)
    # Made-up baskets: two items are in most of them.
    rows = [(f"b{i}", item) for i in range(60) for item in ("hot", "warm", f"c{i % 7}", f"d{i % 5}")]
    lines = spark.createDataFrame(rows, "b string, i string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = basket.frequent_pairs(lines, "b", "i", 5)
        assert "BroadcastHashJoin [_i" in _plan(found)
        got = {(r["product_a"], r["product_b"]): r["baskets"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want: dict = {}
    for i in range(60):
        items = sorted(("hot", "warm", f"c{i % 7}", f"d{i % 5}"))
        for pair in ((a, b) for a in items for b in items if a < b):
            want[pair] = want.get(pair, 0) + 1
    assert got == {pair: n for pair, n in want.items() if n >= 5}
