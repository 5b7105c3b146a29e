"""Recommendations and lifetime values against held-out sales; month-end stock against its reference."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product
from tillbook.plans import inventory, lifetime, recommendations
from tillbook.plans import reference_sql as ref
from tillbook.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def sales(spark, sf01):
    return Warehouse.of(spark, sf01)


def test_recommended_products_are_bought_about_as_often_as_the_best_sellers(sales):
    day = F.lit(dt.date(2026, 10, 1))
    fact = sales.fact_sales
    before = fact.where(F.col("transaction_date") < day)
    got = recommendations.recommend(before, sales.dim_product).toPandas()
    later = fact.where("transaction_date between '2026-10-01' and '2026-12-31' and customer_id is not null")
    bought_later = {tuple(r) for r in later.select("customer_id", "product_id").distinct().collect()}
    hits = sum((c, p) in bought_later for c, p in zip(got["customer_id"], got["product_id"]))

    has = before.where("customer_id is not null").select("customer_id", "product_id").distinct().toPandas().groupby("customer_id")["product_id"].agg(set)
    offered = {r.product_id for r in sales.dim_product.collect()}
    best = [r.product_id for r in before.groupBy("product_id").count().orderBy(F.desc("count")).collect() if r.product_id in offered]
    plain = 0
    for customer, own in has.items():
        free = (p for p in best if p not in own)
        plain += sum((customer, p) in bought_later for _, p in zip(range(10), free))
    assert len(has) >= 1000 and hits >= 0.75 * plain > 0, (hits, plain)
    # Ten different products each that the customer does not have, best first.
    for customer, rows in got.sort_values("rank").groupby("customer_id"):
        assert rows["rank"].tolist() == list(range(1, 11)) and rows["product_id"].nunique() == 10
        assert not has[customer] & set(rows["product_id"]) and rows["score"].is_monotonic_decreasing


def test_few_products_are_all_recommended(spark):
    fact = spark.createDataFrame([("C1", "T1", "P1"), ("C1", "T1", None), ("C2", "T2", None), (None, "T3", "P2"), ("C3", "T4", "X")],
                                 "customer_id string, transaction_id string, product_id string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(1, 4)], "product_id string")
    got = sorted((r.customer_id, r.rank, r.product_id) for r in recommendations.recommend(fact, products).collect())
    everything = [(1, "P1"), (2, "P2"), (3, "P3")]
    assert got == [("C1", 1, "P2"), ("C1", 2, "P3"), *[("C2", *r) for r in everything], *[("C3", *r) for r in everything]]
    assert recommendations.recommend(fact.where("false"), products).count() == 0


def test_popular_products_are_looked_up_without_a_shuffle_of_their_buyers(spark, monkeypatch):
    # Made-up sales: everyone buys P0, and some of P1 to P6.
    bought = [(f"C{c}", f"T{c}-{n}", p) for c in range(30) for n in range(2) for p in ("P0", f"P{1 + (c + n) % 6}")]
    fact = spark.createDataFrame(bought, "customer_id string, transaction_id string, product_id string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(12)], "product_id string")

    def lists(found):
        return sorted((r.customer_id, r.rank, r.product_id, round(r.score, 9)) for r in found.collect())
    everything_sent = lists(recommendations.recommend(fact, products, 4))
    monkeypatch.setattr("tillbook.operators.popular.MOST_WANTED", 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = recommendations.recommend(fact, products, 4)
        assert "BroadcastHashJoin [product_id" in found._jdf.queryExecution().executedPlan().toString()
        assert lists(found) == everything_sent and len(everything_sent) == 30 * 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lifetime_values_rank_customers_as_the_next_half_year_does(sales):
    got = lifetime.lifetime_values(sales.fact_sales).toPandas().set_index("customer_id")
    half = sales.fact_sales.where("transaction_date >= '2026-07-01' and transaction_date < '2027-01-01' and customer_id is not null")
    real = half.groupBy("customer_id").agg(F.sum(long_product(F.col("selling_price"), F.col("quantity"))).alias("r")).toPandas().set_index("customer_id")["r"]
    tested = got[got["backtest_revenue"].notna()]
    real = real.reindex(tested.index).fillna(0).astype(float)
    rank = np.corrcoef(pd.Series(tested["backtest_revenue"]).rank(), real.rank())[0, 1]
    assert len(tested) >= 100 and rank >= 0.45, rank
    assert 1 / 3 <= tested["backtest_revenue"].median() / real.median() <= 3
    assert (got["expected_revenue"] >= 0).all() and (tested["backtest_revenue"] >= 0).all()
    first = sales.fact_sales.where("transaction_date < '2026-07-01' and customer_id is not null").select("customer_id").distinct().count()
    assert len(tested) == first


def test_odd_customers_have_a_value(spark):
    day = dt.date(2026, 12, 31)
    rows = [("C1", "T1", None, None, day), ("C2", "T2", 0, 5, day), ("C3", "T3", 10, 2, dt.date(2027, 5, 1)), (None, "T4", 1, 1, day)]
    fact = spark.createDataFrame(rows, "customer_id string, transaction_id string, selling_price int, quantity int, transaction_date date")
    got = {r.customer_id: (r.frequency, r.avg_sale_value, r.expected_revenue, r.backtest_revenue) for r in lifetime.lifetime_values(fact).collect()}
    assert got == {"C1": (1, None, 0.0, None), "C2": (1, 0.0, 0.0, None)}


def test_fitted_numbers_are_more_likely_than_others():
    rng = np.random.default_rng(5)
    known = rng.integers(50, 700, 400).astype(float)
    rate = rng.gamma(0.8, 1 / 50, 400)
    repeats = rng.poisson(rate * known).astype(float)
    active = np.where(repeats > 0, known * rng.random(400) ** (1 / np.maximum(repeats, 1)), 0)
    value = lifetime.log_likelihood(repeats, active, known)
    found = np.log(lifetime.fit(repeats, active, known))
    assert all(value(found) >= value(found + rng.normal(size=4)) - 1e-6 for _ in range(50))


def test_month_end_stock(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(inventory.inventory_month_end(spark, base), base, ref.INVENTORY_MONTH_END_SQL)
