"""Queries without one exact answer, checked against brute force and their bounds."""

from __future__ import annotations

import math
from collections import Counter

from compare import duck

from tillbook.plans import  reports, sales
from tillbook.plans import reference_sql as ref


def test_approx_unique_customers_by_month(spark, sf001):
    got = {r["year_month"]: r["approx_customers"]
           for r in reports.approx_unique_customers_by_month(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        ref.WITH_STAR + "SELECT year_month, count(DISTINCT customer_id) FROM star GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 50:
            assert got[month] == n, month
        else:
            assert abs(got[month] - n) <= 0.05 * n, month


def test_approx_value_quantiles_rank_error(spark, sf001):
    got = {r["sales_channel"]: r for r in sales.approx_transaction_value_quantiles(spark, sf001).collect()}
    values = duck(sf001).execute(ref.WITH_STAR + """
        SELECT sales_channel, sum(gross_amount) FROM silver_tx
        WHERE gross_amount IS NOT NULL GROUP BY transaction_id, sales_channel""").fetchall()
    by_channel: dict = {}
    for channel, v in values:
        by_channel.setdefault(channel, []).append(v)
    assert set(got) == set(by_channel)
    for channel, vals in by_channel.items():
        vals.sort()
        n = len(vals)
        assert got[channel]["sales"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[channel][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n)
            assert hi >= lo, (channel, col)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (channel, col, v)


def test_approx_top_products_bounds(spark, sf001):
    got = sales.approx_top_products(spark, sf001).orderBy("rank").collect()
    exact = Counter(dict(duck(sf001).execute(ref.WITH_STAR + """
        SELECT product_id, count(*) FROM silver_tx WHERE product_id IS NOT NULL GROUP BY ALL""").fetchall()))
    n = sum(exact.values())
    assert [r["rank"] for r in got] == list(range(1, min(20, len(exact)) + 1))
    listed = {r["product_id"] for r in got}
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for pid, c in exact.items():
        if c >= 0.02 * n:
            assert pid in listed
    for r in got:
        assert abs(r["approx_lines"] - exact[r["product_id"]]) <= 0.001 * n
        assert exact[r["product_id"]] >= twentieth - 0.002 * n
