"""Order proposals: stock sums, orders, and how well the demand estimate does."""

from __future__ import annotations

import datetime as dt

from compare import duck

from tillbook.plans.reference_sql import WITH_STAR
from tillbook.plans.replenishment import expected_units, order_proposals, replenishment_plan

START = dt.date(2027, 1, 1)


def test_estimate_beats_repeating_the_last_four_weeks(spark, sf001):
    plan = {(r.product_id, r.store_id): r for r in replenishment_plan(spark, sf001).collect()}
    con = duck(sf001)
    stock = con.execute(WITH_STAR + """
        SELECT product_id, store_id, COALESCE(sum(stock_quantity), 0), COALESCE(sum(reorder_level), 0)
        FROM silver_inventory_rows WHERE store_id IS NOT NULL GROUP BY ALL""").fetchall()
    assert {(p, s): (q, r) for p, s, q, r in stock} == {k: (r.stock_on_hand, r.reorder_level) for k, r in plan.items()}
    sold = {(p, s): (now or 0, before or 0) for p, s, now, before in con.execute(WITH_STAR + """
        , typical AS (SELECT product_id, median(gross_amount) AS t FROM silver_tx WHERE gross_amount > 0 GROUP BY ALL),
        days AS (SELECT x.*, CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM silver_tx x
                 LEFT JOIN typical y ON x.product_id = y.product_id WHERE NOT COALESCE(gross_amount > 100 * t, false))
        SELECT product_id, store_id, sum(quantity) FILTER (WHERE d BETWEEN DATE '2026-12-04' AND DATE '2026-12-31'),
               sum(quantity) FILTER (WHERE d BETWEEN DATE '2026-11-06' AND DATE '2026-12-03')
        FROM days GROUP BY ALL""").fetchall()}
    ours = naive = 0
    for key, row in plan.items():
        real, before = sold.get(key, (0, 0))
        ours, naive = ours + (row.backtest_units - real) ** 2, naive + (before - real) ** 2
        assert row.expected_units >= 0 and row.backtest_units >= 0 and row.order_quantity >= 0
        need = row.reorder_level + row.expected_units - row.stock_on_hand
        assert row.order_quantity >= need and (row.order_quantity == 0 or row.order_quantity - 1 < need)
    assert len(plan) >= 500 and ours <= 0.75 * naive


def test_estimate_mixes_own_and_overall_sales_and_sees_no_later_ones(spark):
    sold = spark.createDataFrame(
        [("p", "s", dt.date(2026, 6, 1), 26), ("p", "t", dt.date(2026, 6, 1), 26), ("p", "s", START, 1000),
         ("q", "t", dt.date(2026, 6, 1), -5)], "product_id string, store_id string, _day date, quantity long")
    places = spark.createDataFrame([("p", "s"), ("p", "new"), ("q", "t")], "product_id string, store_id string")
    got = {(r.product_id, r.store_id): r.u for r in expected_units(sold, places, START, "u").collect()}
    # Nothing sold in the same weeks a year before, so the season halves the estimate.
    assert abs(got["p", "s"] - (26 + 52 * 26 / 47) / 2 / 13 / 2) < 1e-9
    assert got["p", "new"] == 0 and got["q", "t"] == 0


def test_no_sales_at_all(spark):
    sold = spark.createDataFrame([], "product_id string, store_id string, _day date, quantity long")
    stock = spark.createDataFrame([("p", "s", None, 5), ("p", None, 3, 1), ("p", "s", -2, None)],
                                  "product_id string, store_id string, stock_quantity int, reorder_level int")
    [row] = order_proposals(stock, sold, START).collect()
    assert tuple(row) == ("p", "s", -2, 5, 0.0, 7, 0.0)
