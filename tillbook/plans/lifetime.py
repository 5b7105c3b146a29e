"""Customer lifetime value: the revenue to expect from each customer.

Customers buy at rates of their own until they drop out unnoticed (the BG/NBD model).
Four numbers describe how rates and drop-out vary between customers; they are fitted to
a sample. From a customer's number of sales and the time since the last one follow
the chance that the customer is still active, and the sales to expect. What a sale brings
is a log-normal value around the customer's own typical one, so a single mistyped
amount does not decide the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from math import lgamma

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product
from tillbook.plans.warehouse import Warehouse

REFERENCE, HORIZON_DAYS = dt.date(2027, 1, 1), 365
BACKTEST_FROM = dt.date(2026, 7, 1)
#: The model is fitted to at most so many customers, those whose ids hash lowest.
FITTED_CUSTOMERS = 5000
#: Average sales that count beside a customer's own in what a sale brings.
PRIOR_SALES = 3.0

_lgamma = np.vectorize(lgamma, otypes=[float])


def purchase_histories(fact: DataFrame, until: dt.date) -> DataFrame:
    """Per customer with a sale before ``until``: sales, days from the first to the last one
    and to ``until``, revenue, and the logarithms of the values of sales."""
    rows = fact.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < F.lit(until)))
    sales = rows.groupBy("customer_id", "transaction_id").agg(
        F.sum(long_product(F.col("selling_price"), F.col("quantity"))).alias("value"),
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    log = F.when(F.col("value") > 0, F.ln(F.col("value").cast("double")))
    return sales.groupBy("customer_id").agg(
        F.count("transaction_id").alias("frequency"), F.max("last").alias("last_purchase"), F.sum("value").alias("revenue"),
        F.date_diff(F.max("last"), F.min("first")).alias("active_days"), F.date_diff(F.lit(until), F.min("first")).alias("known_days"),
        F.count(log).alias("valued"), F.coalesce(F.sum(log), F.lit(0.0)).alias("logs"),
        F.coalesce(F.sum(log * log), F.lit(0.0)).alias("squares"))


def log_likelihood(repeats: np.ndarray, active: np.ndarray, known: np.ndarray) -> Callable[[np.ndarray], float]:
    """How well (r, alpha, a, b), given as logarithms, explain customers' repeat purchases."""
    def of(logs: np.ndarray) -> float:
        r, alpha, a, b = np.exp(logs)
        x = repeats
        stays = _lgamma(b + x) - _lgamma(a + b + x) - (r + x) * np.log(alpha + known)
        leaves = np.log(a / np.maximum(b + x - 1, 1e-9)) + _lgamma(b + x) - _lgamma(a + b + x) - (r + x) * np.log(alpha + active)
        either = np.where(x > 0, np.logaddexp(stays, leaves), stays)
        return float((_lgamma(r + x) - lgamma(r) + r * np.log(alpha) + lgamma(a + b) - lgamma(b) + either).mean())
    return of


def fit(repeats: np.ndarray, active: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The most likely (r, alpha, a, b), by a search along each of them with ever smaller steps."""
    value = log_likelihood(repeats, active, known)
    at, step = np.log([0.5, 60.0, 0.5, 3.0]), 1.0
    best = value(at) if len(repeats) else 0.0
    while len(repeats) and step > 0.02:
        tried = [np.clip(at + step * d, -7, 9) for d in np.r_[np.eye(4), -np.eye(4)]]
        found = max(tried, key=value)
        if value(found) > best + 1e-7:
            at, best = found, value(found)
        else:
            step /= 2
    return np.exp(at)


def expected_revenue(histories: DataFrame, days: int) -> DataFrame:
    """(customer_id, expected): the revenue of the next ``days`` days, never NULL or negative."""
    sample = histories.orderBy(F.xxhash64("customer_id"), "customer_id").limit(FITTED_CUSTOMERS).select(
        (F.col("frequency") - 1).alias("x"), "active_days", "known_days").toPandas().astype(float)
    r, alpha, a, b = map(float, fit(*[sample[c].to_numpy() for c in sample]))
    n, logs, squares = histories.agg(F.sum("valued"), F.sum("logs"), F.sum("squares")).first()
    mean = logs / n if n else 0.0
    spread = max(0.0, squares / n - mean * mean) if n else 0.0

    x = (F.col("frequency") - 1).cast("double")
    gone = F.when(x > 0, a / F.greatest(b + x - 1, F.lit(1e-9)) * F.exp(
        (r + x) * F.ln((alpha + F.col("known_days")) / (alpha + F.col("active_days"))))).otherwise(0.0)
    sales = (r + x) / (alpha + F.col("known_days")) * days / (1 + gone)
    typical = (F.col("logs") + PRIOR_SALES * mean) / (F.col("valued") + PRIOR_SALES)
    worth = F.exp(typical + spread / 2) if n else F.lit(0.0)
    return histories.select("customer_id", (sales * worth).alias("expected"))


def lifetime_values(fact: DataFrame, reference: dt.date = REFERENCE, days: int = HORIZON_DAYS,
                    backtest_from: dt.date = BACKTEST_FROM) -> DataFrame:
    """Sales so far and expected revenue per customer, with what the same method would have
    expected from ``backtest_from`` to ``reference`` (NULL for customers who came later)."""
    now = purchase_histories(fact, reference).checkpoint()
    then = purchase_histories(fact, backtest_from).checkpoint()
    backtest = expected_revenue(then, (reference - backtest_from).days).withColumnRenamed("expected", "backtest_revenue")
    return now.join(expected_revenue(now, days), "customer_id").join(backtest, "customer_id", "left").select(
        "customer_id", F.col("frequency").cast("long").alias("frequency"), "last_purchase",
        F.try_divide(F.col("revenue").cast("double"), F.col("frequency").cast("double")).alias("avg_sale_value"),
        F.col("expected").alias("expected_revenue"), "backtest_revenue")


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Expected revenue of every customer over the year from the reference date."""
    return lifetime_values(Warehouse.of(spark, base).fact_sales)
