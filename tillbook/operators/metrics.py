"""The metric model: named dimensions and measures over the sales star.

``metrics(star, dimensions, measures)`` is the query operator. It left-joins
the sales fact to only the dimension tables the requested dimensions need
(each at most once, on its unique key, so no fact row is lost or repeated),
then runs one ``groupBy(...).agg(...)``. Measures are always computed from fact
rows, so the non-additive ones (distinct counts and their ratio) are never
rolled up from a finer result.

Join strategy: the calendar has a fixed number of days and is broadcast. The
customer and product dimensions grow with the data, so they are plain
equi-joins that adaptive execution turns into broadcasts when small. Fact rows
whose key is NULL (sales without a deal have no customer) never match; they
get a flagged, hash-spread join key instead of all hashing to one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product

NULL_KEY_SPREAD = 4096

CUSTOMER = "customer"
PRODUCT = "product"
CALENDAR = "calendar"
FACT = "fact"


@dataclass(frozen=True)
class Dimension:
    source: str
    column: str
    transform: str | None = None

    def expr(self) -> Column:
        col = F.col(_qualified(self.source, self.column))
        if self.transform == "month_start":
            return F.date_trunc("month", col)
        return col


def _qualified(source: str, column: str) -> str:
    return column if source == FACT else f"{source}__{column}"


# Analysis dimensions by name: where the value comes from.
DIMENSIONS: dict[str, Dimension] = {
    "transaction_date": Dimension(CALENDAR, "date_key"),
    "year": Dimension(CALENDAR, "year"),
    "month": Dimension(CALENDAR, "month"),
    "year_month": Dimension(CALENDAR, "year_month"),
    "calendar_month": Dimension(CALENDAR, "date_key", "month_start"),
    "product_category": Dimension(PRODUCT, "category"),
    "brand": Dimension(PRODUCT, "brand"),
    "product_segment": Dimension(PRODUCT, "product_segment"),
    "customer_type": Dimension(CUSTOMER, "customer_type"),
    "customer_name": Dimension(CUSTOMER, "customer_name"),
    "billing_city": Dimension(CUSTOMER, "customer_city"),
    "billing_state": Dimension(CUSTOMER, "customer_state"),
    "billing_country": Dimension(CUSTOMER, "customer_country"),
    "industry": Dimension(CUSTOMER, "industry"),
    "payment_mode": Dimension(FACT, "payment_mode"),
    "sales_channel": Dimension(FACT, "sales_channel"),
    "opportunity_stage": Dimension(FACT, "stage_name"),
    "owner_id": Dimension(FACT, "owner_id"),
    "store_id": Dimension(FACT, "store_id"),
}

# The fifteen dimensions of the published metric model, in its order.
MODEL_DIMENSIONS = (
    "transaction_date", "year", "month", "product_category", "brand", "customer_type",
    "payment_mode", "sales_channel", "year_month", "opportunity_stage", "customer_name",
    "billing_city", "billing_state", "billing_country", "industry",
)


def _revenue() -> Column:
    return F.sum(long_product(F.col("selling_price"), F.col("quantity")))


def _transactions() -> Column:
    return F.count_distinct(F.col("transaction_id"))


# Measures by name, as aggregate expressions over fact rows.
MEASURES = {
    "total_revenue": lambda: _revenue().cast("long"),
    "total_discount": lambda: F.sum(F.col("discount_amount").cast("long")).cast("long"),
    "transaction_count": lambda: _transactions().cast("long"),
    "avg_transaction_value": lambda: F.try_divide(_revenue().cast("double"),
                                                  _transactions().cast("double")),
    "total_quantity": lambda: F.sum(F.col("quantity").cast("long")).cast("long"),
    "unique_customers": lambda: F.count_distinct(F.col("customer_id")).cast("long"),
}

MODEL_MEASURES = ("total_revenue", "total_discount", "transaction_count",
                  "avg_transaction_value", "total_quantity", "unique_customers")

# Measures that add up over any rows, so that no sale or customer has to be told apart.
TOTALS = ("total_revenue", "total_discount", "total_quantity")


@dataclass(frozen=True)
class Star:
    """The sales fact with the dimensions it can be joined to."""
    fact: DataFrame
    customers: DataFrame | None = None
    products: DataFrame | None = None
    calendar: DataFrame | None = None


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                attributes: Sequence[str], prefix: str,
                spread_by: Sequence[str] = ("transaction_id", "product_id", "transaction_timestamp")
                ) -> DataFrame:
    """Many-to-one left join of ``fact`` to a dimension with a unique key.

    Attributes arrive as ``{prefix}__{name}``. NULL fact keys cannot match; they
    are flagged and given a spread key so they do not form one hot partition.
    """
    spread = [c for c in spread_by if c in fact.columns] or fact.columns
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in spread])) % NULL_KEY_SPREAD).cast("string")
    left = fact.withColumn("_nk", F.col(fact_key).isNull()).withColumn(
        "_k", F.coalesce(F.col(fact_key).cast("string"), salt))
    right = dim.select(F.lit(False).alias("_nk"), F.col(dim_key).cast("string").alias("_k"),
                       *[F.col(a).alias(f"{prefix}__{a}") for a in attributes])
    return left.join(right, ["_nk", "_k"], "left").drop("_nk", "_k")


def star_rows(star: Star, dimensions: Sequence[str]) -> DataFrame:
    """Fact rows joined to the dimensions that ``dimensions`` need, and no others."""
    needed: dict[str, set[str]] = {}
    for name in dimensions:
        d = DIMENSIONS[name]
        needed.setdefault(d.source, set()).add(d.column)
    rows = star.fact
    if CUSTOMER in needed:
        rows = lookup_join(rows, star.customers, "customer_id", "customer_id",
                           sorted(needed[CUSTOMER]), CUSTOMER)
    if PRODUCT in needed:
        rows = lookup_join(rows, star.products, "product_id", "product_id",
                           sorted(needed[PRODUCT]), PRODUCT)
    if CALENDAR in needed:
        cal = star.calendar.select(
            F.col("date_key").alias("_date_key"),
            *[F.col(a).alias(f"{CALENDAR}__{a}") for a in sorted(needed[CALENDAR])])
        rows = rows.join(F.broadcast(cal), rows["transaction_date"] == cal["_date_key"], "left")
    return rows


def metrics(star: Star, dimensions: Sequence[str] = (),
            measures: Sequence[str] = MODEL_MEASURES,
            names: dict[str, str] | None = None) -> DataFrame:
    """Measures by dimensions. ``names`` renames output dimension columns."""
    names = names or {}
    rows = star_rows(star, dimensions)
    keys = [DIMENSIONS[d].expr().alias(names.get(d, d)) for d in dimensions]
    aggs = [MEASURES[m]().alias(m) for m in measures]
    if not keys:
        return rows.agg(*aggs)
    return rows.groupBy(*keys).agg(*aggs)


def _measures_of_parts() -> dict[str, Column]:
    """The measures over the parts of a value: its totals per customer, and sales that are counted by their id."""
    revenue, sales = F.sum("revenue"), F.coalesce(F.sum("sales"), F.lit(0)) + F.count("transaction_id")
    return {
        "total_revenue": revenue.cast("long"), "total_discount": F.sum("discount").cast("long"),
        "transaction_count": sales.cast("long"),
        "avg_transaction_value": F.try_divide(revenue.cast("double"), sales.cast("double")),
        "total_quantity": F.sum("quantity").cast("long"),
        "unique_customers": F.count("customer_id").cast("long")}


def _added_up() -> list[Column]:
    """Amounts of lines, to be added up further."""
    return [_revenue().alias("revenue"), F.sum(F.col("discount_amount").cast("long")).alias("discount"),
            F.sum(F.col("quantity").cast("long")).alias("quantity")]


def _each_value(names: Sequence[str]) -> Column:
    """One (dimension, value) pair for each of the dimensions ``names``; values as text."""
    values = [DIMENSIONS[d].expr() for d in names]
    values = [v.cast("date") if DIMENSIONS[d].transform == "month_start" else v for d, v in zip(names, values)]
    return F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), v.cast("string").alias("value"))
                               for d, v in zip(names, values)]))


def _totals_by_each(star: Star, dimensions: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``metrics_by_each`` for measures that add up: lines are reduced to one row per customer, product or
    day where they are read, and only these rows are shuffled and joined."""
    keys = {CUSTOMER: ["customer_id"], PRODUCT: ["product_id"], CALENDAR: ["transaction_date"]}
    parts = []
    for source in dict.fromkeys(DIMENSIONS[d].source for d in dimensions):
        names = [d for d in dimensions if DIMENSIONS[d].source == source]
        totals = star.fact.groupBy(*keys.get(source, sorted({DIMENSIONS[d].column for d in names}))).agg(*_added_up())
        rows = star_rows(replace(star, fact=totals), names)
        parts.append(rows.select(_each_value(names).alias("_p"), "revenue", "discount", "quantity")
                     .select("_p.*", "revenue", "discount", "quantity"))
    sums = {"total_revenue": "revenue", "total_discount": "discount", "total_quantity": "quantity"}
    return reduce(DataFrame.unionByName, parts).groupBy("dimension", "value").agg(
        *[F.sum(sums[m]).cast("long").alias(m) for m in measures])


def metrics_by_each(star: Star, dimensions: Sequence[str] = MODEL_DIMENSIONS,
                    measures: Sequence[str] = MODEL_MEASURES) -> DataFrame:
    """All measures for every value of each dimension separately, in one job.

    The lines of a sale are added up first: once per sale and deal for all
    dimensions that do not depend on the product, and once per product in it for
    those that do. Only these few rows are joined to the dimensions and repeated
    for each of them, as narrow (dimension, value) rows. Most sales have one such row, so
    they have one value in each dimension and are counted like an amount. Only sales
    with several rows are told apart by their id. Values are given as text
    (dates as YYYY-MM-DD). Where only ``TOTALS`` are asked for, no sale is told apart.
    """
    if set(measures) <= set(TOTALS):
        return _totals_by_each(star, dimensions, measures)
    of_product = [d for d in dimensions if DIMENSIONS[d].source == PRODUCT]
    of_sale = [d for d in dimensions if DIMENSIONS[d].source != PRODUCT]
    own = sorted({DIMENSIONS[d].column for d in of_sale if DIMENSIONS[d].source == FACT}
                 | {"transaction_date" for d in of_sale if DIMENSIONS[d].source == CALENDAR})
    amounts = ("revenue", "discount", "quantity", "sales")
    parts = []
    for names, keys in ((of_sale, own), (of_product, ["product_id"])):
        if not names:
            continue
        totals = star.fact.groupBy("transaction_id", "customer_id", *keys).agg(*_added_up())
        alone = F.count("*").over(Window.partitionBy("transaction_id")) == 1
        totals = totals.withColumn("sales", (alone & F.col("transaction_id").isNotNull()).cast("long"))
        rows = star_rows(replace(star, fact=totals), names)
        # Amounts go with the customer; a sale that may come again with the same value gets a row of its own.
        no_id, no_amounts = F.lit(None).cast("string"), [F.lit(None).cast("long").alias(a) for a in amounts]
        amount = F.struct(no_id.alias("transaction_id"), "customer_id", *amounts)
        sale = F.struct("transaction_id", no_id.alias("customer_id"), *no_amounts)
        again = F.col("transaction_id").isNotNull() & (F.col("sales") == 0)
        counted = F.when(again, F.array(amount, sale)).otherwise(F.array(amount))
        parts.append(rows.select(_each_value(names).alias("_p"), counted.alias("_c")).select("_p.*", F.inline("_c")))
    distinct = reduce(DataFrame.unionByName, parts).groupBy("dimension", "value", "transaction_id", "customer_id").agg(
        *[F.sum(a).alias(a) for a in amounts])
    of_parts = _measures_of_parts()
    return distinct.groupBy("dimension", "value").agg(*[of_parts[m].alias(m) for m in measures])
