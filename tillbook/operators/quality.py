"""Named data-quality rules: enforce, audit and quarantine.

A rule is a name, a predicate over a table's output columns and an action.
``drop`` rules remove failing rows from the cleaned table; ``warn`` rules only
count them. A row passes only when the predicate is TRUE, so NULL fails. All
rules are evaluated on the same rows, before anything is dropped, so the audit
counts do not depend on rule order.

Every function here is a single pass: the audit is one aggregate of
``count_if`` columns (partial aggregation per task, one tiny shuffle), and
enforcement is one filter that Catalyst fuses into the table's projection.
Both work on batch and streaming DataFrames. ``enforce`` can also count the rules
on the way, while the cleaned table is written, so that no row is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import not_blank

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = WARN

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == DROP]


def _counts(rules: Sequence[Rule]) -> list[Column]:
    """All rows, and those that pass each rule."""
    return [F.count(F.lit(1)).alias("_rows"), *[F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)]]


def enforce(df: DataFrame, rules: Sequence[Rule], counts: Observation | None = None) -> DataFrame:
    """Remove rows failing any drop rule; warn rules never remove a row.

    ``counts`` takes up how many rows pass each rule, before any is dropped, when
    the result is written; ``counted_rules`` makes a table of it.
    """
    if counts is not None:
        df = df.observe(counts, *_counts(rules))
    keep = [r.passes() for r in drop_rules(rules)]
    if not keep:
        return df
    cond = keep[0]
    for c in keep[1:]:
        cond = cond & c
    return df.filter(cond)


AUDIT_SCHEMA = "table_name string, rule_name string, action string, passed bigint, failed bigint"


def counted_rules(spark: SparkSession, counts: Observation, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """What ``audit`` gives, from the counts taken up while a table was written."""
    found = counts.get
    rows = [(table_name, r.name, r.action, found[f"_p{i}"], found["_rows"] - found[f"_p{i}"]) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def audit(df: DataFrame, rules: Sequence[Rule], table_name: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per rule, and per value of ``by``: table_name, rule_name, action, passed, failed."""
    counts = df.groupBy(*by).agg(*_counts(rules))
    entries = [
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                 F.col(f"_p{i}").alias("passed"))
        for i, r in enumerate(rules)
    ]
    return (counts.select(*by, F.col("_rows"), F.explode(F.array(*entries)).alias("r"))
            .select(*by, F.lit(table_name).alias("table_name"), F.col("r.rule_name"),
                    F.col("r.action"), F.col("r.passed").cast("long").alias("passed"),
                    (F.col("_rows") - F.col("r.passed")).cast("long").alias("failed")))


def quarantine(df: DataFrame, rules: Sequence[Rule], table_name: str, key: str) -> DataFrame:
    """Every row that fails at least one drop rule, with the sorted names of the
    drop rules it fails, its key as text and its values as JSON."""
    drops = drop_rules(rules)
    failed = F.array_sort(F.filter(
        F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in drops]),
        lambda x: x.isNotNull()))
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                         {"ignoreNullFields": "false"})
    return (df.select(failed.alias("failed_rules"), F.col(key).cast("string").alias("row_key"),
                      row_json.alias("row_json"))
            .filter(F.size("failed_rules") > 0)
            .select(F.lit(table_name).alias("table_name"), "failed_rules", "row_key", "row_json"))


# The rule sets of the five silver tables, with their names as they appear in
# audit reports. They read the tables' output (snake-case) columns.

def account_rules() -> list[Rule]:
    return [
        Rule("non-null id", F.col("id").isNotNull(), DROP),
        Rule("non-null name", F.col("customer_name").isNotNull(), WARN),
    ]


def inventory_rules() -> list[Rule]:
    return [
        Rule("valid_inventory", F.col("inventory_id").isNotNull() & not_blank(F.col("product_id")), DROP),
        Rule("valid_stock_quantity", F.col("stock_quantity") > 0, WARN),
        Rule("valid_product_id", not_blank(F.col("product_id")), WARN),
        Rule("valid_store_id", not_blank(F.col("store_id")), WARN),
    ]


VALID_STAGES = ("Prospecting", "Closed Won", "Closed Lost")
VALID_PAYMENT_MODES = ("UPI", "Card", "Cash", "Net Banking")


def opportunity_rules() -> list[Rule]:
    amount, prob = F.col("amount"), F.col("probability")
    return [
        Rule("non-null id", F.col("id").isNotNull(), DROP),
        Rule("non-null name", F.col("name").isNotNull(), WARN),
        Rule("valid amount", amount.isNull() | (amount >= 0), WARN),
        Rule("valid probability", prob.isNull() | ((prob >= 0) & (prob <= 100)), WARN),
        Rule("valid stage", F.col("stage_name").isin(*VALID_STAGES), WARN),
    ]


def product_category_rules() -> list[Rule]:
    return [
        Rule("valid_product_id", not_blank(F.col("product_id")), DROP),
        Rule("valid_product_name", not_blank(F.col("product_name")), DROP),
        Rule("valid_category", F.col("category").isNotNull(), WARN),
        Rule("valid_price", F.col("unit_price") > 0, WARN),
        Rule("valid_launch_date", F.col("launch_date").isNotNull(), DROP),
        Rule("valid_supplier", not_blank(F.col("supplier_name")), WARN),
    ]


def transactions_rules() -> list[Rule]:
    return [
        Rule("non-null transaction_id", F.col("transaction_id").isNotNull(), DROP),
        Rule("valid quantity", F.col("quantity") > 0, WARN),
        Rule("valid selling_price", F.col("selling_price") >= 0, WARN),
        Rule("valid discount_amount", F.col("discount_amount") >= 0, WARN),
        Rule("non-null product_id", F.col("product_id").isNotNull(), WARN),
        Rule("valid payment_mode", F.col("payment_mode").isin(*VALID_PAYMENT_MODES), WARN),
    ]
