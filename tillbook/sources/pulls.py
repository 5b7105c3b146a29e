"""Incremental pulls from the product database into bronze.

The database delivers numbered pulls of the rows that changed. Two sources are
kept: catalog versions (cursor ``updated_at``) and stock states (cursor
``last_stock_update``). A run reads only pulls that it has not applied yet,
however many there are, and logs each one as if it had been applied alone. The
number of the last pull and the cursor are stored in the same step as the rows
they belong to, so a run that is stopped and started again applies and logs no
pull twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators import bronze, quality, silver
from tillbook.operators.changes import END_AT, START_AT, latest_per_key
from tillbook.sources.tables import (
    append, input_files, is_published, publish, read_published, read_table, stored_state, table_path,
)


@dataclass(frozen=True)
class Source:
    """A pulled table: the rows stored of it, one per ``keys``, and the rules its rows are checked by."""
    name: str
    landed: str
    cursor: str
    columns: list[str]
    keys: list[str]
    order: tuple[str, ...]
    checked: Callable[[DataFrame], DataFrame]
    rules: Callable[[], list[quality.Rule]]


def _checked_catalog(rows: DataFrame) -> DataFrame:
    plain = rows.withColumns({START_AT: F.col("updated_at"), END_AT: F.lit(None).cast("timestamp")})
    return silver.product_projection(plain, keep=("extract_id",))


CATALOG = Source("product_catalog", "catalog_changes", "updated_at", bronze.PRODUCT_COLUMNS, ["product_id", "updated_at"],
                 ("extract_id",), _checked_catalog, quality.product_category_rules)
STOCK = Source("inventory", "stock_changes", "last_stock_update", bronze.INVENTORY_COLUMNS, ["inventory_id"],
               bronze.INVENTORY_ORDER, lambda rows: silver.inventory_projection(rows, keep=("extract_id",)),
               quality.inventory_rules)
SOURCES = (CATALOG, STOCK)


def _pending(rows: DataFrame, state: dict) -> DataFrame:
    """The rows of pulls after the last one stored; the filter reaches the scan."""
    return rows.where(F.col("extract_id") > state["extract_id"]) if state else rows


def _last(rows: DataFrame, cursor: str, state: dict) -> dict | None:
    """The state after ``rows``, or None if there are none."""
    last, reached = rows.agg(F.max("extract_id"), F.max(cursor).cast("string")).first()
    return None if last is None else {"extract_id": last, "cursor": max(reached, state.get("cursor", reached))}


def _replaced(spark: SparkSession, folder: str, root: str) -> bool:
    """Whether files that earlier pulls came from are gone or rewritten: then the source is another one."""
    files = input_files(spark, folder)
    known = f"{root}/files"
    replaced = is_published(spark, known) and not read_published(spark, known).join(files, files.columns, "left_anti").isEmpty()
    publish(files, known)
    return replaced


def _log(rows: DataFrame, source: Source, cursor_before: str | None) -> DataFrame:
    """One row per pull: its rows, those older than what earlier pulls reached, those rejected, and the cursor after it."""
    before = F.lit(cursor_before).cast("timestamp")
    by_pull = Window.orderBy("extract_id")  # one row per pull
    reached = rows.groupBy("extract_id").agg(F.max(source.cursor).alias("top")).select(
        "extract_id", F.greatest(F.max("top").over(by_pull), before).alias("cursor_after"),
        F.greatest(F.max("top").over(by_pull.rowsBetween(Window.unboundedPreceding, -1)), before).alias("_from"))
    counted = rows.join(reached, "extract_id").groupBy("extract_id", "cursor_after").agg(
        F.count("*").alias("pulled_rows"), F.count_if(F.col(source.cursor) < F.col("_from")).alias("older_rows"))
    failed: Column = F.lit(False)
    for rule in quality.drop_rules(source.rules()):
        failed = failed | ~rule.passes()
    rejected = source.checked(rows).groupBy("extract_id").agg(F.count_if(failed).alias("rejected_rows"))
    return counted.join(rejected, "extract_id", "left").select(
        "extract_id", "pulled_rows", "older_rows", F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        "cursor_after")


def pull(spark: SparkSession, source: Source, base: str, root: str) -> DataFrame:
    """Apply the pulls of ``source`` that have landed below ``base`` since the last run.

    Returns the stored rows: the winning copy per key with its ``extract_id``, and
    ``first_pull``, the pull that first brought the key. Below ``root`` lie the
    rows, the log and the rule counts of each pull. If landed files were
    rewritten, all pulls are applied anew.
    """
    root = f"{root}/{source.name}"
    log, rules, rows = f"{root}/log", f"{root}/rules", f"{root}/rows"
    landed = read_table(spark, base, source.landed)
    fresh = _replaced(spark, table_path(base, source.landed), root)

    # Each table has its own state, so that a stopped run goes on where it ended.
    for path, made in ((log, lambda new, state: _log(new, source, state.get("cursor"))),
                       (rules, lambda new, _: quality.audit(source.checked(new), source.rules(), source.name, by=("extract_id",)))):
        state = {} if fresh else stored_state(spark, path)
        new = _pending(landed, state)
        if after := _last(new, source.cursor, state):
            (append if state else publish)(made(new, state), path, state=after)

    state = {} if fresh else stored_state(spark, rows)
    new = _pending(landed, state)
    if after := _last(new, source.cursor, state):
        new = new.where(F.col(source.keys[0]).isNotNull()).select(
            *source.columns, "extract_id", F.col("extract_id").alias("first_pull"))
        both = read_published(spark, rows).unionByName(new) if state else new
        publish(latest_per_key(both, source.keys, [F.col(c) for c in source.order], first_pull=F.min("first_pull")),
                rows, state=after)
    return read_published(spark, rows) if is_published(spark, rows) else landed.select(
        *source.columns, "extract_id", F.col("extract_id").alias("first_pull"))


def pull_log(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """What each pull of a source brought, with the rows stored after it."""
    log = f"{root}/{source.name}/log"
    if not is_published(spark, log):
        return spark.createDataFrame([], PULL_LOG)
    first = read_published(spark, f"{root}/{source.name}/rows").groupBy(F.col("first_pull").alias("extract_id")).agg(
        F.count("*").alias("added"))
    so_far = F.sum(F.coalesce("added", F.lit(0))).over(Window.orderBy("extract_id"))  # one row per pull
    return read_published(spark, log).join(first, "extract_id", "left").select(
        F.lit(source.name).alias("table_name"), "extract_id", "pulled_rows", "older_rows", "rejected_rows",
        so_far.alias("stored_rows"), "cursor_after")


PULL_LOG = ("table_name string, extract_id bigint, pulled_rows bigint, older_rows bigint, rejected_rows bigint, "
            "stored_rows bigint, cursor_after timestamp")
