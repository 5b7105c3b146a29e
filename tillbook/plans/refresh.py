"""The daily job: land, sync and extract the sources, then rebuild silver and gold.

Layers run in order and each table is read back from what was just written,
so every layer starts from stored data instead of a growing lineage, and a lost
executor only repeats the current table. The tables last: each run finds those of the
one before. Sale lines are appended to bronze, and only new pulls of the
product database are read; the other tables are written as new versions. A version is
current only when it is complete, so a failed run leaves the previous tables
readable, and running again on the same input gives the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import bronze, gold, quality, silver
from tillbook.operators.metrics import Star
from tillbook.plans import privacy
from tillbook.plans.warehouse import Warehouse, publish_checked
from tillbook.session import warehouse_root
from tillbook.sources import pulls
from tillbook.sources.landing import append_bronze, ingest_new_files, with_stored_files
from tillbook.sources.tables import append, is_published, publish, read_published, stored_state

# The tables the daily job writes, as layer.table, in layer order.
TABLES = (
    "bronze.transactions", "bronze.opportunity", "bronze.account", "bronze.product_catalog",
    "bronze.inventory", "silver.transactions", "silver.opportunity", "silver.account",
    "silver.product_category", "silver.inventory", "gold.dim_customer", "gold.dim_product",
    "gold.dim_calendar", "gold.fact_inventory", "gold.fact_sales",
)

#: The bronze tables that silver ones of another name are made from.
BRONZE_OF = {"product_category": "product_catalog"}


def ingest_transaction_files(spark: SparkSession, base: str) -> DataFrame:
    """Bronze rows of the landed CSV files that the bronze transactions do not hold from elsewhere.

    They are kept in the table ``landed.transactions`` of the warehouse. A file is
    loaded once, whenever it is found; the table grows by columns that later files bring.
    """
    w = Warehouse(spark, base)
    path = f"{warehouse_root(spark, base)}/landed.transactions"
    loaded = read_published(spark, path) if is_published(spark, path) else None
    known = w.raw("pos_transactions").select("source_file")
    new = ingest_new_files(w.raw("landing_lines"), known if loaded is None else known.union(loaded.select("source_file")))
    if loaded is None or not new.isEmpty():
        append(new, path)
    return read_published(spark, path)


def _content(rows: DataFrame) -> list:
    """A few numbers that tell whether loaded rows are still the same."""
    return list(rows.agg(F.count("*"), F.sum(F.xxhash64("source_file", "ingestion_timestamp", "transaction_id") % 2**31)).first())


def refresh_bronze_transactions(held: DataFrame, lines: DataFrame, path: str, load_time=None) -> DataFrame:
    """Bring the bronze sale lines at ``path`` up to date and return them.

    ``held`` are the lines loaded elsewhere, ``lines`` those of landed files. As
    long as all that was taken from ``held`` before is unchanged, only lines
    loaded since then and new files are appended. Otherwise the table is
    written anew, with the rows of landed files that nobody else holds.
    """
    spark = held.sparkSession
    state = stored_state(spark, path)
    newest = held.agg(F.max("ingestion_timestamp").cast("string")).first()[0]
    earlier = F.col("ingestion_timestamp") <= F.lit(state.get("loaded_to")).cast("timestamp")
    if state and state["content"] == _content(held.where(earlier)):
        stored = read_published(spark, path)
        later = held.where(~F.coalesce(earlier, F.lit(False)))
        # A file landed before and loaded elsewhere since then would count twice.
        if later.join(stored.select("source_file"), "source_file", "left_semi").isEmpty():
            files = later.select("source_file").union(stored.select("source_file"))
            new = append_bronze(later, ingest_new_files(lines, files, load_time=load_time))
            if not new.isEmpty():
                append(new, path, state={"loaded_to": newest, "content": _content(held)})
            return read_published(spark, path)
    known = with_stored_files(held, read_published(spark, path)) if state else held
    publish(append_bronze(known, ingest_new_files(lines, known, load_time=load_time)), path,
            state={"loaded_to": newest, "content": _content(held)})
    return read_published(spark, path)


def run_daily_refresh(spark: SparkSession, base: str, root: str, load_time=None) -> DataFrame:
    """Build all fifteen tables under ``root``; returns (table_name, row_count).

    Tables of one layer do not depend on each other, so each layer's tables
    are written by concurrent Spark jobs; the next layer starts when its inputs
    are stored. The counts of the quality rules are taken while the silver
    tables are written, and kept as ``audit.quality``.
    """
    w = Warehouse(spark, base, load_time)
    stored: dict[str, DataFrame] = {}

    def write_layer(tables: dict) -> list[DataFrame]:
        def write(item):
            name, build = item
            path = f"{root}/{name}"
            built = build(path)
            if built is not None:
                publish(built, path)
            return name, read_published(spark, path)

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            done = dict(pool.map(write, tables.items()))
        stored.update(done)
        return [done[name] for name in tables]

    def pulled(source: pulls.Source) -> DataFrame:
        return pulls.pull(spark, source, base, f"{root}/pulls")

    def append_sales(path: str) -> None:
        refresh_bronze_transactions(w.raw("pos_transactions"), w.raw("landing_lines"), path, load_time)

    write_layer({
        "bronze.transactions": append_sales,
        "bronze.opportunity": lambda _: bronze.sync_opportunities(w.raw("opportunity_extracts")),
        "bronze.account": lambda _: privacy.account_history(w.raw("account_extracts"), root),
        "bronze.product_catalog": lambda _: bronze.product_history(pulled(pulls.CATALOG)),
        "bronze.inventory": lambda _: bronze.inventory_latest(pulled(pulls.STOCK)),
    })

    def checked(table: str, rules: list[quality.Rule], clean) -> tuple:
        def write(path: str) -> None:
            publish_checked(spark, lambda s: read_published(s, f"{root}/bronze.{BRONZE_OF.get(table, table)}"), clean, path, table, rules)
        return f"silver.{table}", write

    silver_tables = dict([
        checked("transactions", quality.transactions_rules(), lambda rows, c: silver.clean_transactions(rows, counts=c)),
        checked("opportunity", quality.opportunity_rules(), silver.clean_opportunities),
        checked("account", quality.account_rules(), lambda rows, c: silver.clean_accounts(rows, load_time, c)),
        checked("product_category", quality.product_category_rules(), lambda rows, c: silver.clean_products(rows, load_time, c)),
        checked("inventory", quality.inventory_rules(), lambda rows, c: silver.clean_inventory(rows, load_time, c))])
    s_tx, s_opp, s_acc, s_prod, s_inv = write_layer(silver_tables)
    write_layer({
        "gold.dim_customer": lambda _: gold.dim_customer(s_acc),
        "gold.dim_product": lambda _: gold.dim_product(s_prod),
        "gold.dim_calendar": lambda _: gold.dim_calendar(spark),
        "gold.fact_inventory": lambda _: gold.fact_inventory(s_inv),
        "gold.fact_sales": lambda _: gold.fact_sales(s_tx, s_opp),
    })
    counts = [read_published(spark, f"{root}/{name}.rules") for name in silver_tables]
    publish(reduce(DataFrame.unionByName, counts).coalesce(1), f"{root}/audit.quality")

    # Counts of stored Parquet tables come from file metadata, not a scan.
    counts = [(name, stored[name].count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    return run_daily_refresh(spark, base, warehouse_root(spark, base))


def read_layer_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table written by the daily job (``layer.table``)."""
    return read_published(spark, f"{root}/{name}")


def tables_in_run(spark: SparkSession, root: str) -> list[str]:
    """The daily job's tables that have a current version under ``root``."""
    return [name for name in TABLES if is_published(spark, f"{root}/{name}")]



def stored_star(spark: SparkSession, root: str) -> Star:
    """The gold tables of the last daily job, ready for the metric model."""
    return Star(*[read_layer_table(spark, root, f"gold.{name}") for name in
                  ("fact_sales", "dim_customer", "dim_product", "dim_calendar")])
