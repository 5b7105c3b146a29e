"""The retail build wired from raw tables to the star.

``Warehouse(spark, base)`` reads the landed source tables under ``base``
(``<base>/<name>.parquet``) and exposes every bronze, silver and gold table as
a property, each built once per object.

``Warehouse.of(spark, base)`` is the stored form used by the reports. Each
table is written as Parquet the first time anyone needs it, below the lasting
warehouse of the input folder, and later sessions find it there. Every report then
reads the stored star instead of rebuilding it from the raw files, with column
pruning and filter pushdown into those files. The stored tables belong to one state of the
input files and of the code that builds them: where either has changed, they
are built anew. Silver tables are stored with the counts of their rules.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from functools import cache, cached_property
from importlib import resources

from pyspark.sql import DataFrame, Observation, SparkSession

from tillbook.operators import bronze, gold, quality, silver
from tillbook.operators.metrics import Star
from tillbook.session import warehouse_root
from tillbook.sources import pulls
from tillbook.sources.tables import input_signature, is_published, publish, read_published, read_table

_SHARED: dict = {}
_SHARED_LOCK = threading.Lock()


@cache
def _code_version() -> str:
    """Changes whenever the code that builds the tables does."""
    code = [file.read_bytes() for part in ("functions", "operators")
            for file in sorted(resources.files(f"tillbook.{part}").iterdir(), key=lambda f: f.name) if file.name.endswith(".py")]
    return hashlib.sha1(b"".join(code)).hexdigest()


def counting_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for writes that count on the way.

    A session that has held an ``Observation`` can no longer be sent to tasks, and some
    Spark ML models carry their session along. So none is ever made in the caller's own.
    """
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def publish_checked(spark: SparkSession, bronze_table: Callable[[SparkSession], DataFrame],
                    clean: Callable[[DataFrame, Observation], DataFrame], path: str, table: str, rules: list[quality.Rule]) -> None:
    """Clean a stored bronze table into a silver one and write, counted in the same pass, how
    many rows passed each of its rules, as ``<path>.rules``."""
    counts = Observation()
    publish(clean(bronze_table(counting_session(spark)), counts), path)
    publish(quality.counted_rules(spark, counts, rules, table), f"{path}.rules")


class Warehouse:
    def __init__(self, spark: SparkSession, base: str, load_time=None, root: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.load_time = load_time
        self.root = root
        self._lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, base: str) -> "Warehouse":
        """The shared warehouse over ``base``, with stored tables."""
        state = input_signature(spark, base)
        key = (id(spark.sparkContext), base.rstrip("/"), state)
        with _SHARED_LOCK:
            found = _SHARED.get(key)
            if found is None:
                name = hashlib.sha1(f"{state} {_code_version()}".encode()).hexdigest()[:16]
                found = _SHARED[key] = cls(spark, base, root=f"{warehouse_root(spark, base)}/derived/{name}")
            return found

    def _keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.root is None:
            return build()
        path = f"{self.root}/{name}"
        with self._lock:
            if not is_published(self.spark, path):
                publish(build(), path)
        return read_published(self.spark, path)

    def _keep_checked(self, name: str, bronze_name: str, rules: list[quality.Rule],
                      clean: Callable[[DataFrame, Observation | None], DataFrame]) -> DataFrame:
        bronze_table = getattr(self, bronze_name)
        if self.root is None:
            return clean(bronze_table, None)

        def again(spark: SparkSession) -> DataFrame:
            if bronze_name == "bronze_transactions":
                return read_table(spark, self.base, "pos_transactions")
            return read_published(spark, f"{self.root}/{bronze_name}")

        path = f"{self.root}/silver_{name}"
        with self._lock:
            if not is_published(self.spark, f"{path}.rules"):
                publish_checked(self.spark, again, clean, path, name, rules)
        return read_published(self.spark, path)

    def _pulled(self, source: pulls.Source) -> DataFrame:
        """All rows of a pulled source; where tables are stored, only new pulls are read."""
        if self.root is None:
            return self.raw(source.landed)
        return pulls.pull(self.spark, source, self.base, f"{warehouse_root(self.spark, self.base)}/pulls")

    def kept(self, name: str, build: Callable[["Warehouse"], DataFrame]) -> DataFrame:
        """A table of a job of its own, stored beside the others."""
        return self._keep(name, lambda: build(self))

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    # ---- bronze
    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return self.raw("pos_transactions")

    @cached_property
    def bronze_opportunity(self) -> DataFrame:
        return self._keep("bronze_opportunity", lambda: bronze.sync_opportunities(self.raw("opportunity_extracts")))

    @cached_property
    def bronze_account(self) -> DataFrame:
        return self._keep("bronze_account", lambda: bronze.account_history(self.raw("account_extracts")))

    @cached_property
    def bronze_product_catalog(self) -> DataFrame:
        return self._keep("bronze_product_catalog", lambda: bronze.product_history(self._pulled(pulls.CATALOG)))

    @cached_property
    def bronze_inventory(self) -> DataFrame:
        return self._keep("bronze_inventory", lambda: bronze.inventory_latest(self._pulled(pulls.STOCK)))

    # ---- silver
    @cached_property
    def silver_lines(self) -> DataFrame:
        """Silver sales lines that still carry their load time, for jobs that
        compare the sale time with the time the line was loaded."""
        return self._keep_checked("transactions", "bronze_transactions", quality.transactions_rules(),
                                  lambda rows, counts: silver.clean_transactions(rows, ("ingestion_timestamp",), counts))

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return self.silver_lines.drop("ingestion_timestamp")

    @cached_property
    def silver_opportunity(self) -> DataFrame:
        return self._keep_checked("opportunity", "bronze_opportunity", quality.opportunity_rules(), silver.clean_opportunities)

    @cached_property
    def silver_account(self) -> DataFrame:
        return self._keep_checked("account", "bronze_account", quality.account_rules(),
                                  lambda rows, counts: silver.clean_accounts(rows, self.load_time, counts))

    @cached_property
    def silver_product_category(self) -> DataFrame:
        return self._keep_checked("product_category", "bronze_product_catalog", quality.product_category_rules(),
                                  lambda rows, counts: silver.clean_products(rows, self.load_time, counts))

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return self._keep_checked("inventory", "bronze_inventory", quality.inventory_rules(),
                                  lambda rows, counts: silver.clean_inventory(rows, self.load_time, counts))

    # ---- gold
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep("dim_customer", lambda: gold.dim_customer(self.silver_account))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep("dim_product", lambda: gold.dim_product(self.silver_product_category))

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return gold.dim_calendar(self.spark)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._keep("fact_inventory", lambda: gold.fact_inventory(self.silver_inventory))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._keep("fact_sales", lambda: gold.fact_sales(self.silver_transactions, self.silver_opportunity))

    @cached_property
    def star(self) -> Star:
        return Star(self.fact_sales, self.dim_customer, self.dim_product, self.dim_calendar)
