"""Incremental refreshes with Structured Streaming.

Each job reads a folder of append-only Parquet files as a stream, processes
whatever arrived since its last run with ``trigger(availableNow=True)`` and
stops. Progress lives in the checkpoint folder, so a stopped or restarted run
neither skips nor repeats input.

* ``refresh_fact_sales``: new sale lines are cleaned and enriched with the deal
  table as it stands when they are processed (a stream-static join), then
  appended to the fact through the exactly-once file sink.
* ``refresh_inventory``: each stock pull is upserted into the latest-state
  inventory; the new state and its silver table are published as new versions.
* ``refresh_clean_products``: catalog pulls are cleaned and only versions not
  already in the output are appended, so repeats across batches appear once.
  The output is partitioned by the month of the version, and a batch is compared
  with its own months alone: no state grows with the stream.
* ``refresh_sales_by_hour``: each batch adds its sums per store, hour and sale, and
  reading the table adds them up. So a line arriving weeks late still counts in
  its hour, and the stream keeps no state at all.
* ``refresh_low_stock``: each stock pull may begin, end, join or split the times at which a
  position was low. These are worked out again for the positions of the pull
  alone and appended; reading the table takes the newest ones of each position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product
from tillbook.operators import bronze, gold, quality, silver
from tillbook.operators.shortages import low_stock_episodes
from tillbook.sources.tables import (
    commit_batch, is_published, publish, read_batches, read_published,
)


def _source(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_fact_sales(spark: SparkSession, source: str, schema, opportunities: DataFrame,
                       target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append the fact rows of sale lines that landed since the last run.

    The most frequent deal names are counted in the landed files before the stream starts,
    so that the lines of a popular deal do not meet in one task.
    """
    lines = silver.clean_transactions(_source(spark, source, schema, max_files_per_trigger))
    names = gold.frequent_names(spark.read.schema(schema).parquet(source))
    fact = gold.fact_sales(lines, opportunities, spark.createDataFrame(names.collect(), names.schema))
    _run(fact.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def refresh_inventory(spark: SparkSession, source: str, schema, state_root: str, silver_root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None, at=None) -> None:
    """Upsert each new stock pull into the latest-state inventory and republish
    the silver inventory. Re-applying a pull changes nothing, so a batch retried
    after its commit is harmless."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = read_published(spark, state_root) if is_published(spark, state_root) else None
        publish(bronze.upsert_inventory(current, batch), state_root)
        state = read_published(spark, state_root).select(*bronze.INVENTORY_COLUMNS)
        publish(silver.clean_inventory(state, at), silver_root)

    stream = _source(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def clean_catalog_rows(rows: DataFrame) -> DataFrame:
    """Business-active catalog rows cleaned as in the silver products, with the
    drop rules applied; one column per product attribute (no history)."""
    history_free = rows.withColumn("__START_AT", F.col("updated_at")).withColumn(
        "__END_AT", F.lit(None).cast("timestamp"))
    kept = quality.enforce(silver.product_projection(history_free), quality.product_category_rules())
    return kept.select("product_id", "product_name", "category", "subcategory", "brand", "unit_price",
                       "product_segment", "supplier_name", "launch_date", "updated_at")


def refresh_clean_products(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Append cleaned product versions not already in the output table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = clean_catalog_rows(batch).dropDuplicates().withColumn("month", F.date_format("updated_at", "yyyy-MM"))
        months = [r["month"] for r in rows.select("month").distinct().collect()]  # a few dozen at most
        seen = read_batches(spark, target, rows.schema).where(F.col("month").isin(months))
        cond = None
        for c in rows.columns:
            eq = rows[c].eqNullSafe(seen[c])
            cond = eq if cond is None else cond & eq
        commit_batch(rows.join(seen, cond, "left_anti"), target, batch_id, ["month"])

    stream = _source(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def clean_products_table(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target).drop("month")


def refresh_sales_by_hour(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Add the sums of the lines that arrived since the last run, late ones included."""

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = silver.transactions_projection(batch).where("transaction_id is not null and transaction_timestamp is not null")
        commit_batch(lines.groupBy(
            "store_id", F.date_trunc("hour", "transaction_timestamp").alias("hour_start"), "transaction_id"
        ).agg(F.sum(long_product(F.col("selling_price"), F.col("quantity"))).alias("revenue"),
              F.count(F.lit(1)).alias("lines")), target, batch_id)

    stream = _source(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(add), checkpoint)


def sales_by_hour_table(spark: SparkSession, target: str) -> DataFrame:
    """Hourly sales per store: the sums of all batches added up."""
    return read_batches(spark, target).groupBy("store_id", "hour_start").agg(
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
        F.count_distinct("transaction_id").cast("long").alias("transactions"))


def refresh_low_stock(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Bring the low-stock episodes up to date with the stock pulls that arrived since the last run."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("inventory_id is not null").select(*bronze.INVENTORY_COLUMNS, "extract_id")
        commit_batch(rows, f"{target}/states", batch_id)
        touched = rows.select("inventory_id").distinct()
        states = read_batches(spark, f"{target}/states", rows.schema).join(touched, "inventory_id", "left_semi")
        # A position whose episodes are gone gets a row without one, which replaces them.
        found = touched.join(low_stock_episodes(states), "inventory_id", "left").withColumn("batch", F.lit(batch_id))
        commit_batch(found, f"{target}/episodes", batch_id)

    stream = _source(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def low_stock_table(spark: SparkSession, target: str) -> DataFrame:
    """The low-stock episodes of every position as of its latest pull."""
    rows = read_batches(spark, f"{target}/episodes")
    newest = rows.groupBy("inventory_id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["inventory_id", "batch"], "left_semi").where("low_from is not null").select(
        "inventory_id", "low_from", "low_until", "product_id", "store_id", "lowest_stock")
