"""When inventory positions ran low on stock, and when they recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import quality, silver
from tillbook.operators.asof import as_of_lookup
from tillbook.operators.bronze import INVENTORY_ORDER
from tillbook.operators.changes import END_AT, START_AT, history_from_versions, latest_per_key


def low_stock_episodes(pulls: DataFrame) -> DataFrame:
    """One row per unbroken run of low states of a position, from all stock states pulled.

    ``low_until`` is the time of the first state after the run, NULL while stock is still low. Of
    several rows for one position and time the last pulled counts, so repeats change nothing.
    States without a usable product are left out. The runs are the status history of the
    position; a point-in-time lookup then brings each low state to its run, so a position with
    very many states is never gathered in one task.
    """
    states = latest_per_key(pulls.filter(F.col("inventory_id").isNotNull()), ["inventory_id", "last_stock_update"],
                            [F.col(c) for c in (*INVENTORY_ORDER, "reorder_level")])
    usable = quality.enforce(silver.inventory_projection(states), quality.inventory_rules()).select(
        "inventory_id", "last_stock_update", "product_id", "store_id", "stock_quantity", "inventory_status").checkpoint()
    low = F.col("inventory_status") == "LOW_STOCK"
    episodes = history_from_versions(usable, ["inventory_id"], "last_stock_update", ["inventory_status"]).filter(low).select(
        "inventory_id", F.col(START_AT).alias("low_from"), F.col(END_AT).alias("low_until"), "product_id", "store_id").checkpoint()
    placed = as_of_lookup(usable.filter(low).select("inventory_id", "last_stock_update", "stock_quantity"), episodes,
                          "inventory_id", "last_stock_update", "inventory_id", "low_from", "low_until", ["low_from"], "episode")
    lowest = placed.groupBy("inventory_id", F.col("episode__low_from").alias("low_from")).agg(
        F.min("stock_quantity").alias("lowest_stock"))
    return episodes.join(lowest, ["inventory_id", "low_from"])
