"""The sales dashboard, answered from the gold tables that the daily job stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.metrics import MODEL_MEASURES, TOTALS, Star, metrics, metrics_by_each
from tillbook.plans.refresh import run_daily_refresh, stored_star
from tillbook.plans.reports import TILES
from tillbook.session import warehouse_root
from tillbook.sources.tables import publish, read_published

DASHBOARD = "dashboard.tiles"


def tile_values(star: Star) -> DataFrame:
    """(tile, measure, label, value) of all tiles of the dashboard.

    Tiles that group by a dimension are taken from one job over all of them, the
    counters from one total; ``label`` is the group as text, months as their first day.
    Sales and customers are told apart only for the dimensions whose tiles count them.
    """
    asked: dict[str, set[str]] = {}
    for dimension, measures in TILES.values():
        if dimension:
            asked.setdefault(dimension, set()).update(measures)
    added = [d for d, measures in asked.items() if measures <= set(TOTALS)]
    grouped = metrics_by_each(star, [d for d in asked if d not in added]).unionByName(
        metrics_by_each(star, added, TOTALS), allowMissingColumns=True)
    total = metrics(star).select(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("value"),
                                 *MODEL_MEASURES)
    values = [F.struct(F.lit(d).alias("of"), F.lit(tile).alias("tile"), F.lit(m).alias("measure"),
                       F.col(m).cast("double").alias("amount"))
              for tile, (d, measures) in TILES.items() for m in measures]
    wanted = F.filter(F.array(*values), lambda v: v["of"].eqNullSafe(F.col("dimension")))
    return (grouped.unionByName(total).select("value", F.explode(wanted).alias("v"))
            .select("v.tile", "v.measure", F.col("value").alias("label"), F.col("v.amount").alias("value")))


def stored_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard as the last refresh left it."""
    return read_published(spark, f"{root}/{DASHBOARD}")


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily job to its end, then fill the dashboard from the tables it stored."""
    root = warehouse_root(spark, base)
    run_daily_refresh(spark, base, root)
    publish(tile_values(stored_star(spark, root)).coalesce(1), f"{root}/{DASHBOARD}")
    return stored_tiles(spark, root)
