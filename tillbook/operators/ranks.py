"""Ranks over whole tables without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``rank``: 1 for the first row by ``order``, without gaps.

    Rows are cut into ranges, which are stored with their number, since range borders
    come from a sample; the sizes of the ranges before it give a range its first rank.
    """
    cut = df.repartitionByRange(*order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    # One row per range.
    sizes = cut.groupBy("_piece").agg(F.count("*").alias("_n")).select(
        "_piece", (F.sum("_n").over(Window.orderBy("_piece")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_piece").orderBy(*order))
    return cut.withColumn("_at", within).join(F.broadcast(sizes), "_piece").select(
        *df.columns, (F.col("_before") + F.col("_at")).alias("rank"))
