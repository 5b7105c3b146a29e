"""Exact medians of groups that may be larger than any task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """The median of ``value`` per ``keys`` as a double; of an even number of rows, the mean
    of the two middle values. NULL values are skipped; a NULL key is a group like any other.

    Equal values are counted before the shuffle. The counts are cut into ranges by
    (keys, value), so a group with very many different values spans several tasks. The sizes
    of its ranges tell which of them hold its middle, and only those are searched. Ranges are
    stored before use, since their borders come from a sample.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    cut = counts.repartitionByRange(*keys, value).withColumn("_piece", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    sizes = cut.groupBy("_piece", *keys).agg(F.sum("_n").alias("_size")).select(
        F.col("_piece").alias("_p"), *[F.col(k).alias(f"_k_{k}") for k in keys], "_size",
        (F.sum("_size").over(group.orderBy("_piece")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("_all"))
    middles = sizes.withColumns({"_low": F.ceil(F.col("_all") / 2), "_high": F.floor(F.col("_all") / 2) + 1}).filter(
        (F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_size") >= F.col("_low")))

    same = F.col("_piece") == F.col("_p")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_piece", *keys).orderBy(value))
    found = cut.join(middles, same).withColumn("_upto", upto)

    def at(position: str):
        holds = (F.col("_upto") >= F.col(position)) & (F.col("_upto") - F.col("_n") < F.col(position))
        return F.max(F.when(holds, F.col(value))).cast("double")

    return found.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias(name))
