"""Point-in-time lookup of a versioned (SCD type 2) table.

Each fact row is matched to the version of its key valid at the row's time:
``start <= ts < end``, an open (NULL) end meaning "still valid". The versions of
one key never overlap, so at most one matches and no row is repeated.

Rows and versions are joined on key and month: a version is listed once for
each month it covers within the time span of the facts. So a row meets only the
versions of its own month, and a key with a large share of all rows is spread
over its months before adaptive execution splits what is still hot. Rows with a
NULL key or time never match and are spread instead of hashing to one partition.

Both sides are shuffled. The versions by month are many times the stored table, by
whose size alone Spark would judge whether one process can hold them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SPREAD = 4096


def as_of_lookup(facts: DataFrame, versions: DataFrame, fact_key: str, fact_time: str,
                 version_key: str, start: str, end: str, attributes: Sequence[str],
                 prefix: str, spread_by: Sequence[str] = ()) -> DataFrame:
    """Left join each fact row to the version valid at ``fact_time``; the
    version's ``attributes`` arrive as ``{prefix}__{name}``."""
    spread = [c for c in spread_by if c in facts.columns] or facts.columns
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in spread])) % NULL_KEY_SPREAD).cast("string")
    unmatched = F.col(fact_key).isNull() | F.col(fact_time).isNull()
    left = (facts.withColumn("_nk", unmatched)
            .withColumn("_k", F.when(unmatched, salt).otherwise(F.col(fact_key).cast("string")))
            .withColumn("_month", F.trunc(fact_time, "month")))
    span = facts.agg(F.struct(F.min(fact_time).alias("low"), F.max(fact_time).alias("high"))).scalar()
    until = F.least(F.col(end), span["high"])  # the smaller of those that are not NULL
    months = F.sequence(F.trunc(F.greatest(F.col(start), span["low"]), "month"), F.trunc(until, "month"),
                        F.expr("interval 1 month"))
    right = versions.where((F.col(start) <= span["high"]) & (F.col(end).isNull() | (
        (F.col(end) > span["low"]) & (F.col(end) > F.col(start))))).select(
        F.lit(False).alias("_vnk"), F.col(version_key).cast("string").alias("_vk"),
        F.col(start).alias("_vstart"), F.col(end).alias("_vend"), F.explode(months).alias("_vmonth"),
        *[F.col(a).alias(f"{prefix}__{a}") for a in attributes])
    cond = ((left["_nk"] == right["_vnk"]) & (left["_k"] == right["_vk"]) & (left["_month"] == right["_vmonth"])
            & (right["_vstart"] <= left[fact_time])
            & (right["_vend"].isNull() | (left[fact_time] < right["_vend"])))
    return left.join(right.hint("merge"), cond, "left").drop("_nk", "_k", "_month", "_vnk", "_vk", "_vstart", "_vend", "_vmonth")
