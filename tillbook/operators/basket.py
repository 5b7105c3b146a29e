"""Frequent product pairs in market baskets.

A basket is the set of distinct items of one sale. Only items that are
themselves in at least ``min_baskets`` baskets can be part of a frequent pair
(a pair is never in more baskets than either item), so items are counted first
and baskets are pruned to frequent items before any pair is formed.

The items of an ordinary basket are gathered in one row, which gives its pairs. A
basket with more than ``chunk_items`` frequent items would make that row too long. It is
split by a hash of the item into about size / chunk_items chunks, and its rows are joined
with themselves on (basket, chunk, chunk): every pair of chunks (a chunk with itself
included) is its own group of at most a few times ``chunk_items`` rows per side, and every
unordered pair of items still meets in exactly one group. Pair counts are combined per
task before the shuffle, so the shuffle carries one row per pair and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.popular import lookup_popular

CHUNK_ITEMS = 256


def frequent_pairs(lines: DataFrame, basket: str, item: str, min_baskets: int,
                   chunk_items: int = CHUNK_ITEMS) -> DataFrame:
    """(product_a, product_b, baskets, support, confidence) for every unordered
    pair with product_a < product_b held together by at least ``min_baskets``
    baskets. support = baskets / all baskets; confidence = baskets / baskets
    holding product_a."""
    # The (basket, item) rows are read by several passes (counts, pruning,
    # sizing, pairing): stored once, with a reliable checkpoint.
    incidence = (lines.filter(F.col(basket).isNotNull() & F.col(item).isNotNull())
                 .select(F.col(basket).alias("_b"), F.col(item).alias("_i")).distinct()).checkpoint()
    all_baskets = incidence.agg(F.count_distinct("_b")).scalar()
    item_baskets = incidence.groupBy("_i").agg(F.count(F.lit(1)).alias("_n"))
    frequent = item_baskets.filter(F.col("_n") >= min_baskets)
    pruned = lookup_popular(incidence, frequent, "_i", F.desc("_n")).select("_b", "_i")

    large = pruned.groupBy("_b").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > chunk_items).checkpoint()
    items = pruned.join(large, "_b", "left_anti").groupBy("_b").agg(F.sort_array(F.collect_list("_i")).alias("_items"))
    pairs = items.select("_items", F.posexplode("_items").alias("_at", "product_a")).select(
        "product_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("product_b"))

    chunks = F.ceil(F.col("_size") / F.lit(chunk_items)).cast("int")
    placed = (pruned.join(large, "_b")
              .select("_b", "_i", chunks.alias("_k"),
                      F.pmod(F.xxhash64("_i"), chunks).cast("int").alias("_c")))
    # Left rows meet every chunk at or after their own, right rows every chunk
    # at or before theirs.
    left = placed.select("_b", F.col("_c").alias("_ca"),
                         F.explode(F.sequence(F.col("_c"), F.col("_k") - 1)).alias("_cb"),
                         F.col("_i").alias("_x"))
    right = placed.select("_b", F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_ca"),
                          F.col("_c").alias("_cb"), F.col("_i").alias("_y"))
    met = left.join(right, ["_b", "_ca", "_cb"])
    met = met.filter((F.col("_ca") < F.col("_cb")) | (F.col("_x") < F.col("_y")))
    apart = met.select(F.least("_x", "_y").alias("product_a"), F.greatest("_x", "_y").alias("product_b"))
    return _with_rates(pairs.unionByName(apart), frequent, all_baskets, min_baskets)


def _with_rates(pairs: DataFrame, frequent: DataFrame, all_baskets, min_baskets: int) -> DataFrame:
    """Count each pair's baskets, keep the frequent pairs, add support and confidence."""
    pairs = (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
             .filter(F.col("baskets") >= min_baskets))
    support_of_a = frequent.select(F.col("_i").alias("product_a"), F.col("_n").alias("_na"))
    return pairs.join(support_of_a, "product_a").select(
        "product_a", "product_b", F.col("baskets").cast("long"),
        (F.col("baskets") / all_baskets).cast("double").alias("support"),
        (F.col("baskets") / F.col("_na")).cast("double").alias("confidence"))
