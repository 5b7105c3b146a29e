"""Allow and block lists for page addresses.

A list entry names a host with all its subdomains and the start of a path. An
address can only match entries of its host's suffixes with a prefix of its
path, so it is looked up under those few canonical keys. A blocked Bloom
filter of the listed keys, which is small enough to send to every task, stops
almost all of them; a hash join with the list itself removes what passed wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.lines import LOWER, UPPER
from tillbook.llm.shared import corpus_table, whole_rows

#: Bits per key, bits set for each key, and the filter's largest size in blocks of 512 bits (64 MB).
#: A longer list lets more keys pass to the join, and the results stay the same.
BITS_PER_KEY, BITS_SET, MOST_BLOCKS = 12, 8, 2**20


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _block_and_bits(key: Column, blocks: int) -> list[Column]:
    """The key's block and, for each bit it sets there, the bit's number."""
    one, two = F.xxhash64(key), F.xxhash64(F.lit(1), key)
    bits = [F.shiftrightunsigned(two, 7 * i).bitwiseAND(511) for i in range(BITS_SET)]
    return [F.pmod(one, F.lit(blocks)).cast("int").alias("block"), F.array(*bits).alias("bits")]


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column ``key``: one row of eight 64-bit words per block.

    The blocks are made by grouping; only they reach the driver, ``MOST_BLOCKS`` at most.
    """
    blocks = min(MOST_BLOCKS, 1 + keys.count() * BITS_PER_KEY // 512)
    word = [F.bit_or(F.when(F.floor(F.col("bit") / 64) == w, F.expr("shiftleft(1L, cast(bit % 64 as int))"))
                     .otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(8)]
    rows = (keys.select(*_block_and_bits(F.col("key"), blocks)).select("block", F.explode("bits").alias("bit"))
            .groupBy("block").agg(*word).collect())
    table = np.zeros((blocks, 8), np.int64)
    for row in rows:
        table[row[0]] = row[1:]
    return table


def possible_hits(keys: DataFrame, table: np.ndarray) -> DataFrame:
    """The rows whose column ``key`` may be in the filter."""
    words = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_hold(block: pd.Series, bits: pd.Series) -> pd.Series:
        if not len(block):
            return pd.Series([], dtype=bool)
        bit = np.stack(bits.to_numpy()).astype(np.int64)
        word = words.value[block.to_numpy()[:, None], bit // 64]
        return pd.Series(((word >> (bit % 64)) & 1).all(axis=1))

    return keys.where(may_hold(*_block_and_bits(F.col("key"), len(table))))


def judge_addresses(pages: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``row`` (all columns of ``pages``), ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has (host, path, verdict): an entry fits its host and all
    subdomains where the path starts with the entry's, and the longest entry
    that fits decides. Addresses without one get ``default`` and a null rule.
    A null address, or one without ``://``, has an empty host and path. Entries
    listed twice with different verdicts block.
    """
    host, path = address_parts(F.col(f"`{url}`"))
    judged = whole_rows(pages, host=host, path=path)
    entries = listed.groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("host_length")).agg(
        F.max("verdict").alias("verdict"))
    # Paths are looked up at the lengths that the list has; addresses bound their number.
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    addresses = judged.select("host", "path").where("host <> ''").distinct()
    looked_up = addresses.select("host", "path", F.explode(suffixes).alias("suffix")).select(
        "host", "path", "suffix", F.explode(F.array(*map(F.lit, lengths)) if lengths else
                                            F.array().cast("array<int>")).alias("n")).where("length(path) >= n")
    keys = looked_up.select("host", "path", F.length("suffix").alias("host_length"),
                            F.concat("suffix", F.expr("left(path, n)")).alias("key"))
    hits = possible_hits(keys, bloom_filter(entries.select("key"))).join(
        entries.hint("shuffle_hash"), ["key", "host_length"])
    best = hits.groupBy(F.col("host").alias("h"), F.col("path").alias("p")).agg(
        F.max(F.struct(F.length("key"), "host_length", F.col("key").alias("rule"), "verdict")).alias("best"))
    return (judged.join(best, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left")
            .select("row", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


#: Hosts and paths that the page filter blocks or allows.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_rules(spark: SparkSession) -> DataFrame:
    rules = [F.struct(F.lit(r[:r.index("/")]).alias("host"), F.lit(r[r.index("/"):]).alias("path"),
                      F.lit(v).alias("verdict")) for r, v in PAGE_RULES.items()]
    return spark.range(1).select(F.inline(F.array(*rules)))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page address of the crawl."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return judge_addresses(pages, page_rules(spark)).select("row.page_id", "host", "path", "rule", "verdict")
