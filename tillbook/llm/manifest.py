"""A Merkle manifest of a document table: one root digest, and a proof per document.

The documents of a source are the leaves of one tree, and the roots of the
sources are the leaves of a last one. A node is the digest of up to 16 nodes
below it. Trees are built in aligned segments of 4,096 leaves, each by a task of
its own, and the roots of the segments are the leaves of the next tier. A
segment is an append-only log: a node is written as soon as it is complete, so
parents follow their children (postorder). The place of a node in the log
follows from the sizes of the subtrees before it, so a proof finds the siblings
of a document without any search or pointer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.lines import LOWER, UPPER
from tillbook.llm.shared import corpus_table, stored

FANOUT = 16
#: Levels of a segment: it holds up to FANOUT ** SEGMENT_LEVELS leaves.
SEGMENT_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(**values: Column) -> Column:
    """The digest of a record: its values in order, each behind its length in bytes; ``-`` for null."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values.values())), 256)


# ------------------------------------------------------------ one segment

def height(leaves: int) -> int:
    """Levels above so many leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def completion_log(leaves: Sequence[str], levels: int) -> list[str]:
    """The leaves and all nodes above them, in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == FANOUT and level < levels:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(digest(*run), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def log_position(level: int, node: int, leaves: int) -> int:
    """Where the log over so many leaves holds a node: behind the leaves up to its
    last one, the nodes complete before that leaf, and the nodes between the two."""
    last = min((node + 1) * FANOUT**level, leaves) - 1
    before, span = last, FANOUT
    while span <= last:
        before, span = before + last // span, span * FANOUT
    return before + level


def sibling_paths(log: Sequence[str], leaves: int, levels: int, above: Sequence[str]) -> list[list[str]]:
    """For each leaf of a segment, the siblings before it and those after it, level by
    level up to the last root; ``above`` is the path of the segment's own root."""
    paths = [list(above)]
    for level in reversed(range(levels)):
        nodes = [log[log_position(level, i, leaves)] for i in range(-(-leaves // FANOUT**level))]
        runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        paths = [["".join(run[:i]), "".join(run[i + 1:]), *paths[n]] for n, run in enumerate(runs) for i in range(len(run))]
    return paths


def folded(leaf: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    return reduce(lambda node, i: digest(path[i], node, path[i + 1]), range(0, len(path), 2), leaf)


# ------------------------------------------------------------ whole trees

def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are cut into ranges, which are stored with their number, so that a
    large tree is spread over many tasks; the sizes of the ranges before it
    give the place of a range's first row.
    """
    cut = stored(rows.repartitionByRange("tree", *order).withColumn("piece", F.spark_partition_id()), "leaves")
    tree = Window.partitionBy("tree")
    sizes = cut.groupBy("tree", "piece").agg(F.count("*").alias("n")).select(
        "tree", "piece", (F.sum("n").over(tree.orderBy("piece")) - F.col("n")).alias("before"),
        F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "piece").orderBy(*order))
    return cut.withColumn("place", place).join(sizes, ["tree", "piece"]).select(
        *rows.columns, (F.col("before") + F.col("place") - 1).alias("at"), "size")


def _segments(nodes: DataFrame, levels: int, carried: Sequence[str] = ()) -> DataFrame:
    """Build each aligned run of ``nodes`` (tree, at, size, digest): its log and root, beside the carried columns."""
    span = FANOUT**levels

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            logs = [completion_log([n["digest"] for n in nodes], min(levels, height(size)))
                    for nodes, size in zip(batch["nodes"], batch["size"])]
            yield batch.assign(log=logs, root=[log[-1] for log in logs])

    grouped = nodes.groupBy("tree", F.floor(F.col("at") / span).alias("segment"), "size").agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", *carried))).alias("nodes"))
    schema = ", ".join(f"{c} {t}" for c, t in grouped.dtypes)
    return grouped.mapInPandas(build, f"{schema}, log array<string>, root string")


def build_trees(leaves: DataFrame, levels: int, carried: Sequence[str] = ()) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of segments over ``leaves``, and the ``root`` of each ``tree`` with the tier that holds it."""
    span, tiers, nodes = FANOUT**levels, [], leaves
    while not tiers or not nodes.isEmpty():
        tiers.append(stored(_segments(nodes, levels, () if tiers else carried), "merkle-log"))
        nodes = tiers[-1].where(F.col("size") > span).select(
            "tree", F.col("segment").alias("at"), F.ceil(F.col("size") / span).alias("size"), F.col("root").alias("digest"))
    roots = [tier.where(F.col("size") <= span).select("tree", "root", F.lit(i).alias("tier")) for i, tier in enumerate(tiers)]
    return tiers, reduce(DataFrame.unionByName, roots)


def _with_paths(segments: DataFrame, levels: int, schema: str, row: Callable[[tuple, dict, list], dict]) -> DataFrame:
    """What ``row(segment, node, path)`` gives for each node that ``segments`` were built over."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                paths = sibling_paths(s.log, len(s.nodes), min(levels, height(s.size)), s.path)
                yield pd.DataFrame([row(s, node, path) for node, path in zip(s.nodes, paths)], dtype=object)
    return segments.mapInPandas(extract, schema)


def segments_with_paths(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest tier, with the ``path`` from the root of each segment to the last root.

    ``tops`` has the path of each tree's root: (tree, tier, subroot, path).
    """
    above = None
    for i in reversed(range(len(tiers))):
        roots = tops.where(F.col("tier") == i).select("tree", F.lit(0).cast("long").alias("segment"), "subroot", "path")
        known = tiers[i].join(roots if above is None else roots.unionByName(above), ["tree", "segment"])
        above = _with_paths(known, levels, "tree string, segment long, subroot string, path array<string>",
                            lambda s, node, path: {"tree": s.tree, "segment": node["at"], "subroot": s.subroot, "path": path})
    return known


def document_proofs(docs: DataFrame, levels: int = SEGMENT_LEVELS) -> DataFrame:
    """Digest and proof of every document: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).

    ``docs`` may have a column ``altered``: the digest of the document as it is
    found now, null if nobody changed it. The root is folded from that digest
    and the siblings on record, and ``verified`` tells whether it still is the
    manifest's root. Rows that share a ``doc_id`` are leaves of their own, in
    the order of their digests; a null ``doc_id`` comes first and a null source
    is a source of its own. An empty table gives no rows.
    """
    leaf = record_digest(**{c: F.col(c) for c in FIELDS})
    altered = F.col("altered") if "altered" in docs.columns else F.lit(None).cast("string")
    # Sources in the order of their bytes, null before all others.
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0"))
    leaves = numbered(docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), altered.alias("altered")),
                      ["doc_id", "digest"])
    tiers, roots = build_trees(leaves, levels, ["doc_id", "altered"])
    subroots = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"),
                                     "tier"), ["source"])
    top_tiers, top = build_trees(subroots, levels, ["source", "tier"])
    root = (top.first() or {"root": None})["root"]
    ends = top.select("tree", "tier", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path"))
    sources = _with_paths(
        segments_with_paths(top_tiers, ends, levels), levels, "tree string, tier int, subroot string, path array<string>",
        lambda s, node, path: {"tree": node["source"], "tier": node["tier"], "subroot": node["digest"], "path": path})
    key = docs.schema["doc_id"].dataType.simpleString()
    proven = _with_paths(
        segments_with_paths(tiers, stored(sources, "merkle-sources"), levels), levels,
        f"doc_id {key}, leaf string, subroot string, proof_sha256 string, folded_root string",
        lambda s, node, path: {"doc_id": node["doc_id"], "leaf": node["digest"], "subroot": s.subroot,
                               "proof_sha256": digest(*path), "folded_root": folded(node["altered"] or node["digest"], path)})
    return proven.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.lit(root)).alias("verified"))


def audited_documents(spark: SparkSession, folder: str, levels: int = SEGMENT_LEVELS) -> DataFrame:
    """Proofs of all documents of the corpus, where a fifth of them (by checksum of the id)
    is presented in lower case: the proofs must show each such change."""
    docs = corpus_table(spark, folder, "documents").select(*FIELDS)
    lower = {c: F.translate(c, UPPER, LOWER) if c == "text" else F.col(c) for c in FIELDS}
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return document_proofs(docs.withColumn("altered", F.when(chosen, record_digest(**lower))), levels)
