"""Roots and depths of a parent-pointer forest, computed by pointer jumping.

Each node points at its parent (or at itself when it is a root). Every round
replaces a node's pointer by its pointer's pointer, so a chain of length L is
resolved in about log2(L) rounds; each round is one equi-join of the node table
with itself on the pointer. Lineage is cut with ``checkpoint()`` to the
cluster's checkpoint folder every few rounds so a lost executor never has to
replay the whole loop.

Cycles: a node whose path never reaches a root belongs to (or leads into) a
cycle. While jumping, each node also carries the minimum id on the path it has
covered; once the rounds stop making progress the remaining nodes all lead into
cycles, the pointer of each sits on its cycle and the minimum over a window of
at least the cycle's length is the cycle's smallest id. That node becomes the
root of its component: its parent edge is cut and the forest is solved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 2


def _valid_parents(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, parent) with parent NULL unless it names another node of the set."""
    ids = nodes.select(F.col(id_col).alias("_pid"))
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    return (edges.join(ids, edges["parent"] == ids["_pid"], "left")
            .select("id", F.when(F.col("_pid").isNotNull(), F.col("parent")).alias("parent")))


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-jumping round over (id, ptr, depth, wmin, done)."""
    nxt = state.select(F.col("id").alias("_nid"), F.col("ptr").alias("_nptr"),
                       F.col("depth").alias("_ndepth"), F.col("wmin").alias("_nwmin"),
                       F.col("done").alias("_ndone"))
    joined = state.join(nxt, state["ptr"] == nxt["_nid"], "left")
    return joined.select(
        "id",
        F.col("_nptr").alias("ptr"),
        (F.col("depth") + F.col("_ndepth")).alias("depth"),
        F.least(F.col("wmin"), F.col("_nwmin")).alias("wmin"),
        F.col("_ndone").alias("done"))


def _solve(edges: DataFrame, stop_on_stall: bool) -> tuple[DataFrame, int]:
    """Pointer-jump until every node reaches a root, or (``stop_on_stall``) until
    the unresolved count stalls with windows long enough to cover the cycles.

    Returns the final state and the number of unresolved nodes.
    """
    is_root = F.col("parent").isNull()
    state = edges.select(
        "id",
        F.when(is_root, F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.when(is_root, F.col("id")).otherwise(F.least(F.col("id"), F.col("parent"))).alias("wmin"),
        is_root.alias("done"))
    # ``done`` of a node says whether it is a root; a node is resolved when its
    # pointer's ``done`` is true, which the next round reads from the pointer.
    roots = state.select(F.col("id").alias("_rid"), F.col("done").alias("_rdone"))
    state = (state.join(roots, state["ptr"] == roots["_rid"], "left")
             .select("id", "ptr", "depth", "wmin", F.col("_rdone").alias("done"))).checkpoint()
    unresolved_prev = None
    rounds = 0
    while True:
        unresolved = state.filter(~F.col("done")).count()
        if unresolved == 0:
            return state, 0
        if stop_on_stall and unresolved == unresolved_prev and (1 << rounds) >= unresolved:
            return state, unresolved
        unresolved_prev = unresolved
        state = _jump(state)
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            state = state.checkpoint()


def forest_roots(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """(id, root_id, depth) for every node.

    A node's root is reached by following parents while the parent is in the
    node set; on a cycle the root is the cycle member with the smallest id.
    ``depth`` counts parent steps from the node to its root.
    """
    edges = _valid_parents(nodes, id_col, parent_col).checkpoint()
    state, unresolved = _solve(edges, stop_on_stall=True)
    if unresolved:
        on_cycle = state.filter(~F.col("done")).select("ptr")
        mins = state.select(F.col("id").alias("_cid"), F.col("wmin").alias("_cmin"))
        cycle_roots = (on_cycle.join(mins, on_cycle["ptr"] == mins["_cid"])
                       .select(F.col("_cmin").alias("_root")).distinct())
        edges = (edges.join(cycle_roots, edges["id"] == cycle_roots["_root"], "left")
                 .select("id", F.when(F.col("_root").isNull(), F.col("parent")).alias("parent")))
        state, _ = _solve(edges.checkpoint(), stop_on_stall=False)
    return state.select(F.col("id"), F.col("ptr").alias("root_id"), F.col("depth").cast("int"))
