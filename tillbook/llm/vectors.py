"""Near-duplicate embeddings: all pairs above a cosine, by dual traversal of cover trees.

Vectors of one label are dealt to cells around sampled centres, and pairs of
cells that can hold close vectors are compared. Each comparison builds a cover
tree per cell, with radii that halve from level to level, and descends both at
once; two nodes are dropped as soon as their distance less both covering radii
exceeds the limit. Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.graph import components
from tillbook.llm.shared import corpus_table, stored

COSINE = 0.93
#: Vectors per cell, and the most centres sent to the tasks; beyond that, cells grow.
CELL, MOST_CENTRES = 2048, 8192
SLACK = 1e-9


def _unit(vectors: list) -> np.ndarray:
    v = np.stack(vectors).astype(np.float64)
    # Divided by the largest part first, so that no square can overflow.
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


class CoverTree:
    """Nodes with a centre, the exact radius of all below it, and children of half the radius."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centre, self.radius, self.children = [], [], []
        self.root = self._node(np.arange(len(vectors)), 2.0)
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)
        self.leaf = np.array([not len(c) for c in self.children])

    def _node(self, members: np.ndarray, reach: float) -> int:
        away = _distances(self.vectors[members[:1]], self.vectors[members])[0]
        number = len(self.centre)
        self.centre.append(members[0])
        self.radius.append(float(away[1:].max()) if len(members) > 1 else 0.0)
        self.children.append([])
        while len(members) > 1 and reach > SLACK:
            reach /= 2
            near = away <= reach
            if near.all():
                continue
            below = []
            while len(members):
                below.append(members[near])
                members = members[~near]
                if len(members):
                    near = _distances(self.vectors[members[:1]], self.vectors[members])[0] <= reach
                    near[0] = True
            self.children[number] = [self._node(m, reach) for m in below]
            return number
        if len(members) > 1:  # practically equal
            self.children[number] = [self._node(m, 0.0) for m in members[:, None]]
        return number

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The nodes with inner ones replaced by their children."""
        return np.array([c for n in nodes.tolist() for c in (self.children[n] or (n,))], int)


def close_pairs(one: CoverTree, two: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks (i, j, linked): which vectors i of ``one`` and j of ``two`` reach the cosine."""
    limit = float(np.sqrt(2 - 2 * cosine)) + SLACK
    waiting = [(np.array([one.root]), np.array([two.root]))]
    while waiting:
        a, b = waiting.pop()
        x, y = one.vectors[one.centre[a]], two.vectors[two.centre[b]]
        if one.leaf[a].all() and two.leaf[b].all():
            linked = x @ y.T >= cosine
            if linked.any():
                yield one.centre[a], two.centre[b], linked
            continue
        near = _distances(x, y) <= limit + one.radius[a][:, None] + two.radius[b][None]
        leaves = one.leaf[a]
        if leaves.any() and (rest := near[leaves].any(0)).any():
            waiting.append((a[leaves & near.any(1)], two.below(b[rest])))
        for i in np.flatnonzero(~leaves & near.any(1)).tolist():
            waiting.append((one.below(a[i:i + 1]), two.below(b[near[i]])))


def _spanning(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Few edges that connect what a block of links connects: each vector with its part's smallest id."""
    rows, most = a.copy(), np.iinfo(np.int64).max
    while True:
        columns = np.minimum(b, np.where(linked, rows[:, None], most).min(0))
        new = np.minimum(rows, np.where(linked, columns[None], most).min(1))
        if (new == rows).all():
            break
        rows = new
    return [(int(x), int(y)) for x, y in [*zip(a, rows), *zip(b, columns)] if x != y]


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the two cells of a pair (or within one): rows (a, b) to connect, or (a, null, n)."""
    cells = [g for _, g in group.groupby("cell")]
    pair = group["low"].iloc[0] != group["high"].iloc[0]
    edges, counts = set(), []
    if not pair or len(cells) == 2:
        trees = [CoverTree(_unit(list(g["vector"]))) for g in cells]
        one, two = (cells[0], cells[-1])
        ids, times = [g["id"].to_numpy() for g in (one, two)], [g["n"].to_numpy() for g in (one, two)]
        found = [np.zeros(len(one), np.int64), np.zeros(len(two), np.int64)]
        for i, j, linked in close_pairs(trees[0], trees[-1], group["cosine"].iloc[0]):
            if not pair:  # a vector's link with itself does not count
                linked = linked & (i[:, None] != j[None])
            np.add.at(found[0], i, linked @ times[1][j])
            if pair:
                np.add.at(found[1], j, times[0][i] @ linked)
            edges.update(_spanning(linked, ids[0][i], ids[1][j]))
        counts = [(int(v), None, int(n)) for k in range(1 + pair) for v, n in zip(ids[k], found[k]) if n]
    return pd.DataFrame([(a, b, 0) for a, b in edges] + counts, columns=["a", "b", "n"]).astype(
        {"a": "Int64", "b": "Int64", "n": "Int64"})


def linked_vectors(rows: DataFrame, cosine: float = COSINE, cell: int = CELL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, embedding, label).

    Vectors are linked if their labels and lengths are equal and their cosine
    is at least ``cosine``. Null or empty vectors, zero vectors, and those with
    null or non-finite parts or a null label or id link with nothing. Rows that
    share an id are vectors of their own, and give one row each.
    """
    sound = ("vec_id is not null and label is not null and embedding is not null and size(embedding) > 0 and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
             "and exists(embedding, x -> x <> 0)")
    known = F.expr(sound)
    marked = rows.select("vec_id", F.when(known, F.concat_ws(":", "label", F.size("embedding"))).alias("space"),
                         F.when(known, F.col("embedding")).alias("vector"))
    valid = marked.where("space is not null")
    equal = stored(valid.groupBy("space", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vectors")
    sizes = equal.groupBy("space").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    cell = max(cell, total // MOST_CENTRES)
    # Each vector is a centre with the same chance, so dense regions get more cells.
    drawn = equal.join(sizes.where(F.col("size") > cell), "space").where(
        F.pmod(F.xxhash64("id"), F.lit(cell)) == 0).select("space", "vector").collect()
    centres: dict[str, list] = {}
    for r in sorted(drawn):
        centres.setdefault(r["space"], []).append(r["vector"])
    shared = rows.sparkSession.sparkContext.broadcast({k: _unit(v) for k, v in centres.items()})
    limit = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (batch.iloc[at:at + 500] for batch in batches for at in range(0, len(batch), 500)):
            for space, part in some.groupby("space"):
                around = shared.value.get(space)
                away = np.zeros((len(part), 1)) if around is None else _distances(_unit(list(part["vector"])), around)
                own = away.argmin(1)
                # A vector within the limit of one that is nearer to another centre is at most
                # twice the limit farther from that centre than from its own.
                which, other = np.nonzero(away <= away.min(1)[:, None] + 2 * limit)
                out = part.iloc[which].copy()
                out["cell"] = own[which]
                out["low"], out["high"] = np.minimum(own[which], other), np.maximum(own[which], other)
                out["cosine"] = cosine
                yield out

    part = dict(equal.dtypes)["vector"]
    dealt = equal.select("space", "vector", "id", "n").mapInPandas(
        deal, f"space string, vector {part}, id long, n long, cell int, low int, high int, cosine double")
    found = stored(dealt.groupBy("space", "low", "high").applyInPandas(_compare, "a long, b long, n long"), "vector-links")
    classes = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    of = (equal.join(counts, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
          .select("space", "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                  F.coalesce("component", "id").alias("component_id")))
    return (marked.join(of, ["space", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding of the corpus."""
    return linked_vectors(corpus_table(spark, folder, "embeddings"))
