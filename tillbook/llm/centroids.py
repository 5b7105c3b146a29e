"""Clusters of embeddings around integer centroids, by a tournament of bisectors.

All components become integers, so sums, ties and distances are exact. For each
pair of centroids the plane half-way between them is computed once, as an
integer normal and threshold. A vector finds its nearest centroid by one sign
test a rival: the side of the plane on which it lies eliminates one of the two.
Only the distance to the last one left is computed in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import corpus_table, stored

PARTS, SCALE = 64, 64
CENTROIDS, ROUNDS = 16, 3
#: Integer components stay below this, so that no distance leaves 64 bits.
LARGEST = 2**27
#: Vectors that meet the bisectors at a time.
STEP = 2000


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (ties: the smaller number) and its squared distance."""
        left = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[left, rival]) - self.thresholds[left, rival]
            left[side > 0] = rival
        away = vectors - self.centroids[left]
        return left, (away * away).sum(1)


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), STEP):
            part = batch.iloc[at:at + STEP]
            yield part["vec_id"], np.floor(np.stack(part["embedding"]).astype(np.float64) * SCALE).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""
    bisectors = Bisectors(centroids)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, x in _steps(batches):
            cluster = bisectors.nearest(x)[0]
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                total[c] += x[cluster == c].sum(0)
        yield pd.DataFrame({"cluster": np.arange(len(count)), "n": count, "total": list(total)})

    # A row per cluster and task, summed exactly; a row per cluster and component reaches the driver.
    found = (vectors.mapInPandas(sums, "cluster int, n long, total array<long>")
             .select("cluster", "n", F.posexplode("total").alias("part", "value")).groupBy("cluster", "part")
             .agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
             .where("n > 0").collect())
    moved = centroids.copy()
    for r in found:
        moved[r["cluster"], r["part"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(rows: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, parts: int = PARTS) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per vector of ``rows`` (vec_id, embedding).

    Components are taken as ``floor(64 * x)``. The first centroids are the
    vectors whose ids hash lowest; with fewer vectors than ``centroids``, each
    is one. Vectors of another length than ``parts``, null ones, and those with
    a null, non-finite or huge component (two million or more) have no row.
    Repeated rows count each time. Rows without an id are clustered, but start
    no cluster unless there are too few others.
    """
    sound = (f"size(embedding) = {parts} and "
             f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST // SCALE})")
    vectors = rows.where(sound).select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = vectors.orderBy(order, "embedding").limit(centroids).toPandas()
    now = np.concatenate([x for _, x in _steps([first])] or [np.zeros((0, parts), np.int64)])
    for _ in range(rounds if len(now) else 0):
        now = _moved(vectors, now)
    bisectors = Bisectors(now)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, x in _steps(batches):
            cluster, distance = bisectors.nearest(x)
            yield pd.DataFrame({"vec_id": ids.to_numpy(), "cluster": cluster, "distance": distance})

    key = rows.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInPandas(assign, f"vec_id {key}, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("s")).collect()}
    whole = None if None in sums.values() else sum(sums.values())
    ends = [(c, s, whole, hashlib.sha256(",".join(map(str, now[c].tolist())).encode()).hexdigest())
            for c, s in sums.items()]
    about = rows.sparkSession.createDataFrame(
        ends, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of the corpus."""
    return cluster_vectors(corpus_table(spark, folder, "embeddings"))
