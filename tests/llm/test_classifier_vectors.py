"""The quality score on held-out documents, and embedding links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm import classifier, vectors


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in classifier.quality_scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    good = np.array([labels[r.doc_id] == 1 for r in rows])
    score = np.array([r.score for r in rows])
    auc = (score[good][:, None] > score[~good][None]).mean() + (score[good][:, None] == score[~good][None]).mean() / 2
    right = np.array([r.predicted == labels[r.doc_id] for r in rows])
    assert auc > 0.95 and right.mean() > 0.93 and right[~good].mean() > 0.7, (auc, right.mean(), right[~good].mean())


def test_odd_texts_are_scored(make_docs):
    model = classifier.learn(np.zeros((0, 8)), np.zeros((0, 8)), 0.6)
    rows = classifier.scored(make_docs([None, "", "x " * 5000], extra="stats score"), model).collect()
    assert [round(r.score, 6) for r in rows] == [0.6] * 3


def _expected(rows, cosine):
    def sound(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    root = {i: i for i, _, _ in rows}
    links = dict.fromkeys(root, 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ok = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), label) for i, v, label in rows
          if sound(v) and label is not None]
    for n, (i, v, a) in enumerate(ok):
        for j, w, b in ok[:n]:
            if a == b and len(v) == len(w) and v @ w >= cosine:
                links[i] += 1
                links[j] += 1
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (links[i], find(i), find(i) == i) for i in root}


def test_a_repeated_row_gives_one_row_each(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0), (3, None, 0)]
    got = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True)]


@pytest.mark.parametrize("cell", [8, 2048])
def test_links_equal_all_pairs(spark, sf0001, cell):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(6, 8))
    made = [(base[i % 6] + rng.normal(size=8) * 0.15 * (i % 4)).tolist() for i in range(150)]
    made += [[0.0] * 8, None, [], [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v, None if i % 31 == 30 else int(i % 7 == 0)) for i, v in enumerate(made)]
    odd = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for df in (odd, spark.read.parquet(f"{sf0001}/embeddings.parquet"), odd.where("false")):
        rows = [tuple(r) for r in df.select("vec_id", "embedding", "label").collect()]
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.linked_vectors(df, cell=cell).collect()}
        assert got == _expected(rows, vectors.COSINE)
