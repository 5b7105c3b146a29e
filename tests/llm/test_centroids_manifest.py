"""Centroid clusters and Merkle proofs against plain Python."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tillbook.llm import centroids, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------ clusters

def _clusters(rows, k, rounds, parts):
    """The clusters by full distances, in Python's whole numbers."""
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == parts and all(x is not None and abs(x) < 2**21 for x in v)]
    now = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, sha(f"1:{r[0]}"), r[1]))[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(now))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        now = [[sum(x) // len(x) for x in zip(*members[n])] if n in members else c for n, c in enumerate(now)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    own = defaultdict(int)
    for _, c, d in found:
        own[c] += d
    return sorted(((i, c, d, own[c], sum(own.values()), sha(",".join(map(str, now[c])))) for i, c, d in found), key=str)


def test_clusters_equal_full_distances(spark, sf0001):
    rng = np.random.default_rng(3)
    made = [rng.integers(-3, 4, 4).tolist() for _ in range(200)]  # many ties and equal vectors
    made += [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [3e6] * 4, [-2e6] * 4, [0.0] * 4]
    rows = [(None if i == 7 else i // 2 if i < 20 else i, v and [x if x is None else float(x) for x in v]) for i, v in enumerate(made)]
    odd = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    few = odd.where("vec_id between 30 and 32")
    for df, k, parts in ((odd, 16, 4), (few, 16, 4), (spark.read.parquet(f"{sf0001}/embeddings.parquet"), 16, 64), (few.where("false"), 16, 4)):
        rows = [tuple(r) for r in df.select("vec_id", "embedding").collect()]
        got = sorted((tuple(r) for r in centroids.cluster_vectors(df, k, 3, parts).collect()), key=str)
        assert got == _clusters(rows, k, 3, parts)


def test_a_vector_on_the_bisector_goes_to_the_smaller_number():
    planes = centroids.Bisectors(np.array([[0, 0], [4, 0], [0, 4]]))
    number, distance = planes.nearest(np.array([[2, 0], [3, 3], [2, 2], [1, 3]]))
    assert number.tolist() == [0, 1, 0, 2] and distance.tolist() == [4, 10, 8, 2]


# ------------------------------------------------------------ manifest

def _leaf(r, text):
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha("".join(map(field, (r.doc_id, r.source, r.lang, r.n_chars, text))))


def _tree(leaves):
    """The root over digests, and per leaf the siblings of its runs and its place in them."""
    nodes, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // 16 * 16
            path.append((nodes[start:i], nodes[i + 1:start + 16]))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def _proofs(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    trees = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted(sources[source], key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text)))
        trees.append((members, *_tree([_leaf(r, r.text) for r in members])))
    root, above = _tree([t[1] for t in trees]) if trees else (None, [])
    out = []
    for (members, subroot, paths), path in zip(trees, above):
        for r, own in zip(members, paths):
            leaf = node = _leaf(r, r.text)
            if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
                node = _leaf(r, r.text and "".join(c.lower() if c.isascii() else c for c in r.text))
            for before, after in own + path:
                node = sha("".join([*before, node, *after]))
            proof = sha("".join(s for level in own + path for run in level for s in run))
            out.append((r.doc_id, leaf, subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def _as_corpus(docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_plain_tree(spark, make_docs, corpus, tmp_path_factory, levels):
    made = make_docs([None, "", "Ab É", "same", "same", "x" * 50_000] + ["Text"] * 300, ids=[None, 1, 2, 3, 3, 4, *range(10, 310)],
                     extra="tree at size path altered")
    made = made.selectExpr("doc_id", "text", "if(doc_id = 2, null, lang) lang", "n_chars", "tree",
                           "case when doc_id < 4 then null when doc_id > 290 then concat('é', doc_id) else 'web' end source")
    for docs in (made, made.where("doc_id = 4"), made.where("false"), corpus):
        got = manifest.audited_documents(spark, _as_corpus(docs, tmp_path_factory), levels).collect()
        assert sorted(map(tuple, got), key=str) == _proofs(docs.collect())


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 255, 256, 257, 4095])
def test_log_positions_name_every_node_once(leaves):
    levels = manifest.height(leaves)
    log = manifest.completion_log([str(i) for i in range(leaves)], levels)
    places = [manifest.log_position(level, i, leaves) for level in range(levels + 1) for i in range(-(-leaves // 16**level))]
    assert sorted(places) == list(range(len(log)))
    assert [log[manifest.log_position(0, i, leaves)] for i in range(leaves)] == [str(i) for i in range(leaves)]
