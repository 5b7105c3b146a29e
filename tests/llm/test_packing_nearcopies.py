"""Packing and near-copy classes against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from brute import words
from tillbook.llm import nearcopies, packing
from tillbook.llm.graph import components

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Odd texts made up for the test.
ODD_TEXTS = [None, "", " ", "  a  b\n\n c\t\td ", "don't we'll 12 34a", "é\xa0 x　  y\x85 \x1c z", "<|endoftext|> x", "a <|endoftext|><|endoftext|>\n<|endoftext",
             "\U0001f600‍ x", "word " * 5000, "ab" * 5000, "\n" * 3000, "a\r\n b", "  \xa0\xa0 x\xa0", "x" * 1023]


def tokenize(texts):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(TOKENIZER)
    return [x.ids for x in model.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("group", [3000, 10**7])
def test_every_token_lies_in_one_piece(make_docs, corpus, group):
    for docs in (make_docs(ODD_TEXTS, extra="row ids start length"), corpus):
        rows = docs.select("doc_id", "text").collect()
        expected = {r.doc_id: ids + [0] for r, ids in zip(rows, tokenize([r.text or "" for r in rows]))}
        got, filled = defaultdict(list), defaultdict(list)
        for r in packing.pack_documents(docs, TOKENIZER, group_tokens=group).collect():
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
            got[r.doc_id].append((r.start, ids))
            filled[r.sequence_id].append((r.offset, r.length))
        assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in got.items()} == expected
        for pieces in filled.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= 1024


def test_at_most_one_sequence_of_a_group_has_room():
    rng = random.Random(3)
    for n in (0, 1, 2, 500):
        lengths = [rng.choice((1, 5, 300, 700, 1024, 2050)) for _ in range(n)]
        packed = packing.pack(lengths)
        assert Counter(i for s in packed for i, _, k in s for _ in range(k)) == Counter(
            i for i, k in enumerate(lengths) for _ in range(k))
        assert sum(sum(p[2] for p in s) < 1024 for s in packed) <= 1


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (None, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def _sets(text):
    w = words(text or "")
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _classes(rows):
    """Classes over all pairs at a similarity of at least 0.8."""
    sets, root = {d: _sets(t) for d, t in rows}, {d: d for d, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {d: find(d) for d in sets}


def test_near_copies_share_a_class(make_docs, corpus):
    rng = random.Random(5)
    base = [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(200)]
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 200, 4)]  # many near copies of one text
    texts += [None, "", " ", "one two", "one two", "one", " ".join(base), "w " * 3000, "w " * 3000]
    texts += [" ".join(base[:100] + [str(rng.random()) for _ in range(100)]) for _ in range(20)]  # half shared: no copies
    for docs in (make_docs(texts, extra="key class_id node content"), corpus):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        got = {r.doc_id: r.class_id for r in nearcopies.near_copy_classes(docs).collect()}
        expected = _classes(rows)
        wrong = {d for d in expected if got[d] != expected[d]}
        assert len(got) == len(rows) and len(wrong) <= len(rows) // 100, wrong


def test_a_line_repeated_many_times_keeps_copies_together(make_docs):
    # Made-up texts, and copies in which the last twenty words stand 20 or 500 times.
    rng = random.Random(8)
    base = [[str(rng.randrange(10**6)) for _ in range(300)] for _ in range(12)]
    texts = [" ".join(b + b[-20:] * n) for i, b in enumerate(base) for n in (0, 499 if i % 2 else 19)]
    got = {r.doc_id: r.class_id for r in nearcopies.near_copy_classes(make_docs(texts)).collect()}
    assert got == {d: d - d % 2 for d in range(len(texts))}


def test_signatures_estimate_the_probability_jaccard():
    rng = np.random.default_rng(2)
    a = np.arange(300, dtype=np.uint64) * np.uint64(7919)
    x, y = rng.integers(1, 5, 300), rng.integers(0, 5, 300)
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(300) if y[i])
    s = nearcopies.signatures([a, a[y > 0]], [x, y[y > 0]], 4000)
    assert abs((s[0] == s[1]).mean() - exact) < 0.04


def test_empty_table(make_docs):
    docs = make_docs(["x"]).where("false")
    assert nearcopies.near_copy_classes(docs).count() == 0
    assert packing.pack_documents(docs, TOKENIZER).count() == 0
