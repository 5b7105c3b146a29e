"""Removal of repeated passages against a search of all 400-byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillbook.llm import passages


def _expected(rows):
    """(bytes, removed, runs, rest) per row, from every 400-byte string of every text."""
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(hash(d[i:i + 400]) for d in data for i in range(len(d) - 399))
    out = []
    for (doc, _), d in zip(rows, data):
        kept, end, runs, gone_to = bytearray(), 0, 0, -1
        for i in range(len(d)):
            if i + 400 <= len(d) and seen[hash(d[i:i + 400])] > 1:
                runs += i > gone_to
                gone_to = max(gone_to, i + 400)
            if i >= gone_to:
                kept.append(d[i])
        out.append((doc, len(d), len(d) - len(kept), runs, bytes(kept)))
    return sorted(out, key=str)


def test_removed_bytes_equal_a_full_search(make_docs, corpus, monkeypatch):
    monkeypatch.setattr(passages, "MERGED", 50)
    rng = random.Random(8)

    def text(n):
        return "".join(rng.choices("abcdefgé \n", k=n))
    shared, long = text(450), text(3000)
    made = [None, "", "x" * 399, "x" * 400, "x" * 401, "x" * 5000, "ab" * 900 + text(50), text(900), long, long, long]
    made += [text(rng.randrange(500)) + shared + text(rng.randrange(500)) for _ in range(40)]  # one passage in many texts
    made += [long[:i] + "#" + long[i + 1:] for i in range(0, 3000, 170)]  # near copies
    made += [text(300) + long[700:700 + n] + text(300) for n in range(330, 420, 7)]  # around the limit
    made += [text(100) + shared + text(600) + shared]
    for docs in (make_docs(made, extra="key data row"), make_docs([long, long, text(500)], ids=[None, 1, 1]), corpus.limit(120)):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        got = sorted((tuple(r[:4]) + (bytes(r.kept),) for r in passages.drop_repeated_passages(docs).collect()), key=str)
        assert [r[:4] for r in got] == [r[:4] for r in _expected(rows)]
        assert got == _expected(rows)
    assert passages.drop_repeated_passages(corpus.where("false")).count() == 0


@pytest.mark.parametrize("runs", [1, 2, 3, 7])
def test_merged_runs_are_in_order_and_know_their_prefixes(runs):
    rng = random.Random(runs)
    words = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(200)]
    coded = []
    for part in (sorted(words[i::runs]) for i in range(runs)):
        shared = [passages.shared_prefix(a, b) for a, b in zip([b"", *part], part)]
        coded.append([(s, w[s:], w) for s, w in zip(shared, part)])
    merged = list(passages.merge_runs(coded))
    assert [w for _, w, _ in merged] == [w for _, _, w in merged] == sorted(words)
    assert [s for s, _, _ in merged] == [passages.shared_prefix(a, b) for a, b in zip([b"", *sorted(words)], sorted(words))]
