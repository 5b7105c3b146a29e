"""The corpus pipeline from its first to its last stage."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from brute import base_spans


@pytest.fixture(scope="module")
def folder(spark, corpus, make_docs, sf0001, tmp_path_factory):
    """The corpus, with made-up rows: copies, near copies, repeated rows, nulls and empty texts."""
    good = max((r for r in corpus.where("n_chars between 2000 and 4000 and lang = 'en'").collect()
                if not base_spans(r.text)), key=lambda r: len(set(r.text.split())))
    line = " ".join(good.text.split())
    texts = [line.replace(" ", f" w{i} ", 1) for i in range(5)] + [good.text, good.text, None, "", " \n", "x " * 20_000]
    odd = make_docs(texts, ids=[10**6 + min(i, 6) for i in range(7)] + [None, 10**6 + 8, 10**6 + 9, 10**6 + 10])
    path = str(tmp_path_factory.mktemp("pipeline"))
    corpus.select(odd.columns).union(odd).write.parquet(f"{path}/documents.parquet")
    os.symlink(f"{sf0001}/labels.parquet", f"{path}/labels.parquet")
    return path


def test_each_stage_goes_on_with_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, folder)
        assert docs.columns == columns, name
        docs = seen[name] = corpus_pipeline.stored(docs, "test-stage")
        assert docs.join(before, "doc_id", "left_anti").where("doc_id is not null").count() == 0
    counts = {name: df.count() for name, df in seen.items()}
    assert counts["quality rules"] >= counts["line dedup"] >= counts["near-duplicates"] == counts["secrets"] > 100
    assert seen["near-duplicates"].where(f"doc_id between {10**6} and {10**6 + 5} and text <> ''").count() == 1
    assert not any(base_spans(r.text) for r in seen["secrets"].collect())


def test_a_whole_run_packs_every_kept_document(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    filled = {}
    for r in pieces:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len({r.doc_id for r in pieces}) > 100


def test_an_empty_corpus(spark, corpus, sf0001, tmp_path):
    corpus.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{sf0001}/labels.parquet", f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
