"""Small document tables for the corpus operators. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None, extra=""):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in zip(ids, texts)]
        df = spark.createDataFrame(rows, SCHEMA)
        for name in extra.split():  # columns named like those that operators use themselves
            df = df.selectExpr("*", f"'x' as `{name}`")
        return df
    return make


@pytest.fixture(scope="session")
def corpus(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
