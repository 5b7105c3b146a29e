"""Piece encoding against the sentencepiece library, and address lists against a plain search."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from tillbook.llm import pieces, urls

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Odd texts made up for the test.
ODD_TEXTS = [None, "", " ", "   ", "  a  b ", "é x　ﬁ\t\n", "▁a ▁▁b", "<s> </s> <unk> <0x0A>", "a\0b", "\U0001f600‍x",
             "aaaaaaaaaaaaa", "abababababab" * 50, "word " * 3000, "x" * 20_000, "\n\n\n  \n", "日本語 русский Ü"]


def test_ids_and_text_equal_the_library(make_docs, corpus):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=MODEL)
    for docs in (make_docs(ODD_TEXTS, extra="ids decoded"), corpus):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        got = pieces.encode_and_decode(docs, MODEL, batch_rows=7).collect()
        assert len(got) == len(texts)
        for r in got:
            ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == library.decode(ids)


def test_random_strings_encode_as_the_library_does():
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=MODEL)
    rng, encoder = random.Random(4), pieces.Encoder(pieces.PieceModel(MODEL))
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for alphabet in
             ("ab ", "the and in", "0123456789abcdef", "aeiou\n\t ", "éèüß ñ▁", "=-_#* ") for _ in range(400)]
    assert [np.frombuffer(i, "<u4").tolist()[1:-1] for i in encoder.encode(texts)] == library.encode(texts)


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r[:r.index("/")] or host.endswith("." + r[:r.index("/")]))
            and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules[rule] if rule else "allow"


def test_verdicts_match_a_plain_search(spark, sf0001):
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y#z", "x://net", "x://net/", "x://sub.net?/x",
           "x://example.com/de", "x://badexample.com/de/", "x://a.b.org/fr/1", "x://org/fr/", "x://a://b.net/", "x://.net/", "x://É.NET/\n"]
    rows = [(i, u, "x", "x") for i, u in enumerate(odd * 2)]
    made = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    for pages in (made, spark.read.parquet(f"{sf0001}/pages.parquet")):
        got = urls.judge_addresses(pages, urls.page_rules(spark)).select("row.url", "host", "path", "rule", "verdict").collect()
        assert len(got) == pages.count()
        for r in got:
            assert tuple(r[1:]) == plain(r.url, urls.PAGE_RULES), r
    assert urls.judge_addresses(made, urls.page_rules(spark).where("false")).where("verdict = 'allow'").count() == len(rows)
    assert urls.judge_addresses(made.where("false"), urls.page_rules(spark)).count() == 0


def test_filter_passes_all_listed_keys_and_few_others(spark):
    keys = spark.range(5000).selectExpr("concat('listed', id) as key")
    table = urls.bloom_filter(keys)
    others = spark.range(5000).selectExpr("concat('other', id) as key")
    assert urls.possible_hits(keys, table).count() == 5000
    assert urls.possible_hits(others, table).count() < 250
