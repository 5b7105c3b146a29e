"""Main texts of pages: the corpus' own, made-up ones in other markup, and cuts against all labellings."""

from __future__ import annotations

import html
import itertools
import random
import re

import pytest

from tillbook.llm import maintext
from tillbook.llm.maintext import PRIOR, Page, main_blocks

LONG = "The council met on Monday evening to discuss the new bridge, which is to open in spring."


def text(page, weights=PRIOR):
    return main_blocks(Page(page).blocks, weights)


def test_articles_of_the_corpus(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    pages = {r.page_id: r.html for r in rows}
    got = maintext.page_texts(spark, sf0001).collect()
    assert len(got) == len(rows)
    for r in got:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_side_matter_in_other_markup():
    # Made-up pages.
    page = f"""<body class="has-sidebar"><header><h1>The Daily</h1></header><ul class="main-menu"><li><a href=/>Home<li><a href=/b>News</ul>
    <div id="cookieNotice"><p>{LONG}</p></div><form id=page><main><div class="entry-header"><h2>A&nbsp;new&#32;bridge</h2></div>
    <p>{LONG}<p>Yes.<p>It <b>is</b> so<br>and so.<table><tr><td>1<td>2<tr><td>3</table><aside><p>{LONG}</p></aside>
    <form><label>Mail</label><input><button>Send</button></form><div class="post-comments"><div class="content"><p>{LONG}</div></div>
    <script>"<p>{LONG}</p>"</script></main></form><section class="sidebar"><p>{LONG}</p></section><footer>{LONG}</footer><p hidden>{LONG}"""
    assert text(page) == ["A new bridge", LONG, "Yes.", "It is so and so.", "1 2", "3"]


def test_pages_without_telling_markup():
    links = "".join(f"<div><a href=/{w}>{w}</a></div>" for w in "Home News Sport Weather".split())
    page = f"<div>{links}</div><div><h1>A new bridge</h1><div>{LONG}</div><div>So it is.</div><div>{LONG} {LONG}</div></div><div>{links}</div>"
    assert text(page) == ["A new bridge", LONG, "So it is.", f"{LONG} {LONG}"]


@pytest.mark.parametrize("page,expected", [
    ("", []), ("   ", []), ("<", []), ("<article>a < b &amp c &am", ["a < b & c &am"]), ("<article>x <p class=", ["x"]),
    ("<article>x</b></p></div> y</article>", ["x", "y"]), ("<article>" + "<b>" * 20_000 + "x", ["x"]),
    ("<article>x<!-- <p>y</p> --> z</article>", ["x z"]), ("<article>　x\xa0\x0by", ["x y"])])
def test_odd_pages(page, expected):
    assert text(page) == expected


def test_long_pages_are_whole():
    assert text("<article>" + "<p>word" * 50_000) == ["word"] * 50_000
    assert text("<div>" + f"<p>{LONG} {LONG} {LONG}</p><p><a>x</a></p>" * 10_000) == [f"{LONG} {LONG} {LONG}"] * 10_000


def test_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 8)
        gains = [rng.randrange(-9, 10) for _ in range(n)]
        prices = [(*rng.sample(range(n), 2), rng.randrange(8)) for _ in range(rng.randrange(12))] if n > 1 else []

        def value(kept):
            return sum(g if k else -g for g, k in zip(gains, kept)) - 2 * sum(p for i, j, p in prices if kept[i] != kept[j])
        assert value(maintext.least_cut(gains, prices)) == max(map(value, itertools.product((False, True), repeat=n)))


def test_odd_rows(spark):
    rows = [(None, None, None, "x"), (1, "u", "", "x"), (1, "u", f"<main>{LONG}", "x"), (1, "u", f"<main>{LONG}", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    weights = maintext.learn_from_pages(pages)
    assert sorted(map(tuple, maintext.main_texts(pages, weights).collect()), key=str) == sorted(
        [(None, None, "", 0), (1, "u", "", 0), (1, "u", LONG, len(LONG)), (1, "u", LONG, len(LONG))], key=str)
    assert maintext.learn_from_pages(pages.where("false")).tolist() == PRIOR.tolist()
    assert maintext.main_texts(pages.where("false"), weights).count() == 0
