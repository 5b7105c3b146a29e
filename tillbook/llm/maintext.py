"""The main text of web pages, cut out of them by a minimum cut.

A page is a row of text blocks. What its markup says about a block and what a
small classifier says about its text become the costs of calling it content or
boilerplate. Blocks that follow each other, and blocks that stand in the same
element, pay a price if they are called differently. The labels with the least
total cost are a minimum cut between the two terminals, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import corpus_table

CONTENT, SIDE, FORM, HIDDEN = "content", "side", "form", "hidden"
#: What elements hold, by name.
ELEMENTS = {
    **dict.fromkeys(("article", "main"), CONTENT),
    **dict.fromkeys(("nav", "header", "footer", "aside", "menu", "dialog"), SIDE),
    **dict.fromkeys(("form", "button", "label", "fieldset"), FORM),
    **dict.fromkeys(("script", "style", "title", "template", "noscript", "svg", "iframe", "object", "select",
                     "textarea", "datalist"), HIDDEN)}
#: Words in class, id and role that mark what is not the article, and those that mark the article.
SIDE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright discussion disqus footer form gdpr header login menu modal nav navbar navigation
    newsletter notice notices pager pagination popup promo promotion related replies reply reviews search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
READER_WORDS = frozenset("comment comments discussion replies reply".split())
#: ``with-sidebar`` or ``no-ads`` describe a page, not what the element holds.
ABOUT_OTHERS = frozenset("with without has no".split())

BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody tfoot
    thead title tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends where the next one of its kind starts, and where the search for it stops.
ENDS_BEFORE = {"li": ("ul", "ol", "menu"), "dd": ("dl",), "dt": ("dl",), "tr": ("table",)}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")

#: Log odds that markup adds, and the most that the text of a block adds.
MARKUP, MOST = 6.0, 3.0
#: The price of different labels for blocks that follow each other, and for neighbours within one element.
NEXT, SAME = 0.25, 0.5
#: Weights of the text classifier (bias, length, links, sentence end, heading) before it has
#: seen any page, and how firmly they hold.
PRIOR, FIRMNESS = np.array([-2.5, 1.0, -4.0, 1.0, 1.0]), 5.0
#: The classifier learns from at most so many pages, and so many blocks of each.
LEARNING_PAGES, LEARNING_BLOCKS = 500, 100


class Block(NamedTuple):
    text: str
    mark: str | None  # what the markup says
    element: int  # the element around the block's own one
    links: float  # share of link text
    heading: bool


class Open(NamedTuple):
    """An open element, with the innermost block element at that place and the number of the one around it."""
    name: str
    mark: str | None
    block: str
    number: int
    around: int


class Page(HTMLParser):
    """Cuts a page into its text blocks, also where end tags are missing."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Open("", None, "", 0, 0)]
        self.names: Counter[str] = Counter()
        self.count, self.parts, self.linked, self.place = 0, [], 0, self.open[0]
        self.feed(CUT_TAG.sub("", html))
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.place.mark, self.place.around, min(1.0, self.linked / len(text)),
                                     self.place.block in ("h1", "h2", "h3")))
        self.parts, self.linked = [], 0

    def handle_starttag(self, name: str, attrs: list) -> None:
        if name in BLOCKS:
            self.end_block()
            if self.open[-1].block == "p":
                self._leave("p")
            if name in ENDS_BEFORE:
                self._leave(name, ENDS_BEFORE[name])
        elif name in ("br", "td", "th"):
            self.parts.append(" ")
        elif name == "a":
            self._leave("a", BLOCKS)
        if name not in EMPTY:
            around = self.open[-1]
            self.count += 1
            self.names[name] += 1
            place = (name, self.count, around.number) if name in BLOCKS else around[2:]
            self.open.append(Open(name, mark(name, dict(attrs), around.mark), *place))

    def handle_endtag(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
        self._leave(name)

    def _leave(self, name: str, within: Collection[str] = ()) -> None:
        """End the innermost ``name`` and all in it, unless it lies outside an element of ``within``."""
        at = len(self.open) - 1
        while self.names[name] and self.open[at].name != name:
            if self.open[at].name in within:
                return
            at -= 1
        if self.names[name]:
            self.names.subtract(e.name for e in self.open[at:])
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open[-1].mark == HIDDEN:
            return
        if not self.parts or (len(self.parts) == 1 and not self.parts[0].strip()):
            self.place, self.parts = self.open[-1], [" "]
        self.parts.append(data)
        if self.names["a"]:
            self.linked += len(data.strip())


def mark(name: str, attrs: dict[str, str | None], around: str | None) -> str | None:
    """What an element holds by its name and attributes, given what the element around it holds.

    All within side matter is side matter. A form may wrap a whole page, so an
    article in it counts; the header of an article belongs to it.
    """
    words = {w.lower() for key in ("class", "id", "role") for w in WORD.findall(attrs.get(key) or "")}
    if name in ("html", "body") or words & ABOUT_OTHERS:
        words = set()
    own = ELEMENTS.get(name)
    if around == CONTENT:
        words.discard("header")
        own = None if name == "header" else own
    if words & (READER_WORDS if own == CONTENT else SIDE_WORDS) and own != HIDDEN:
        own = SIDE
    elif words & CONTENT_WORDS:
        own = own or CONTENT
    unseen = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "")
    if unseen or HIDDEN in (own, around):
        return HIDDEN
    return around if around == SIDE else own or around


# ------------------------------------------------------------ labels

def text_values(blocks: list[Block]) -> np.ndarray:
    """What the classifier sees of each block; nothing of its markup but headings and links."""
    return np.array([(1.0, np.log1p(b.text.count(" ") + 1), b.links, b.text[-1] in ".!?…:;\"”»", b.heading)
                     for b in blocks], float).reshape(-1, len(PRIOR))


def learn(values: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Logistic weights, held near ``PRIOR`` where the blocks say little (Newton's method)."""
    w = PRIOR.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(values @ w, -30, 30)))
        slope = values.T @ (p - content) + FIRMNESS * (w - PRIOR)
        w = w - np.linalg.solve((values * (p * (1 - p))[:, None]).T @ values + FIRMNESS * np.eye(len(w)), slope)
    return w


def least_cut(gains: list[int], prices: list[tuple[int, int, int]]) -> list[bool]:
    """Label nodes so that missed gains and paid prices are least: True gains ``gains[i]``,
    False its opposite, and each (i, j, price) is paid if i and j differ.

    That is a minimum cut. Flow goes from nodes with a gain to the nearest ones
    with a loss. Once a node's flow finds no way on, neither will that of any
    node it reaches: they are on the side of the source.
    """
    room: list[dict[int, int]] = [{} for _ in gains]
    for i, j, price in prices:
        room[i][j] = room[j][i] = room[i].get(j, 0) + price
    left, kept = list(gains), [False] * len(gains)
    for start in range(len(gains)):
        while left[start] > 0 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, free in room[node].items():
                    if free and other not in came and not kept[other]:
                        came[other] = node
                        queue.append(other)
                        if left[other] < 0:
                            end = other
                            break
            if end is None:
                for node in came:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(room[i][j] for i, j in steps))
            left[start] -= flow
            left[end] += flow
            for i, j in steps:
                room[i][j] -= flow
                room[j][i] += flow
    return kept


def main_blocks(blocks: list[Block], weights: np.ndarray) -> list[str]:
    """The texts of the blocks that belong to the article."""
    odds = np.clip(text_values(blocks) @ weights, -MOST, MOST)
    gains = [o + MARKUP * ((b.mark == CONTENT) - (b.mark in (SIDE, FORM))) for o, b in zip(odds.tolist(), blocks)]
    prices, last = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)], {}
    for i, b in enumerate(blocks):
        if b.element in last:
            prices.append((last[b.element], i, SAME))
        last[b.element] = i
    # Whole thousandths, so that flows add up exactly.
    kept = least_cut([round(1000 * g) for g in gains], [(i, j, round(1000 * p)) for i, j, p in prices])
    return [b.text for b, keep in zip(blocks, kept) if keep]


def learn_from_pages(pages: DataFrame, most: int = LEARNING_PAGES) -> np.ndarray:
    """Learn how article text looks from blocks whose markup says what they are.

    Takes the ``most`` pages with the smallest hash of their id, and from each
    up to ``LEARNING_BLOCKS`` blocks at even distances.
    """
    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                told = [b for b in Page(html).blocks if b.mark]
                told = told[::-(-len(told) // LEARNING_BLOCKS) or 1]
                if told:
                    yield pd.DataFrame({"content": [b.mark == CONTENT for b in told], "seen": list(text_values(told))})

    drawn = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    rows = (pages.where("html is not null").select("page_id", "html").join(F.broadcast(drawn.distinct()), "page_id", "left_semi")
            .mapInPandas(examples, "content boolean, seen array<double>").collect())
    rows.sort()
    return learn(np.array([r["seen"] for r in rows]).reshape(-1, len(PRIOR)), np.array([r["content"] for r in rows], float))


def main_texts(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """(page_id, url, text, n_chars) of every page: the blocks of its article, one a line.

    White space within a block is one space. A null or empty page, and one
    without an article, has an empty text. Repeated rows stay.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["\n".join(main_blocks(Page(html or "").blocks, weights)) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {types['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the corpus."""
    pages = corpus_table(spark, folder, "pages")
    return main_texts(pages, learn_from_pages(pages))
