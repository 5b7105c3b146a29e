"""Search for credentials in documents, with a trigram index in front of the patterns.

Each pattern is turned into a Boolean query over the trigrams that any match
must hold, as a list of alternatives of which all trigrams are needed. An
inverted index maps those trigrams to documents; intersecting its postings
gives each pattern's candidates, and only they are searched with the pattern.
Patterns without mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import corpus_table, whole_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The patterns are valid in Python, which derives the trigrams, and in the JVM, which searches.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)
RULES = BASE_RULES + MORE_RULES
GAP = "\0"
MOST_ALTERNATIVES = 64


def _strings(parsed) -> set[str]:
    """What a parsed pattern can match, with ``GAP`` for parts that are not fixed."""
    found = {""}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            part = {chr(v) for _, v in value}
        elif name == "SUBPATTERN":
            part = _strings(value[3])
        elif name == "BRANCH":
            part = set().union(*(_strings(x) for x in value[1]))
        elif name == "MAX_REPEAT" and value[0] <= 1:
            low, high, inner = value
            part = _strings(inner) if high == 1 or low == 1 else {GAP}
            part = {x + GAP for x in part} if high != 1 else part
            part = part | {""} if low == 0 and high == 1 else part
        else:
            part = {GAP}
        if len(found) * len(part) > MOST_ALTERNATIVES:
            part = {GAP}
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams in lower case; a match holds all of at least one.

    An empty list means that a match need not hold any trigram.
    """
    query = set()
    for text in _strings(re._parser.parse(pattern)):
        text = text.lower()
        grams = frozenset(text[i:i + 3] for i in range(len(text) - 2) if GAP not in text[i:i + 3])
        if not grams:
            return []
        query.add(grams)
    return sorted((q for q in query if not any(other < q for other in query)), key=sorted)


def trigram_postings(texts: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index of ``texts`` (doc, text) for ``grams``: rows (gram, doc)."""
    low = texts.select("doc", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    return low.select(F.explode(held).alias("gram"), "doc")


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc, kinds): the documents in the intersected postings of each kind's query."""
    uses: dict[str, list[Column]] = {}
    for kind, query in queries.items():
        for number, grams in enumerate(query):
            for bit, gram in enumerate(sorted(grams)):
                uses.setdefault(gram, []).append(F.struct(
                    F.lit(kind).alias("kind"), F.lit(number).alias("alternative"),
                    F.lit(1 << bit).cast("long").alias("bit"),
                    F.lit((1 << len(grams)) - 1).cast("long").alias("needed")))
    use = F.lit(None)
    for gram, entries in uses.items():
        use = F.when(F.col("gram") == gram, F.array(*entries)).otherwise(use)
    return (postings.select("doc", F.inline(use))
            .groupBy("doc", "kind", "alternative", "needed").agg(F.bit_or("bit").alias("held"))
            .where("held = needed")
            .groupBy("doc").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: str, rule: Rule, order: int) -> Column:
    """All matches of a rule in the column ``text`` as (start, order, end, kind), in code points."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)).alias("part"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["before"]
        end = (start + F.coalesce(x["long"], F.lit(0)))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["part"] >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
                       lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` and ``spans``, an array of (start, order, end,
    kind) sorted by start and then by the rules' order.

    Matches of one rule do not overlap; those of different rules may. A null
    text is searched as an empty one. Rows that share a ``doc_id``, or have
    none, are each searched in full.
    """
    texts = whole_rows(docs, doc=F.col("doc_id"), text=F.coalesce("text", F.lit("")))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    grams = sorted(set().union(*(g for query in indexed.values() for g in query)))
    if grams:
        wanted = candidates(trigram_postings(texts, grams), indexed).withColumnRenamed("doc", "found")
        texts = texts.join(wanted, F.col("doc").eqNullSafe(F.col("found")), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [_spans("text", r, i) if r.kind not in indexed else
             F.when(F.array_contains("kinds", r.kind), _spans("text", r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return texts.select("row", "text", F.sort_array(F.concat(*spans)).alias("spans"))


def _named(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with each secret replaced by its kind in brackets; ``n_chars`` follows.

    Where secrets overlap, the later one starts after the end of the earlier.
    """
    def step(state: Column, s: Column) -> Column:
        start = F.greatest(s["start"], state["at"])
        return F.when(s["end"] <= state["at"], state).otherwise(F.struct(
            s["end"].alias("at"),
            F.array_append(state["parts"], F.concat(
                F.substring("text", state["at"] + 1, start - state["at"]),
                F.lit("["), s["kind"], F.lit("]"))).alias("parts")))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", first, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring("text", state["at"] + 1, F.length("text"))))
    found = find_secrets(docs).select("row", F.when(F.size("spans") == 0, F.col("text"))
                                      .otherwise(masked).alias("masked"))
    own = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: secrets by kind, a digest of the base rules' spans, and all spans."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return find_secrets(docs).select(
        "row.doc_id",
        *[_count("spans", r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_named(base), 256).alias("base_sha256"), _named(F.col("spans")).alias("spans"))
