"""Quality rules for documents: text statistics, fixed limits and a learned decision list.

Every statistic is a built-in expression over the document's own row, so
judging a corpus is one scan without a shuffle. The learned part is an ordered
list of threshold conjunctions ("many symbols per word and few distinct
words"), found by sequential covering over the statistics of labelled
documents and applied as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import WHITE, WHITE_RUN, corpus_table, whole_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The rules are learned from at most so many labelled documents, chosen by a hash of their id.
LEARNING_ROWS = 20_000

#: The ratios that rules may test, from the counts of ``text_statistics``.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "distinct_words_per_word": ("n_distinct_words", "n_words"),
    "repeat_words_per_word": ("n_repeat_words", "n_words"),
    "dup_lines_per_line": ("n_dup_lines", "n_full_lines"),
}


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and one struct ``stats`` of counts (long).

    A null text counts as an empty one, and all counts of an empty text are 0.
    Repeated words are those in a window of three words that the text holds at
    least twice. Windows are compared by a 64-bit hash, sorted within the row,
    so the work grows as n log n with the length of a text.
    """
    trimmed = whole_rows(docs, text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
    split = trimmed.select(
        "row", "text",
        F.filter(F.split("text", WHITE_RUN), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"))
    windows = split.select(
        "*", F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
                         ).alias("windows"))
    ordered = windows.select(
        "*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
                    ).alias("ordered"))
    starts = ordered.select(
        "*", F.sort_array(F.transform(
            F.filter("ordered", lambda x, k: x["h"].eqNullSafe(F.get("ordered", k - 1)["h"])
                     | x["h"].eqNullSafe(F.get("ordered", k + 1)["h"])),
            lambda x: x["i"])).alias("starts"))
    # A window covers three words, or as many as lie before the next repeated window.
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(3), F.get("starts", k + 1) - s)),
        F.lit(0), lambda total, x: total + x)
    text_col = F.col("text")
    # As the output of a generator, the counts are worked out once: no filter on them can be
    # moved below, which would repeat these steps inside its condition.
    return starts.select("row", F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(text_col, "#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_full_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        _count_of(text_col, "!?").alias("n_marks"),
        _count_of(text_col, "A-Z").alias("n_capitals"),
    ))).alias("stats"))


def fails_limits(stats: Column) -> Column:
    """Too short, or more than half of the words in repeated passages."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def feature_values(stats: Column) -> dict[str, Column]:
    return {name: stats[over].cast("double") / F.greatest(stats[under], F.lit(1))
            for name, (over, under) in FEATURES.items()}


@dataclass(frozen=True)
class Test:
    """``feature <= limit`` or ``feature > limit``."""

    feature: str
    above: bool
    limit: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.limit if self.above else value <= self.limit

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        value = table[self.feature]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


def _holds(rule: list[Test], table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for test in rule:
        rows = rows & test.mask(table)
    return rows


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> list[Test]:
    """Add the test with the best information gain until no good document is covered."""
    rule: list[Test] = []
    while (rows & ~bad).any() and len(rule) < 4:
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best = None
        for name, values in table.items():
            for limit in np.unique(np.quantile(values[rows], np.linspace(0, 1, 65))):
                for above in (True, False):
                    kept = rows & (values > limit if above else values <= limit)
                    p1, n1 = (kept & bad).sum(), (kept & ~bad).sum()
                    if p1 and (p1 + n1) < (p + n):
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if best is None or gain > best[0]:
                            best = (gain, Test(name, above, float(limit)))
        if best is None or best[0] <= 0:
            break
        rule.append(best[1])
        rows = rows & best[1].mask(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                least: int = 5) -> list[list[Test]]:
    """An ordered list of conjunctions that cover bad documents.

    Each rule is grown on two thirds of the rows that no earlier rule covers
    and pruned from its end on the other third. The list ends when a rule
    covers fewer than ``least`` bad rows or less than ``precision`` of what it
    covers is bad. No bad or no good rows: no rules.
    """
    left, rules = np.ones(len(bad), bool), []
    third = np.arange(len(bad)) % 3 == 2
    while (left & bad & ~third).any() and (left & ~bad).any():
        rule = _grow(table, bad, left & ~third)

        def worth(r: list[Test]) -> float:
            covered = _holds(r, table, left & third)
            p, n = (covered & bad).sum(), (covered & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _holds(rule, table, left)
        found = (covered & bad).sum()
        if not rule or found < least or found < precision * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def labelled_rules(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> list[list[Test]]:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``rows`` labels take part, those with the smallest hash of their
    id; only they and seven ratios of each of their documents reach the driver.
    """
    marked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("id"), F.col("quality").alias("mark"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(marked), F.col("doc_id") == F.col("id"))
    stats = text_statistics(sample)
    values = feature_values(F.col("stats"))
    found = (stats.where(~fails_limits(F.col("stats")))
             .select(F.col("row.doc_id").alias("id"), F.col("row.mark").alias("mark"),
                     *[v.alias(k) for k, v in values.items()])
             .collect())
    found.sort(key=lambda r: (r["id"] * 2654435761 % 2**32, r["id"]))
    table = {k: np.array([r[k] for r in found], float) for k in FEATURES}
    return learn_rules(table, np.array([r["mark"] == 0 for r in found], bool))


def judge(docs: DataFrame, rules: list[list[Test]], text: str = "text") -> DataFrame:
    """``row``, ``stats``, ``base_failed``, ``rejected_by`` (the first rule that holds, else
    null) and ``kept`` (neither failed nor rejected)."""
    judged = text_statistics(docs, text)
    values = feature_values(F.col("stats"))
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = F.lit(True)
        for test in rule:
            condition = condition & test.column(values)
        reason = F.when(condition, F.lit(" and ".join(map(str, rule)))).otherwise(reason)
    return (judged.select("*", fails_limits(F.col("stats")).alias("base_failed"),
                          reason.alias("rejected_by"))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of good quality, with unchanged columns."""
    rules = labelled_rules(docs, corpus_table(spark, folder, "labels"))
    return judge(docs, rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    docs = corpus_table(spark, folder, "documents")
    rules = labelled_rules(docs, corpus_table(spark, folder, "labels"))
    return judge(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", "base_failed", "kept", "rejected_by")
