"""A quality score learned from trusted good documents and unlabelled text.

Only positives carry labels; the rest of the corpus is a mixture. The
non-negative unbiased risk takes the positives' share out of the mixture's loss
with the class prior, and never lets what remains fall below zero. The model is
logistic over steps of text ratios, so scoring is one built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.quality import FEATURES, feature_values, text_statistics
from tillbook.llm.shared import corpus_table

#: At most so many positives, and as many unlabelled documents, are used for learning.
LEARNING_ROWS = 10_000
STEPS = 12
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_features(stats: Column) -> dict[str, Column]:
    return feature_values(stats) | {"log_words": F.log1p(stats["n_words"].cast("double"))}


NAMES = [*FEATURES, "log_words"]


@dataclass(frozen=True)
class Model:
    """``bias`` plus, per feature, a weight for each limit that the value exceeds."""

    bias: float
    limits: np.ndarray
    weights: np.ndarray

    def column(self, values: dict[str, Column]) -> Column:
        total = F.lit(self.bias)
        for name, limits, weights in zip(NAMES, self.limits, self.weights):
            # One conditional per feature: the sum of all weights up to the value.
            level = F.lit(0.0)
            for limit, reached in sorted(dict(zip(limits.tolist(), np.cumsum(weights).tolist())).items()):
                level = F.when(values[name] > limit, F.lit(reached)).otherwise(level)
            total = total + level
        return 1 / (1 + F.exp(-total))


def _steps(x: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return (x[:, :, None] > limits[None]).reshape(len(x), -1).astype(float)


def learn(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600) -> Model:
    """Minimise the non-negative risk for rows of feature values, with logistic loss (Adam).

    Without positives or unlabelled rows the model scores every document with the prior.
    """
    bias = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return Model(bias, np.zeros((len(NAMES), STEPS)), np.zeros((len(NAMES), STEPS)))
    both = np.concatenate([positive, unlabelled])
    limits = np.quantile(both, np.linspace(0.01, 0.99, STEPS), axis=0).T
    p, u = (np.c_[np.ones(len(x)), _steps(x, limits)] for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    w[0] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        sp, su = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        rest = np.log1p(np.exp(u @ w)).mean() - prior * np.log1p(np.exp(p @ w)).mean()
        as_negative = u.T @ su / len(u) - prior * p.T @ sp / len(p)
        # Below zero the mixture is overfitted: step back on its part alone.
        step = -as_negative if rest < 0 else prior * p.T @ (sp - 1) / len(p) + as_negative
        step = step + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        w = w - 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return Model(float(w[0]), limits, w[1:].reshape(len(NAMES), STEPS))


def _values(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Feature values of the documents of a bounded id list."""
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    values = score_features(F.col("stats"))
    rows = text_statistics(sample).select("row.doc_id", *[values[n].alias(n) for n in NAMES]).collect()
    return np.array([r[1:] for r in sorted(rows)], float).reshape(-1, len(NAMES))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Model:
    """Learn from documents labelled 1 and from unlabelled text, neither of them held out.

    ``rows`` of each at most, those with the smallest hash of their id. The
    prior is the share of 1 among the labels that are not held out, which
    are taken as a random draw of the corpus; no text labelled 0 is read as such.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    prior = marked.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = min(0.98, max(0.02, 0.5 if prior is None else prior))

    def drawn(ids: DataFrame) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    free = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return learn(_values(docs, drawn(marked.where("quality = 1"))), _values(docs, drawn(free)), prior)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, 0 to 1. A null text is scored as an empty one."""
    return text_statistics(docs).select("row", model.column(score_features(F.col("stats"))).alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and predicted label of every document of the corpus."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, corpus_table(spark, folder, "labels"))
    return scored(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
