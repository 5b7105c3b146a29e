"""Removal of lines that other documents already hold.

Documents arrive in batches of ascending id. The keys of all lines seen so far
lie in sorted runs of hashes on levels: each batch is joined with the runs,
its new keys become a run of level 0, and when a level holds ``fanout`` runs
they are merged into one run of the next level. So a new batch reads few runs,
and each key is rewritten only about log(batches) times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import WHITE, corpus_table, stored, whole_rows

MIN_KEY_CHARS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["k1", "k2"]


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # For pure ASCII text, lower() does the same and is faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Sorted runs of (k1, k2, holder): a line's 128-bit hash and the first document with it."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _write(self, run: DataFrame) -> DataFrame:
        return stored(run.repartition(*KEY).sortWithinPartitions(*KEY), "line-run")

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, batch: DataFrame) -> DataFrame:
        """Take a batch of (k1, k2, doc, ...) rows whose documents follow all earlier ones.

        Returns the batch's rows whose line an earlier document holds, of this
        batch or of any before. Its new keys go to a run of their own.
        """
        first = batch.groupBy(*KEY).agg(F.min("doc").alias("holder"))
        seen = self.all()
        new = first if seen is None else first.join(seen.select(*KEY), KEY, "left_anti")
        self._put(0, self._write(new.select(*KEY, "holder")))
        late = batch.join(self.all(), KEY).where(F.col("doc") > F.col("holder"))
        return late.select(batch.columns)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            merged = self._write(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._put(level + 1, merged)


def drop_seen_lines(docs: DataFrame, batches: int = 4, fanout: int = 3) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_lines``, ``n_dropped`` and ``kept`` (the text left).

    Of each line that several documents hold, only the document with the
    smallest ``doc_id`` keeps its copies; keys under ten characters are never
    dropped. A null or empty text is one empty line, and the text left of it is
    empty. Rows that share a ``doc_id`` count as one document. Rows without an
    id keep all lines and claim none.
    """
    given = whole_rows(docs, doc=F.col("doc_id"), text=F.coalesce("text", F.lit("")))
    keyed = (given.where("doc is not null")
             .select("doc", F.xxhash64("text").alias("version"),
                     F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc", "version", "pos", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= MIN_KEY_CHARS)
             .select(F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"),
                     "doc", "version", "pos"))
    shares = [i / batches for i in range(1, batches)] or [1.0]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []))
    number = sum((F.when(F.col("doc") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    lines = keyed.withColumn("batch", number)
    lines = stored(lines, "line-keys")
    runs = LineRuns(fanout)
    late = [stored(runs.add(lines.where(F.col("batch") == i)), "late-lines")
            for i in range(len(cuts) + 1)]
    gone = (reduce(DataFrame.unionByName, late)
            .groupBy(F.col("doc").alias("gone_doc"), F.col("version").alias("gone_version"))
            .agg(F.collect_set("pos").alias("gone")))
    joined = given.join(gone, (F.col("doc") == F.col("gone_doc"))
                        & (F.xxhash64("text") == F.col("gone_version")), "left")
    split = joined.select("row", "text", "gone", F.split("text", "\n").alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return split.select(
        "row", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("kept"))


def without_seen_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with repeated lines removed and ``n_chars`` brought up to date.

    A document that loses all its lines stays, with an empty text.
    """
    left = drop_seen_lines(docs)
    own = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return left.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its lines, how many were dropped, and a digest of the rest."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return drop_seen_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
