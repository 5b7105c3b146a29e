"""Near-duplicate documents by minwise hashing.

A document is its set of five-word shingles, each weighted by its length in characters. The
weight depends on the shingle alone, so a passage that one copy repeats many times
does not keep the copies apart. ProbMinHash lets every shingle arrive at random registers of a
signature, as a Poisson process whose rate is the weight, and stops as soon as
no later arrival can be the first of a register. Two signatures agree in a
register with the probability Jaccard similarity of the documents. Bands of
registers propose pairs; the shingle sets themselves decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.graph import components
from tillbook.llm.shared import corpus_table, discard, stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SHINGLE = 5
SIMILARITY = 0.8
#: 30 bands of 8 registers propose 99.7 % of pairs at a similarity of 0.8 and 0.2 % at 0.3.
BANDS, ROWS = 30, 8
#: Members of a bucket that are compared at a time by their signatures, and the share of equal
#: registers from which a pair is verified: 4.6 standard deviations below a similarity of 0.8.
BLOCK, LIKELY = 256, 0.68
CACHED_WORDS = 300_000
_MIX1, _MIX2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_digest(word.encode())
        return found


def shingles(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes, their lengths in characters, and their counts.
    Texts of one to four words are one shingle."""
    words = WORDS.findall(text)
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words += [""] * (SHINGLE - len(words))
    flat = np.frombuffer(b"".join(map(hashes.__getitem__, words)), "<u8")
    ends = np.cumsum([0, *map(len, words)])
    n = len(flat) - SHINGLE + 1
    found = flat[:n]
    for i in range(1, SHINGLE):
        found = _mixed(found) + flat[i:i + n]
    distinct, first, counts = np.unique(found, return_index=True, return_counts=True)
    return distinct, ends[first + SHINGLE] - ends[first], counts


def signatures(sets: list[np.ndarray], weights: list[np.ndarray], registers: int) -> np.ndarray:
    """For each weighted set, the element that arrives first at each register."""
    sizes = np.array([len(s) for s in sets])
    doc = np.repeat(np.arange(len(sets)), sizes)
    element, rate = np.concatenate(sets), np.concatenate(weights).astype(float)
    first = np.full(len(sets) * registers, np.inf)
    winner = np.zeros(len(first), np.uint64)
    at, turn = np.zeros(len(element)), np.uint64(0)
    with np.errstate(over="ignore"):
        while len(element):
            turn += _STEP
            draw = _mixed(element + turn)
            at = at - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rate
            slot = doc * registers + (_mixed(draw ^ _STEP) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, slot, at)
            won = first[slot] == at
            winner[slot[won]] = element[won]
            # A shingle stops once it comes later than the last register's first arrival.
            go_on = at < first.reshape(-1, registers).max(1)[doc]
            doc, element, rate, at = doc[go_on], element[go_on], rate[go_on], at[go_on]
    return winner.reshape(-1, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64) * _STEP
    with np.errstate(over="ignore"):
        for i in range(ROWS):
            key = _mixed(key + parts[:, :, i])
    return key.view(np.int64)


def document_features(docs: DataFrame) -> DataFrame:
    """(doc_id, content, signature, keys, shingles): a digest of the shingles and their counts, 16 bits of
    each register, band keys made of these, and the shingle set as sorted 32-bit hashes. Texts without a word
    have no row."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                with np.errstate(over="ignore"):
                    found = [(d, *shingles(t, hashes)) for d, t in zip(part["doc_id"], part["text"])]
                found = [x for x in found if len(x[1])]
                if found:
                    ids, sets, lengths, counts = zip(*found)
                    signed = signatures(sets, lengths, BANDS * ROWS) >> np.uint64(48)
                    yield pd.DataFrame({
                        "doc_id": ids,
                        "content": [xxhash.xxh3_128_digest(s.tobytes() + c.tobytes()) for s, c in zip(sets, counts)],
                        "signature": [x.tobytes() for x in signed.astype("<u2")],
                        "keys": list(band_keys(signed)),
                        "shingles": [np.unique((s >> np.uint64(32)).astype("<u4")).tobytes() for s in sets]})

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInPandas(
        features, "doc_id long, content binary, signature binary, keys array<long>, shingles binary")


def alike(x: np.ndarray, y: np.ndarray, least: float) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity."""
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return False
    both = (x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum()
    return bool(both >= least * (len(x) + len(y) - both))


def _linked_to_leaders(candidates: DataFrame, least: float) -> DataFrame:
    """The links (a, b) between documents and the leaders of their buckets that have at least this Jaccard similarity.

    Each document's shingles travel once per leader, those of leaders once. Both
    sides grow with the corpus, so they are merged at every size; a leader with very
    many followers is split by adaptive execution.
    """
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [alike(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), least)
                    for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[keep, ["a", "b"]]

    followers = candidates.select("doc_id", F.explode("leaders").alias("leader"), F.col("shingles").alias("x"))
    leaders = candidates.where("leads").select(F.col("doc_id").alias("leader"), F.col("shingles").alias("y"))
    return followers.join(leaders.hint("merge"), "leader").select(
        F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b"), "x", "y").mapInPandas(
        verify, "a long, b long")


def _links_of_blocks(least: float):
    """Links between different classes within a block, or between two: enough to connect them.

    Documents that meet in several bands are compared in the first of them.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = set()
            for band, apart, members in zip(batch["band"], batch["apart"], batch["members"]):
                doc, part, group = (np.array([m[c] for m in members]) for c in ("doc_id", "part", "class"))
                signed = np.frombuffer(b"".join(m["signature"] for m in members), "<u2").reshape(len(doc), -1)
                sets = [np.frombuffer(m["shingles"], "<u4") for m in members]
                for i in range(len(doc)):
                    open_ = (group[i + 1:] != group[i]) & ((part[i + 1:] != part[i]) | (not apart))
                    other = np.flatnonzero(open_) + i + 1
                    equal = signed[other] == signed[i]
                    likely = equal.mean(1) >= LIKELY
                    other, equal = other[likely], equal[likely].reshape(-1, BANDS, ROWS)
                    for k in other[equal.all(2).argmax(1) == band].tolist():
                        if group[k] != group[i] and alike(sets[i], sets[k], least):
                            links.add((max(doc[i], doc[k]), min(doc[i], doc[k])))
                            group[group == group[k]] = group[i]
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")
    return run


def _missing_links(members: DataFrame, features: DataFrame, least: float) -> DataFrame:
    """Links (a, b) among bucket members (band, key, doc_id, class) of different classes.

    Buckets are cut into blocks, and each pair of blocks is one row of bounded
    size. Pairs are compared there and only links that join classes are written.
    """
    sizes = members.groupBy("key").agg((1 + F.count("*") / BLOCK).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (members.join(sizes, "key").join(features.select("doc_id", "signature", "shingles"), "doc_id")
             .select("band", "key", "doc_id", "class", "signature", "shingles", part.alias("part"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    blocks = dealt.groupBy("band", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("doc_id", "part", "class", "signature", "shingles")).alias("members"))
    return blocks.select("band", (F.col("low") < F.col("high")).alias("apart"), "members").mapInPandas(
        _links_of_blocks(least), "a long, b long")


def near_copy_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, kept): near copies share a class, named by its smallest document.

    Exact copies are joined by a digest first, and one of each goes on. In
    each band, a document is compared with three leaders of its bucket, not
    with all members. Where a bucket still holds documents of different
    classes after that, all pairs between its classes are compared, by
    signature and then by shingles. So work stays in proportion to the copies,
    and every proposed pair ends in one class or has been compared. Texts without words, null
    texts and rows without an id are alone in their class; rows that share a
    ``doc_id`` give one row each.
    """
    features = stored(document_features(docs), "features")
    same = features.groupBy("content").agg(F.min("doc_id").alias("b"))
    copies = stored(features.select("content", F.col("doc_id").alias("a")).join(same, "content").select("a", "b")
                    .distinct(), "copies")
    single = copies.where("a = b").select(F.col("a").alias("doc_id"))
    found = features.select("doc_id", "keys").join(single, "doc_id", "left_semi").select(
        "doc_id", F.posexplode("keys").alias("band", "key"))
    # Most keys belong to one document. Only the others, and their documents' shingles, go on.
    buckets = stored(found.join(found.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi"), "buckets")
    order = [F.min(F.struct(F.xxhash64(F.lit(i), "doc_id").alias("h"), "doc_id"))["doc_id"] for i in range(3)]
    first = buckets.groupBy("key").agg(F.array_distinct(F.array(*order)).alias("first"))
    leads = F.array_contains("first", F.col("doc_id"))
    # Of two leaders, the one with the greater id follows the other.
    led_by = F.filter("first", lambda x: (x < F.col("doc_id")) | ((x > F.col("doc_id")) & ~leads))
    roles = buckets.join(first, "key").groupBy("doc_id").agg(
        F.bool_or(leads).alias("leads"), F.array_distinct(F.flatten(F.collect_set(led_by))).alias("leaders"))
    candidates = stored(features.select("doc_id", "signature", "shingles").join(roles.hint("merge"), "doc_id"), "candidates")
    discard(features)
    links = stored(_linked_to_leaders(candidates, least), "links")
    classes = components(links)

    named = (buckets.join(classes, F.col("doc_id") == F.col("node"), "left")
             .select("band", "key", "doc_id", F.coalesce("component", "doc_id").alias("class")))
    mixed = named.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    open_ = stored(named.join(mixed.select("key"), "key", "left_semi"), "open-buckets")
    more = _missing_links(open_, candidates, least)
    classes = components(copies.unionByName(links).unionByName(more))
    return (docs.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that nearly copy one of smaller id."""
    gone = near_copy_classes(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document of the corpus."""
    return near_copy_classes(corpus_table(spark, folder, "documents").select("doc_id", "text"))
