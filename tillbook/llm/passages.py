"""Removal of long passages that occur more than once, within or across documents.

A suffix array of every byte would be many times the corpus. Here only sampled
suffixes are sorted: those that start at anchors, the positions whose hash of
the next 100 bytes is the least within reach. Two equal passages of 400 bytes
have the same anchors, so sorting the suffixes at shared anchors finds them all.

1. Anchors and a digest of their surroundings are counted. Where the whole
   surroundings occur twice, everything in them is a repeat.
2. The other shared anchors' suffixes are sorted within each task and sent as
   front-coded runs, which say how much of a suffix equals the one before.
3. Loser trees merge the runs. They compare two suffixes only behind the prefix
   that both are known to share with the last one, and report that prefix.
4. Suffixes next to each other that share an anchor are compared for passages
   that also extend to its left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import corpus_table, stored, whole_rows

PASSAGE = 400
GRAM = 100
#: Every passage holds so many grams, one of which is its anchor.
REACH = PASSAGE - GRAM + 1
#: Suffixes that one task merges, on average.
MERGED = 8_000
#: Documents, and suffixes, that are handled at a time within a task.
STEP = 1_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Powers:
    """Rolling hashes of byte strings: any two equal strings have the same, wherever they stand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            size = 2 * len(data) + 2
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], dtype=np.uint64)]

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * _MIX
        return x ^ (x >> np.uint64(29))


def _sliding(x: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Least or greatest value of each window, from running values within blocks of its width."""
    pick = np.minimum if least else np.maximum
    n = len(x) - width + 1
    blocks = np.r_[x, np.full(-len(x) % width, x[-1], x.dtype)].reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """Positions, gram hashes, context hashes and context borders of a text's anchors.

    The context of an anchor spans all passages that hold its gram.
    """
    sums = powers.sums(data)
    start = np.arange(len(data) - GRAM + 1)
    gram = powers.of(sums, start, start + GRAM)
    least = _sliding(gram, REACH, True)
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.r_[edge, least, edge], REACH, False) == gram)
    low, high = np.maximum(0, at - REACH + 1), np.minimum(len(data), at + PASSAGE)
    context = powers.of(sums, low, high) + (at - low).astype(np.uint64) * _MIX + (high - at).astype(np.uint64)
    return at, gram[at], context, low, high


def _in_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), STEP):
            yield batch.iloc[at:at + STEP]


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors with distinct contexts per document, and how often each occurs there. The places of
    those that occur again within the document are rows without an anchor."""
    powers = Powers()
    with np.errstate(over="ignore"):
        for batch in _in_steps(batches):
            out = []
            for key, data in zip(batch["key"], batch["data"]):
                if len(data) < PASSAGE:
                    continue
                at, gram, context, low, high = anchors(np.frombuffer(data, np.uint8), powers)
                _, first, which, times = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
                out.append((np.full(len(first), key), gram[first].view(np.int64), context[first].view(np.int64),
                            at[first], low[first], high[first], times))
                again = np.flatnonzero((times > 1)[which])
                if len(again):
                    cut = np.flatnonzero(np.r_[True, low[again][1:] > high[again][:-1]])
                    n = len(cut)
                    out.append((np.full(n, key), np.zeros(n, int), np.zeros(n, int), np.zeros(n, int), low[again][cut],
                                high[again][np.r_[cut[1:] - 1, len(again) - 1]], np.zeros(n, int)))
            if out:
                yield pd.DataFrame(dict(zip(("key", "gram", "context", "at", "low", "high", "times"),
                                            map(np.concatenate, zip(*out)))))


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_runs(runs: list[list[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted, front-coded runs of (prefix shared with the entry before, rest, payload).

    Yields (prefix shared with the last one yielded, whole string, payload) in
    order. ``lost[i]`` keeps who lost the match at node i, and the prefix it
    shares with the winner.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    sources = [iter(r) for r in runs] + [iter(())] * (leaves - len(runs))
    text, load = [b""] * leaves, [None] * leaves
    lost: list[tuple[int, int]] = [(-1, -1)] * leaves

    def advance(i: int) -> tuple[int, int]:
        entry = next(sources[i], None)
        if entry is None:
            return i, -1
        text[i], load[i] = text[i][:entry[0]] + entry[1], entry[2]
        return i, entry[0]

    def match(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser. Who shares more with the last winner comes first; -1 is the end of a run."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        x, y = text[a[0]], text[b[0]]
        both = shared_prefix(x, y, a[1])
        if x[both:both + 1] <= y[both:both + 1]:
            return a, (b[0], both)
        return b, (a[0], both)

    def play(node: int) -> tuple[int, int]:
        if node >= leaves:
            return advance(node - leaves)
        winner, lost[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    best = play(1)
    while best[1] >= 0:
        yield best[1], text[best[0]], load[best[0]]
        node, best = (best[0] + leaves) // 2, advance(best[0])
        while node:
            best, lost[node] = match(best, lost[node])
            node //= 2


def _sorted_runs(parts: int):
    """Sort the suffixes at the wanted anchors of a batch and front-code them, one run per part."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_steps(batches):
            found: dict[int, list] = {}
            for key, data, wanted in zip(batch["key"], batch["data"], batch["wanted"]):
                for w in wanted:
                    at, low = w["at"], w["low"]
                    found.setdefault(w["gram"] % parts, []).append((data[at:w["high"]], data[low:at], key, low))
            rows = []
            for part, entries in found.items():
                entries.sort()
                before, shared, rest = b"", [], []
                for suffix, *_ in entries:
                    shared.append(shared_prefix(before, suffix))
                    rest.append(suffix[shared[-1]:])
                    before = suffix
                rows.append((part, shared, rest, *map(list, list(zip(*entries))[1:])))
            if rows:
                yield pd.DataFrame(rows, columns=["part", "shared", "rest", "left", "key", "low"])
    return run


def repeated_spans(groups: list[int], texts: list[bytes], anchor: list[int], powers: Powers) -> tuple[np.ndarray, ...]:
    """Which passages stand in several texts of a group, at the same distance from the anchor.

    Returns the number of the text, and start and end there, of each unbroken run of them.
    """
    found = [(np.empty(0, int),) * 3]
    # A group of many texts is compared for a few distances from the anchor at a time.
    width = max(1, min(REACH, 2 * STEP * REACH // max(1, len(texts))))
    for near in range(0, REACH, width):
        parts = [_passages(groups[i:i + STEP], texts[i:i + STEP], anchor[i:i + STEP], near, width, powers)
                 for i in range(0, len(texts), STEP)]
        text = np.concatenate([p[0] + i * STEP for i, p in enumerate(parts)])
        start, same = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
        order = np.argsort(same)
        equal = same[order][1:] == same[order][:-1]
        hit = np.zeros(len(same), bool)
        hit[order[1:][equal]] = hit[order[:-1][equal]] = True
        hit = np.flatnonzero(hit)
        if len(hit):
            cut = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (np.diff(text[hit]) > 0)])
            last = np.r_[cut[1:] - 1, len(hit) - 1]
            found.append((text[hit[cut]], start[hit[cut]], start[hit[last]] + PASSAGE))
    return tuple(map(np.concatenate, zip(*found)))


def _passages(groups: list[int], texts: list[bytes], anchor: list[int], near: int, width: int,
              powers: Powers) -> tuple[np.ndarray, ...]:
    """Text number, start and hash of the passages that start ``near`` to ``near + width`` bytes
    before the anchor. The hash covers the group and the distance too."""
    length, anchors_at = np.array([len(t) for t in texts]), np.array(anchor)
    begin = np.cumsum(length) - length
    first = np.maximum(0, anchors_at - near - width + 1)
    n = np.maximum(0, np.minimum(anchors_at - near, length - PASSAGE) - first + 1)
    text = np.repeat(np.arange(len(texts)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[text]
    with np.errstate(over="ignore"):
        sums = powers.sums(np.frombuffer(b"".join(texts), np.uint8))
        at = begin[text] + start
        same = powers.of(sums, at, at + PASSAGE)
        same = (same ^ (anchors_at[text] - start).astype(np.uint64) * np.uint64(_BASE)) * _MIX
        same ^= np.array(groups)[text].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    return text, start, same


def _merge_part(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge a part's runs and find the repeated passages among suffixes that share an anchor."""
    powers, out = Powers(), []
    entries = [[(s, r, (left, key, low)) for s, r, left, key, low in zip(*row)]
               for row in zip(*(runs[c] for c in ("shared", "rest", "left", "key", "low")))]
    group, groups, texts, anchor, places = 0, [], [], [], []

    def compare() -> None:
        text, start, end = repeated_spans(groups, texts, anchor, powers)
        where = np.array(places, np.int64).reshape(-1, 2)[text]
        out.append(pd.DataFrame({"key": where[:, 0], "low": where[:, 1] + start, "high": where[:, 1] + end}))
        for waiting in (groups, texts, anchor, places):
            waiting.clear()

    for shared, suffix, (left, key, low) in merge_runs(entries):
        if shared < GRAM:
            group += 1
            if len(texts) > STEP:
                compare()
        groups.append(group)
        texts.append(left + suffix)
        anchor.append(len(left))
        places.append((key, low))
    compare()
    return pd.concat(out)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _in_steps(batches):
        rows = []
        for doc_id, data, spans in zip(batch["doc_id"], batch["data"], batch["spans"]):
            kept, end, n = [], 0, 0
            for span in (() if spans is None else spans):  # sorted
                if span["low"] > end or not n:
                    kept.append(data[end:span["low"]])
                    n += 1
                end = max(end, span["high"])
            kept.append(data[end:])
            left = b"".join(kept)
            rows.append((doc_id, len(data), len(data) - len(left), n, left))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text, ...).

    Every byte within 400 bytes that also start elsewhere, in any document or
    the same, is removed; ``kept`` holds the other bytes of the UTF-8 text in
    order. All copies go. A null text is an empty one. Rows that share an id,
    or have none, are documents of their own.
    """
    texts = whole_rows(docs, doc_id=F.col("doc_id"), key=F.xxhash64("doc_id", "text"),
                       data=F.coalesce("text", F.lit("")).cast("binary")).drop("row")
    found = stored(texts.select("key", "data").mapInPandas(
        _find_anchors, "key long, gram long, context long, at int, low int, high int, times int"), "anchors")
    contexts = stored(
        found.where("times > 0").groupBy("gram", "context")
        .agg(F.sum("times").alias("n"), F.min(F.struct("key", "at", "low", "high")).alias("one"))
        .withColumn("open", F.col("n") == 1), "contexts")
    whole = found.join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"], "left_semi").where(
        f"high - low >= {PASSAGE}")
    spans = whole.unionByName(found.where("times = 0")).select("key", "low", "high")

    shared = contexts.groupBy("gram").agg(F.count("*").alias("m"), F.max("open").alias("any")).where("m > 1 and any")
    wanted = stored(contexts.join(shared.select("gram"), "gram", "left_semi").groupBy(F.col("one.key").alias("k"))
                    .agg(F.collect_list(F.struct("gram", "one.at", "one.low", "one.high")).alias("wanted")), "wanted")
    parts = 1 + (wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0) // MERGED
    once = texts.select("key", "data").join(wanted, F.col("key") == F.col("k")).select("key", "data", "wanted")
    runs = once.mapInPandas(_sorted_runs(parts), "part long, shared array<int>, rest array<binary>, "
                                                 "left array<binary>, key array<long>, low array<int>")
    partial = stored(runs.groupBy("part").applyInPandas(_merge_part, "key long, low int, high int"), "passages")
    gone = spans.unionByName(partial).groupBy(F.col("key").alias("k")).agg(
        F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))
    return texts.join(gone, F.col("key") == F.col("k"), "left").select("doc_id", "data", "spans").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: how much was removed, and the rest with its digest. Where
    a cut leaves half a character, the text shows a replacement character; the digest is of the bytes."""
    return drop_repeated_passages(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
