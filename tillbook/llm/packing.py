"""Packing of tokenised documents into training sequences of one length.

Documents are cut into full sequences; what is left of each is packed by
first-fit decreasing, with a tournament tree over the open sequences' free
room. Packing runs on its own in randomised groups of documents, so a task
holds one group at a time, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import corpus_table

SEQUENCE = 1024
#: A group is packed once it holds so many tokens: 4,096 sequences.
GROUP_TOKENS = 4096 * SEQUENCE
#: Distinct words whose tokens a task remembers at a time.
CACHED_WORDS = 300_000

#: The rule by which the vocabulary cuts text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0  -     　"
#: White space with the word after it. The rule above never joins text across these borders.
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+$")


def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and ids of a byte-level vocabulary file, and those of its added tokens, which stand for
    themselves in a text. In the file, bytes that do not print are written as the characters from 256 on, in order."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    letter = {chr(b): b for b in shown}
    letter |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    return {bytes(letter[c] for c in token): number
            for token, number in model["model"]["vocab"].items() if token not in added}, added


class Tokens(dict):
    """Token ids (unsigned 16-bit, as bytes) per chunk of text, worked out on first use."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        ranks, self.added = _vocabulary(path)
        if max([*ranks.values(), *self.added.values()]) >= 2**16:
            raise ValueError(f"{path}: ids do not fit into 16 bits")
        self.model = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[chunk] = np.array(self.model.encode_ordinary(chunk), "<u2").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        for token, number in self.added.items():
            if token in text:
                return np.array(number, "<u2").tobytes().join(map(self.encode, text.split(token)))
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))


def token_ids(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """(doc_id, ids): each text's token ids and a final 0, as unsigned 16-bit integers."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "ids": [tokens.encode(t) + b"\0\0" for t in batch["text"]]})

    return docs.select("doc_id", F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).mapInPandas(
        encode, "doc_id long, ids binary")


class FreeRoom:
    """A tournament tree of the free room of sequences; finds the first with enough."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, length: int) -> int:
        most, node = self.most, 1
        while node < self.leaves:
            node = 2 * node if most[2 * node] >= length else 2 * node + 1
        found = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found


def pack(lengths: list[int], room: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token once.

    First-fit decreasing places the rest of each document behind its full
    sequences. Then the pieces of the last sequences are cut to fill the gaps
    of the earlier ones, so at most one sequence of a group has room left.
    """
    full = [[(i, at, room)] for i, n in enumerate(lengths) for at in range(0, n - room + 1, room)]
    rests = sorted(((n % room, i) for i, n in enumerate(lengths) if n % room), key=lambda x: (-x[0], x[1]))
    tree, packed = FreeRoom(len(rests), room), []
    for length, i in rests:
        at = tree.take(length)
        if at == len(packed):
            packed.append([])
        packed[at].append((i, lengths[i] - length, length))
    free = [room - sum(p[2] for p in s) for s in packed]
    at = 0
    while at < len(packed) - 1:
        if not free[at]:
            at += 1
            continue
        i, start, length = packed[-1].pop()
        moved = min(length, free[at])
        packed[at].append((i, start + length - moved, moved))
        free[at] -= moved
        if moved < length:
            packed[-1].append((i, start, length - moved))
        elif not packed[-1]:
            packed.pop()
    return full + packed


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE,
                   group_tokens: int = GROUP_TOKENS, seed: int = 17) -> DataFrame:
    """Pieces of documents with their place in a sequence, and their ids.

    Columns: doc_id, start and length of the piece, ``doc_tokens`` of its
    document (with the final 0), ``sequence_id``, ``offset`` there, and ``ids``
    as little-endian unsigned 32-bit integers. Every row of ``docs`` is packed,
    also those that repeat an id or have none; an empty or null text is the
    single token 0.
    """
    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, tokens = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for row in zip(batch["doc_id"], batch["ids"]):
                waiting.append(row)
                tokens += len(row[1]) // 2
                if tokens >= group_tokens:
                    yield pieces(waiting, number)
                    number, waiting, tokens = number + tokens + len(waiting), [], 0
        if waiting:
            yield pieces(waiting, number)

    def pieces(group: list[tuple], number: int) -> pd.DataFrame:
        rows = []
        for k, sequence in enumerate(pack([len(ids) // 2 for _, ids in group], room)):
            offset = 0
            for i, start, length in sequence:
                doc_id, ids = group[i]
                part = np.frombuffer(ids, "<u2", length, 2 * start).astype("<u4").tobytes()
                rows.append((doc_id, start, length, len(ids) // 2, number + k, offset, part))
                offset += length
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        return out.astype({"doc_id": "Int64"})

    order = F.xxhash64(F.lit(seed), "doc_id")
    # The sort makes a repeated task form the same groups again.
    mixed = (token_ids(docs, tokenizer).repartition(order)
             .sortWithinPartitions(order, "doc_id", F.length("ids")))
    return mixed.mapInPandas(groups, "doc_id long, start long, length long, doc_tokens long, "
                                     "sequence_id long, offset long, ids binary")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as packed pieces with a checksum of their ids (CRC-32)."""
    return pack_documents(docs, _tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus, packed into sequences."""
    return packed_pieces(spark, corpus_table(spark, folder, "documents"), folder)
