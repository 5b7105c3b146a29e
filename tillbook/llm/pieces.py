"""Encoding of text into the pieces of a SentencePiece BPE model, and decoding.

New words of a batch are laid out as one flat array of symbols. In each round
every word finds its best-ranked pair of neighbours and merges it wherever it
stands, from the left; finished words leave the array, until none is left.
Words met before come from a bounded memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.shared import corpus_table

#: The mark that stands for a space within pieces.
SPACE = "▁"
CACHED_WORDS = 300_000
NO_PAIR = np.int32(2**31 - 1)
#: Spaces with the word after them. No piece holds a space behind another character.
_CHUNKS = re.compile(" *[^ ]+| +$")


class PieceModel:
    """Merge table of a BPE model whose text is neither normalised nor stripped of spaces."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "  ﬁ  Ａ "
        if model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path}: models that normalise text are not supported")
        size = model.vocab_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.output = [b""] * size
        self.byte_ids = np.zeros(256, np.uint32)
        pieces = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.output[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece] = i
                self.output[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path}: pieces that span words are not supported")
        # Characters without a piece of their own get symbols above the ids.
        self.size = size
        self.symbols = np.arange(size, size + 0x110000, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.span = size + 0x110000
        score = {i: model.get_score(i) for i in pieces.values()}
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}

        def symbol(part: str) -> int | None:
            return int(self.symbols[ord(part)]) if len(part) == 1 else pieces.get(part)

        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.span + right] = (rank[score[i]], i)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int32)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each pair in the merge table, and whether it is there."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, self.keys[at] == key

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each position ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        place, found = self._find(symbols[at], symbols[after])
        return np.where(found & (after > at) & (word[at] == word[after]), self.ranks[place], NO_PAIR)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word (not empty), as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        text = "".join(words).replace(" ", SPACE)
        symbols = self.symbols[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            done = best == NO_PAIR
            if done.any():
                self._finish(symbols[done], word[done], out)
                symbols, word, rank, best = symbols[~done], word[~done], rank[~done], best[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of pairs that overlap, as in "aaa", every other one is merged, from the left.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            place, _ = self._find(symbols[at], symbols[at + 1])
            symbols[at] = self.merged[place]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            moved = np.cumsum(stays) - 1
            symbols, word, rank, at = symbols[stays], word[stays], rank[stays], moved[at]
            changed = np.unique(np.r_[at, np.maximum(at - 1, 0)])
            rank[changed] = self._ranks(symbols, word, changed)
        return out

    def _finish(self, symbols: np.ndarray, word: np.ndarray, out: list[bytes]) -> None:
        """Write finished words; a character without a piece becomes its UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            coded = [self.byte_ids[list(chr(c).encode())] for c in (symbols[unknown] - self.size).tolist()]
            times = np.ones(len(symbols), int)
            times[unknown] = [len(c) for c in coded]
            begin = np.cumsum(times) - times
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            for at, c in zip(begin[unknown].tolist(), coded):
                symbols[at:at + len(c)] = c
        flat = symbols.astype("<u4").tobytes()
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        ends = np.r_[starts[1:], len(word)]
        for w, a, b in zip(word[starts].tolist(), (4 * starts).tolist(), (4 * ends).tolist()):
            out[w] = flat[a:b]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: control ids are skipped, and so is the space put before the text."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class Encoder:
    """Encodes batches of texts and remembers the words it has met."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids with the begin and end ids, as little-endian unsigned 32-bit integers."""
        chunks = [_CHUNKS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list({c for text in chunks for c in text}.difference(self.known))
        self.known.update(zip(new, self.model.merge(new)))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.begin, self.model.end))
        return [begin + b"".join(map(self.known.__getitem__, text)) + end for text in chunks]


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", batch_rows: int = 1000) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``: its ids with begin and end, as little-endian
    unsigned 32-bit integers, and the text they stand for. A null text is encoded as an empty one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_file)
        encoder = Encoder(model)
        for batch in batches:
            for at in range(0, len(batch), batch_rows):
                part = batch.iloc[at:at + batch_rows]
                ids = encoder.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids,
                                    "decoded": [model.decode(np.frombuffer(i, "<u4")) for i in ids]})

    return docs.select("doc_id", F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, ids binary, decoded string")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its number of ids, and digests of the ids and of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(corpus_table(spark, folder, "documents"), model_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
