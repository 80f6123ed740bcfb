"""Encoding texts into vocabulary pieces and back, by a unigram model.

The vocabulary is read from a SentencePiece model file; each piece has a log
score. A text's encoding is the sequence of pieces with the highest total score
that spells it, found by a Viterbi search. White space is written as the marker
``▁``, with one before the text; characters without a piece become their UTF-8
bytes, which have pieces of their own, so every text can be decoded again.

Pieces are stored in a double-array trie (Aoe, 1989) over bytes: from state
``s`` byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``. Looking up a
byte is two array reads, for thousands of words at once.

No piece continues across a marker that follows other characters, so a text is
the sum of its words, and each distinct word is searched once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
#: Log score of a byte piece, below that of any character's own piece.
BYTE_SCORE = -20.0
#: Words a task remembers before it starts afresh, and words searched at a time.
MEMO = 1_000_000
WORDS_AT_ONCE = 8192
TEXTS_AT_ONCE = 256
WORD = re.compile(" +[^ ]*")


class DoubleArray:
    """Trie over byte strings as arrays base, check and value (-1: no entry ends here)."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for k, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = k
        size = 2 * len(children) + 512
        self.base, self.check, self.value = (np.full(size, -1, np.int64) for _ in range(3))
        free = np.ones(size, bool)
        free[0] = False
        place, floor = {0: 0}, 1
        for node, out in enumerate(children):  # parents come before their children
            state = place[node]
            self.value[state] = ends.get(node, -1)
            if not out:
                continue
            bytes_out = np.fromiter(out, np.int64)
            while not free[floor]:
                floor += 1
            first = start = max(0, floor - int(bytes_out.min()))
            while not free[start + bytes_out].all():
                start += 1
                if start - first > 32:  # crowded: leave the gaps here for good
                    floor += 16
                    first = start
                if start + 256 >= len(free):
                    free = np.append(free, np.ones(size, bool))
                    self.base, self.check, self.value = (np.append(x, np.full(size, -1, np.int64)) for x in (self.base, self.check, self.value))
            self.base[state] = start
            self.check[start + bytes_out] = state
            free[start + bytes_out] = False
            for byte, child in out.items():
                place[child] = start + byte

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Next state for each state and byte; -1 where there is none."""
        base = self.base[states]
        target = np.where((states >= 0) & (base >= 0), base + symbols, 0)
        return np.where((target > 0) & (self.check[target] == states), target, -1)


@dataclass
class Pieces:
    """A vocabulary: piece texts by id, log scores, and the ids of the 256 byte pieces."""

    texts: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self) -> None:
        bytes_of = set(self.byte_ids.tolist())
        self.usable = np.array([k for k, t in enumerate(self.texts) if k not in bytes_of and t and np.isfinite(self.scores[k])])
        keys = [self.texts[k].encode() for k in self.usable]
        self.trie = DoubleArray(keys)
        self.longest = max(map(len, keys), default=1)
        self.spelled = [t.encode() for t in self.texts]
        for byte, k in enumerate(self.byte_ids):
            self.spelled[k] = bytes([byte])
        self.memo: dict[str, bytes] = {}

    def search(self, words: list[str]) -> list[np.ndarray]:
        """Best pieces of each word, its spaces written as markers, by one Viterbi search over all words side by side."""
        data = [w.replace(" ", MARKER).encode("utf-8", "replace") for w in words]
        sizes = np.array([len(d) for d in data])
        width = int(sizes.max(initial=0))
        text = np.zeros((len(data), width + self.longest), np.int64)
        for row, d in enumerate(data):
            text[row, : len(d)] = np.frombuffer(d, np.uint8)
        best = np.full((len(data), width + self.longest + 1), -np.inf)
        best[:, 0] = 0.0
        came, piece = np.zeros(best.shape, np.int32), np.full(best.shape, -1, np.int32)
        for at in range(width):
            byte_score = best[:, at] + BYTE_SCORE
            better = byte_score > best[:, at + 1]
            best[better, at + 1], came[better, at + 1] = byte_score[better], at
            piece[better, at + 1] = self.byte_ids[text[better, at]]
            rows = np.flatnonzero((at < sizes) & ((text[:, at] & 0xC0) != 0x80))
            states = np.zeros(len(rows), np.int64)
            for n in range(1, self.longest + 1):
                states = self.trie.step(states, text[rows, at + n - 1])
                alive = (states >= 0) & (at + n <= sizes[rows])
                rows, states = rows[alive], states[alive]
                if not len(rows):
                    break
                entry = self.trie.value[states]
                hit = entry >= 0
                k = self.usable[entry[hit]]
                total, r = best[rows[hit], at] + self.scores[k], rows[hit]
                wins = total > best[r, at + n]
                r, k = r[wins], k[wins]
                best[r, at + n], came[r, at + n], piece[r, at + n] = total[wins], at, k
        out = []
        for row, end in enumerate(sizes):
            ids = []
            while end > 0:
                ids.append(piece[row, end])
                end = came[row, end]
            out.append(np.array(ids[::-1], np.int32))
        return out

    def learn(self, words: set[str]) -> None:
        """Search new words, those of similar length together."""
        ordered = sorted(words, key=len)
        while ordered:
            block = max(1, min(WORDS_AT_ONCE, (1 << 22) // (4 * len(ordered[-1]) + self.longest)))
            self.memo.update(zip(ordered[-block:], (ids.tobytes() for ids in self.search(ordered[-block:]))))
            del ordered[-block:]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            block = [WORD.findall(f" {t}") if t else [] for t in texts[start : start + TEXTS_AT_ONCE]]
            new = set().union(*block).difference(self.memo)
            if len(self.memo) > MEMO:
                self.memo.clear()
                new = set().union(*block)
            self.learn(new)
            for words in block:
                yield np.frombuffer(b"".join(map(self.memo.__getitem__, words)), np.int32)

    def decode(self, ids) -> str:
        """The text behind piece ids: markers become spaces, the first is dropped."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(MARKER, " ")[1:]


@lru_cache(maxsize=2)
def read_pieces(model_file: str) -> Pieces:
    """Vocabulary of a SentencePiece model file.

    Scores of a merge-ranked vocabulary are ranks, not log probabilities. They
    are turned into log scores by Zipf's law: the piece of rank r has a
    probability in proportion to 1 / (r + 2).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    texts = [model.id_to_piece(k) for k in range(n)]
    ranks = np.array([-model.get_score(k) for k in range(n)])
    scores = -np.log(np.maximum(ranks, 0) + 2) - np.log(np.log(n))
    special = np.array([model.is_control(k) or model.is_unknown(k) or model.is_byte(k) for k in range(n)])
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    return Pieces(texts, np.where(special, np.inf, scores), byte_ids)


def encode_documents(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ids, n_pieces, lossless for every row of ``docs``.

    ``lossless`` says whether decoding the ids gives the text again, which holds
    unless the text itself contains the marker. ``model_file`` must be readable
    on every executor. Null texts have no pieces and count as lossless.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = read_pieces(model_file)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):  # results leave a few at a time
                rows = batch.iloc[start : start + TEXTS_AT_ONCE]
                texts = rows["text"].tolist()
                ids = list(pieces.encode(texts))
                same = [not t or pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array, "ids": ids, "n_pieces": list(map(len, ids)), "lossless": same})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, "doc_id long, ids array<int>, n_pieces int, lossless boolean")


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text``: the decoded ``ids``, null where they are null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = read_pieces(model_file)
        for batch in batches:
            yield pd.Series([None if i is None else pieces.decode(i) for i in batch], dtype=object)

    return encoded.withColumn("text", decode(F.col(ids)))
