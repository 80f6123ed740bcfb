"""Packing tokenised documents into training sequences of fixed capacity.

1. :func:`tokenise` turns each document into pieces no longer than the
   capacity. White-space-separated chunks are encoded once per task and
   remembered, since the tokenizer never looks across white space.
2. Only the number of pieces of each length matters for a packing, and lengths
   are bounded by the capacity. :func:`plan` packs these counts: *large* pieces
   (over a third of the capacity) go at most two to a sequence, the longest
   with the longest partner that fits; then smaller ones, longest first, go
   where they leave the least room (best fit). Equal pieces and equally full
   sequences are handled in runs, so the plan costs the same for a thousand and
   for a billion documents.
3. :func:`assign` numbers the pieces of each length across the cluster and
   gives each number its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.operators.ranking import number_rows
from logsignal.runtime import save_table

CAPACITY = 4096
#: Chunks a task remembers before it starts afresh; those remembered before that are kept once more.
MEMO = 300_000
#: Words joined into one call of the tokenizer.
WORDS_AT_ONCE = 2000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ChunkEncoder:
    """Token ids of texts as little-endian 32-bit bytes, equal to encoding each text whole.

    ``tokenizer_file`` is a tokenizer that ends words with ``</w>`` and drops
    white space. Runs of letters and the punctuation after them are always
    separate words there, so they are remembered apart.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.ends[k] = token.endswith("</w>")
        self.memo: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, chunks: set[str]) -> None:
        """Remember new chunks: letters by the thousand in one call, others one by one."""
        tails = {c: c.rstrip(punctuation) for c in chunks}
        self.memo.update((w, self.before[w]) for w in set(tails.values()) if w in self.before)
        words = sorted({t for t in tails.values() if t not in self.memo})
        plain = [w for w in words if w.isalpha()]
        for start in range(0, len(plain), WORDS_AT_ONCE):
            block = plain[start : start + WORDS_AT_ONCE]
            ids = self._ids(" ".join(block))
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(block):
                self.memo.update(zip(block, (part.tobytes() for part in np.split(ids, cuts[:-1]))))
        for word in words:
            if word not in self.memo:
                self.memo[word] = self._ids(word).tobytes()
        for chunk, word in tails.items():
            if chunk != word:
                tail = chunk[len(word) :]
                if word[-1:].lower().isalpha():
                    if tail not in self.memo:
                        self.memo[tail] = self._ids(tail).tobytes()
                    self.memo[chunk] = self.memo[word] + self.memo[tail]
                else:
                    self.memo[chunk] = self._ids(chunk).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if any(s in text for s in self.special):
                yield self._ids(text).tobytes()
                continue
            chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            new = set(chunks).difference(self.memo)
            if new:
                if len(self.memo) > MEMO:
                    self.before, self.memo = self.memo, {}
                    new = set(chunks)
                known = {c: self.before[c] for c in new if c in self.before}
                self.memo.update(known)
                self._learn(new.difference(known))
            yield b"".join(map(self.memo.__getitem__, chunks))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_file)


def tokenise(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: each document's ids and ``end_id``, cut every ``capacity`` ids.

    ``tokenizer_file`` must be readable on every executor. Null and empty texts
    are one piece of the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows = []
            texts = batch["text"].where(batch["text"].notna(), "")
            for key, ids in zip(batch["doc_id"].astype("Int64"), encode(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((key, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(pieces, PIECES)


class _Rooms:
    """Runs of sequences with equal room left, by room."""

    def __init__(self) -> None:
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            if room not in self.runs:
                self.runs[room] = []
                insort(self.sizes, room)
            self.runs[room].append((first, count))

    def take(self, room: int) -> tuple[int, int]:
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room]
            self.sizes.remove(room)
        return first, count


#: A run of the plan: pieces of ``length`` numbered from ``rank`` on fill ``each`` places per
#: sequence, one after another from ``offset`` on, beginning in ``sequence``.
PLAN_COLUMNS = ("length", "rank", "each", "sequence", "offset")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Pack ``counts`` (pieces by length); rows of PLAN_COLUMNS sorted by length and rank."""
    rows: list[tuple[int, int, int, int, int]] = []
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rooms, sequences = _Rooms(), 0

    def put(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], each, sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        partner = next((p for p in reversed(large) if p + longest <= capacity and left[p] > (p == longest)), None)
        if partner is None:
            n = left[longest]
            rooms.add(capacity - longest, sequences, n)
            put(longest, n, 1, sequences, 0)
        else:
            n = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            rooms.add(capacity - longest - partner, sequences, n)
            put(longest, n, 1, sequences, 0)
            put(partner, n, 1, sequences, longest)
        sequences += n
        large = [length for length in large if left[length]]
    for length in sorted((s for s in left if left[s]), reverse=True):
        while left[length]:
            at = bisect_left(rooms.sizes, length)
            if at == len(rooms.sizes):
                each = capacity // length
                first, count = sequences, -(-left[length] // each)
                sequences += count
                fit = capacity
            else:
                fit = rooms.sizes[at]
                first, count = rooms.take(fit)
                each = fit // length
            full, rest = divmod(min(left[length], count * each), each)
            put(length, full * each + rest, each, first, capacity - fit)
            rooms.add(fit - each * length, first, full)
            if rest:
                rooms.add(fit - rest * length, first + full, 1)
            touched = full + bool(rest)
            rooms.add(fit, first + touched, count - touched)
    return np.array(sorted(rows), np.int64).reshape(-1, len(PLAN_COLUMNS))


def assign(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset; places in a sequence are gapless from 0."""
    pieces = save_table(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    table = plan(counts, capacity)
    lengths = np.array(sorted(counts), np.int64)
    before = np.concatenate([[0], np.cumsum([counts[n] for n in sorted(counts)])])[:-1].astype(np.int64)
    keys = table[:, 0] << 40 | table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = batch["number"].to_numpy() - before[np.searchsorted(lengths, length)]
            run = table[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield batch.drop(columns="number").assign(
                sequence_id=run[:, 3] + nth // run[:, 2], offset=run[:, 4] + nth % run[:, 2] * length
            )

    numbered = number_rows(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], name="number", start=0)
    return numbered.mapInPandas(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every document is packed, whatever its length; only documents longer than
    ``capacity`` ids are cut. Repeated rows are packed as often as they occur,
    other columns are ignored, and an empty table gives no rows.
    """
    return assign(tokenise(docs, tokenizer_file, end_id, capacity, doc_id, text), capacity)
