"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Pairs are found by anchor-point covering. A covering code is a set of anchors
such that every bit string lies within a small radius of one of them. Each
fingerprint has its *home* anchor and is replicated to every anchor within
covering radius plus threshold; two fingerprints within the threshold then meet
at the home anchor of either, and only fingerprints at one anchor are compared.

The anchors are the words of perfect Hamming codes, whose covering radius is 1
and whose words near a string follow from its syndrome, without a search. To
keep the replicas few, fingerprints are cut into segments, as many as leave at
most one differing bit in one of them: two fingerprints within 2 bits differ in
at most 1 bit in one of two 31-bit segments, and each segment goes to 1 home
and at most 16 anchors within radius 1 + 1. Nothing within the threshold is
missed.

Documents with equal fingerprints are one row before they are replicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.operators.components import connected_components
from logsignal.runtime import save_table

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory of very long texts.
HASH_BLOCK = 1 << 16


def shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    """Runs of ``size`` words joined by spaces; a shorter text is one run, none without words."""
    if len(words) < size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(words[k:] for k in range(size))))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text over its word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    if it is set in more than half of the shingles' XXH64 hashes. Texts without
    words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    runs, ones, n = shingles(words, shingle_words), np.zeros(BITS, np.int64), 0
    while True:
        block = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for _, s in zip(range(HASH_BLOCK), runs)), np.uint64)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(block)
        if len(block) < HASH_BLOCK:
            break
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fp (the fingerprint as a signed 64-bit number) for every row."""

    @F.pandas_udf("long")
    def fp(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), fp(F.col(text)).alias("fp"))


def segment_width(max_bits: int) -> tuple[int, int]:
    """Number of segments for a threshold, and the Hamming code length that fits in each."""
    segments = max_bits // 2 + 1
    width = 1
    while 2 * width + 1 <= BITS // segments:
        width = 2 * width + 1
    if width < 15:
        raise ValueError(f"max_bits={max_bits} leaves segments too short to tell fingerprints apart")
    return segments, width


def _anchor_masks(width: int) -> list[list[int]]:
    """For each syndrome, the flips that lead to the code words within distance 2.

    Positions are numbered from 1; a word's syndrome is the exclusive or of the
    positions of its set bits, and code words have syndrome 0. The first flip
    (of the position that the syndrome names) leads to the home anchor.
    """
    bit = lambda position: 1 << (position - 1) if position else 0
    return [
        [bit(s)] + [bit(i) | bit(i ^ s) for i in range(1, width + 1) if s and i < i ^ s]
        for s in range(width + 1)
    ]


def _anchored(fps: DataFrame, segments: int, width: int) -> DataFrame:
    """fp, seg, word, flips: each segment of each fingerprint with the flips to its anchors."""
    table = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in _anchor_masks(width)])
    words = F.array(
        *[
            F.struct(F.lit(k).alias("seg"), F.shiftrightunsigned("fp", k * (BITS // segments)).bitwiseAND(F.lit((1 << width) - 1)).alias("word"))
            for k in range(segments)
        ]
    )
    cut = fps.select("fp", F.explode(words).alias("s")).select("fp", "s.seg", "s.word")
    parity = [
        F.bit_count(F.col("word").bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, width + 1) if p >> k & 1)).cast("long"))) % 2 * (1 << k)
        for k in range(width.bit_length())
    ]
    return cut.select("fp", "seg", "word", F.element_at(table, reduce(lambda a, b: a + b, parity).cast("int") + 1).alias("flips"))


def fingerprint_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """a < b: pairs of distinct fingerprints (column fp) at most ``max_bits`` apart, each at least once.

    Both sides are shuffled by anchor: Spark judges the replicas by the size of the
    fingerprints before they are replicated and would broadcast them.
    """
    cut = _anchored(fps, *segment_width(max_bits))
    anchor = lambda flip: F.col("word").bitwiseXOR(flip)
    homes = cut.select("seg", anchor(F.col("flips")[0]).alias("anchor"), F.col("fp").alias("a"))
    near = cut.select("seg", "word", F.explode("flips").alias("flip"), F.col("fp").alias("b")).select(
        "seg", anchor(F.col("flip")).alias("anchor"), "b"
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return homes.join(near.hint("merge"), ["seg", "anchor"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart, the document's own included; null ids count only where
    a group has no other. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Repeated rows and other columns change nothing.

    Joins of fingerprints are always shuffled, so none of their tables is gathered in
    the driver. A fingerprint shared by very many rows makes one hot key in the last
    join, which adaptive execution splits.
    """
    marked = save_table(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    distinct = save_table(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    named = distinct.join(groups.select(F.col("vertex").alias("fp"), "component").hint("merge"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = save_table(named.join(smallest.hint("merge"), "component").select("fp", "component_id"), "fingerprint-groups")
    return marked.join(lookup.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each near-duplicate group.

    All columns stay. Documents without an id cannot be named as the one that
    stays and are never dropped. Only the stored ids of the documents to leave out meet the
    texts, which are not shuffled where Spark finds these ids few enough to broadcast.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, doc_id, text)
    gone = save_table(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id")).distinct(), "near-copies")
    return docs.join(gone, F.col(doc_id) == F.col("_id"), "left_anti")
