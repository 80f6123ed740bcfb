"""Exact deduplication against an index of earlier texts.

Texts are compared by the SHA-256 digest of their white-space-normalised form.
Earlier texts live in an index of minimal perfect hash tables: the distinct
digests are dealt into buckets by their leading bytes, and each bucket of ``n``
digests is one row holding a perfect hash onto slots ``0..n-1``. A slot stores
the full digest, the locator (smallest id) of the text that won, and how many
texts shared it. A new text asks its bucket for one slot and compares all 32
bytes, so it is a member only if its digest is there; the others are grouped
among themselves.

The hash function cascades over levels of bit arrays (Limasset et al., *Fast
and scalable minimal perfect hashing for massive key sets*, 2017): on each
level the digests that land alone on a bit are settled, the rest go on. A
digest's slot is the number of set bits before its own.

Equal texts are counted per digest before anything is shuffled by bucket, so a
text repeated in a third of all rows is one row there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.runtime import save_table

#: Expected digests per index row; one row of this size is about 200 kB.
BUCKET_DIGESTS = 4096
#: Bits per digest still unsettled on a level.
LEVEL_LOAD = 2

INDEX_SCHEMA = "bucket long, level_bits array<int>, bits binary, digests binary, winners array<long>, sizes array<long>"
FOUND_SCHEMA = "digest binary, keep_id long, group_size long"


def normalised(text):
    """Text column with null as empty and each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, digest (32 bytes) for every row of ``docs``."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """digest, keep_id (smallest doc_id, null only if all are), group_size."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def bucket_of(digest, buckets: int):
    """Bucket number of a digest column, from its first seven bytes."""
    return F.pmod(F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long"), F.lit(buckets))


def bucket_count(n_digests: int) -> int:
    return max(1, -(-n_digests // BUCKET_DIGESTS))


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit position of each digest on a level: a different mix of all 32 bytes per level."""
    with np.errstate(over="ignore"):
        h = words[:, 0] + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        for k in range(1, 4):
            h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words[:, k]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels and their concatenated bits for distinct 32-byte keys."""
    sizes: list[int] = []
    levels: list[np.ndarray] = []
    left = words
    while len(left):
        size = LEVEL_LOAD * len(left) + 1
        at = _positions(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 where no level settles it (certainly not a member)."""
    rank = np.cumsum(bits) - 1
    out = np.full(len(words), -1, np.int64)
    left, start = np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(words[left], level, size)
        hit = bits[at]
        out[left[hit]] = rank[at[hit]]
        left, start = left[~hit], start + size
    return out


def _build_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    words = _words(rows["digest"])
    sizes, bits = perfect_hash(words)
    order = np.argsort(slots(words, sizes, bits))
    return pd.DataFrame(
        {
            "bucket": [rows["bucket"].iloc[0]],
            "level_bits": [sizes],
            "bits": [np.packbits(bits).tobytes()],
            "digests": [words[order].tobytes()],
            "winners": [rows["keep_id"].astype("Int64").iloc[order].tolist()],
            "sizes": [rows["group_size"].to_numpy()[order]],
        }
    )


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket: the perfect hash and slots over ``groups`` (see :func:`digest_groups`)."""
    keyed = groups.select(bucket_of(F.col("digest"), buckets).alias("bucket"), "digest", "keep_id", "group_size")
    return keyed.groupBy("bucket").applyInPandas(_build_bucket, INDEX_SCHEMA)


def _probe_bucket(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    if index.empty or asked.empty:
        return pd.DataFrame({"digest": [], "keep_id": [], "group_size": []})
    row, words = index.iloc[0], _words(asked["digest"])
    sizes = list(row["level_bits"])
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
    stored = np.frombuffer(row["digests"], "<u8").reshape(-1, 4)
    slot = slots(words, sizes, bits)
    member = (slot >= 0) & (stored[slot] == words).all(axis=1)
    winners = pd.array(row["winners"], dtype="Int64") if len(row["winners"]) else pd.array([], dtype="Int64")
    return pd.DataFrame(
        {
            "digest": asked["digest"][member],
            "keep_id": pd.Series(winners[slot[member]], index=asked.index[member]),
            "group_size": np.asarray(row["sizes"])[slot[member]],
        }
    )


def probe_index(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """digest, keep_id, group_size of the distinct ``digests`` that the index holds."""
    asked = digests.select(bucket_of(F.col("digest"), buckets).alias("bucket"), "digest")
    return index.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInPandas(_probe_bucket, FOUND_SCHEMA)


def deduplicate(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """digest, keep_id, group_size over two sets of ``(doc_id, digest)`` rows.

    ``history`` is indexed; distinct digests of ``arrivals`` are looked up in
    it. Members join the group of the indexed winner, nonmembers form groups of
    their own. Rows without doc_id count but never win over a row that has one.
    Empty inputs give the groups of the other side.
    """
    old = save_table(digest_groups(history), "history-digests")
    buckets = bucket_count(old.count())
    new = save_table(digest_groups(arrivals), "arrival-digests")
    found = probe_index(build_index(old, buckets), new, buckets).select(
        "digest", F.col("keep_id").alias("old_keep"), F.col("group_size").alias("old_size")
    )
    merged = new.join(found, "digest", "left").select(
        "digest",
        F.least("keep_id", "old_keep").alias("keep_id"),
        (F.col("group_size") + F.coalesce("old_size", F.lit(0))).alias("group_size"),
    )
    untouched = old.join(new, "digest", "left_anti")
    return merged.unionByName(untouched)


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The half of the id range up to its middle is taken as the history that the
    rest arrives after; the result is the same for any split. The row with the
    smallest id of each group of equal texts stays. Null texts count as empty.
    Rows repeated under the winning id are all marked as kept; a null id is
    kept only if no row of its group has an id. Other columns are ignored.

    A text shared by very many rows makes one hot key in the last join, which
    adaptive execution splits.
    """
    digests = save_table(text_digests(docs, doc_id, text), "digests")
    span = digests.agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).first()
    middle = (span["lo"] + span["hi"]) // 2 if span["lo"] is not None else 0
    is_old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = save_table(deduplicate(digests.where(is_old), digests.where(~is_old)), "digest-groups")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose normalised text occurs under a smaller id; all columns stay.

    Rows are matched by id and digest, so rows without an id are told apart by
    their text. Of rows that repeat under a winning id with equal normalised
    texts one stays. Texts are only compared with the stored list of rows to leave
    out, so they are not shuffled where Spark finds that list small enough to broadcast.
    """
    digest = F.sha2(normalised(F.col(text)), 256)
    marks = mark_duplicates(docs, doc_id, text).groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("n"))
    special = save_table(marks.where(~F.col("kept") | (F.col("n") > 1)).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), "kept"), "repeated-texts")
    keyed = docs.withColumn("_text_sha256", digest)
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_sha256") == F.col("_sha"))
    left = keyed.join(special, same, "left_anti")
    repeated = special.where("kept")
    if repeated.limit(1).count():
        left = left.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates([doc_id, "_text_sha256"]))
    return left.drop("_text_sha256")
