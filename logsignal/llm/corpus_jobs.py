"""The corpus operators applied to whole stored tables.

Each job takes ``(spark, tables_dir)`` and reads ``documents`` (doc_id, text),
``labels`` (doc_id, quality, toxic) or ``embeddings`` (vec_id, embedding, label).
Classifiers hold out a fixed part of the ids, so that their scores can be judged
on documents they have not learned from.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash_dedup,
    toxicity,
    unigram_pieces,
)
from logsignal.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_FINGERPRINT_BITS = 2
LEAST_COSINE = 0.98
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id, written in decimal, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder named by TOKENIZER_DIR, which every executor must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is held out from learning."""
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality.score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within two bits."""
    return simhash_dedup.near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_FINGERPRINT_BITS
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of at least 0.98 and group them."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), LEAST_COSINE)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the secrets of every document, with counts and a digest of those of the three basic kinds."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = tuple(rule.kind for rule in secret_scan.BASE_RULES)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(secret_scan.listed(F.col("spans"), kinds), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every document whose normalised text occurs under a smaller id."""
    return exact_dedup.mark_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a third of the ids is held out from learning."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit(docs, labels, toxicity.count_trigrams(docs))
    scores = docs.select("doc_id", toxicity.score_texts(model, F.col("text")).alias("score"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the known licence that each document is, and those that its lines put it under."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"), license_scan.known_licenses(spark))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces and check that they decode to its text."""
    return unigram_pieces.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the lines of every document that repeat an earlier line, exactly or within two edits."""
    return line_dedup.repeated_lines(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name every document's language; a quarter of the ids is held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(model, F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
