"""From raw documents to packed training sequences.

Stages run in order, each on all that the one before kept; every stage's result
is written as Parquet in the session's shared folder and read again, so a lost
executor never costs more than part of one stage. A stage's table is deleted once
the next one is written.

1. toxicity: documents scored as toxic are removed.
2. exact_dedup: of documents with equal text the one with the smallest id stays.
3. simhash_dedup: one document of each group of near copies stays.
4. secrets: secrets in the texts are replaced by their kind.
5. packing: documents are tokenised and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm import corpus_jobs, exact_dedup, packing, secret_scan, simhash_dedup, toxicity
from logsignal.runtime import RoundKeeper
from logsignal.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), toxicity.count_trigrams(docs))
    return docs.where(toxicity.score_texts(model, F.col("text")) < corpus_jobs.TOXIC_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_dedup.one_per_group(docs, corpus_jobs.SHINGLE_WORDS, corpus_jobs.MAX_FINGERPRINT_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, corpus_jobs.tokenizer_file(), corpus_jobs.END_OF_DOCUMENT, corpus_jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    tables = RoundKeeper(held=1)
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir))
    return docs
