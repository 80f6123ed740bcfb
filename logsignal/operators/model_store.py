"""Incremental maintenance of the transition model's pair counts.

Training sequences arrive in daily batches. Instead of refitting on all history,
each day's pair counts are merged into stored counts, and the model's
probabilities are recomputed from them.

Layout under the store folder::

    counts/<id>/          pair counts (unigram, next, count) after some merge
    merged/<batch>-<id>/  one row (batch, version, counts): the merge record

A merge reads the newest version named in ``merged/``, adds the batch with a
full outer join, writes a new counts folder and only then records the batch.
Stopping at any point and merging again gives the same counts: a recorded batch
is skipped, and an unrecorded one is merged again from the same recorded
version (an unrecorded counts folder is simply never read). Nothing is ever
overwritten. Each day's counts are aggregated before the join, so a merge
touches one row per distinct pair, not the raw sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.arrays import adjacent_pairs
from logsignal.operators.sequences import model_from_counts
from logsignal.runtime import read_if_present

UNDATED = "undated"
RECORD_SCHEMA = "batch string, version int, counts string"
STAGED_SCHEMA = "unigram string, next string, count bigint, batch string"


def batch_of_key(key: F.Column) -> F.Column:
    """The date after the last hyphen of a ``user-yyyymmdd`` key; keys without one share the batch ``undated``."""
    date = F.substring_index(key, "-", -1)
    return F.when(date != "", date).otherwise(UNDATED)


def merge_log(spark: SparkSession, store: str) -> dict[str, tuple[int, str]]:
    """Recorded merges: batch -> (version, counts path). One row per batch."""
    rows = read_if_present(spark, f"{store}/merged", RECORD_SCHEMA).collect()
    return {r["batch"]: (int(r["version"]), r["counts"]) for r in rows}


def latest_counts(spark: SparkSession, store: str) -> DataFrame | None:
    log = merge_log(spark, store)
    if not log:
        return None
    _, path = max(log.values())
    return spark.read.parquet(path)


def merge_batch(
    spark: SparkSession,
    store: str,
    batch: str,
    batch_counts: DataFrame,
    log: dict[str, tuple[int, str]] | None = None,
) -> int:
    """Merge one batch's (unigram, next, count) rows; returns the resulting version.

    ``log`` is the merge log already read by the caller; it is updated in place.
    """
    if log is None:
        log = merge_log(spark, store)
    if batch in log:
        return log[batch][0]
    version, current_path = max(log.values(), default=(0, None))
    new = batch_counts.select("unigram", "next", F.col("count").cast("long").alias("count"))
    if current_path:
        old = spark.read.parquet(current_path).withColumnRenamed("count", "old")
        new = old.join(new, ["unigram", "next"], "full_outer").select(
            "unigram",
            "next",
            (F.coalesce(F.col("old"), F.lit(0)) + F.coalesce(F.col("count"), F.lit(0))).alias("count"),
        )
    counts_path = f"{store}/counts/{uuid.uuid4().hex}"
    new.write.mode("errorifexists").parquet(counts_path)
    record = spark.createDataFrame([(batch, version + 1, counts_path)], RECORD_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{store}/merged/{batch}-{uuid.uuid4().hex}")
    log[batch] = (version + 1, counts_path)
    return version + 1


def daily_pair_counts(training: DataFrame) -> DataFrame:
    """batch, unigram, next, count: every day's pair counts in one aggregation."""
    pairs = training.select(
        batch_of_key(F.col("key")).alias("batch"), F.inline(adjacent_pairs(F.col("token")))
    )
    return pairs.groupBy("batch", "unigram", "next").agg(F.count(F.lit(1)).alias("count"))


def update_model(spark: SparkSession, training: DataFrame, store: str) -> DataFrame:
    """Merge every daily batch of ``training`` (key, token), oldest first; return the model.

    The raw sequences are scanned once: all daily counts are staged together,
    partitioned by batch, and each merge reads only its own partition.
    """
    staged_path = f"{store}/staged/{uuid.uuid4().hex}"
    daily_pair_counts(training).write.partitionBy("batch").parquet(staged_path)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_path)
    batches = sorted(r["batch"] for r in staged.select("batch").distinct().collect())
    log = merge_log(spark, store)
    for b in batches:
        merge_batch(spark, store, b, staged.where(F.col("batch") == b).drop("batch"), log)
    counts = latest_counts(spark, store)
    if counts is None:
        counts = spark.createDataFrame([], "unigram string, next string, count bigint")
    return model_from_counts(counts)
