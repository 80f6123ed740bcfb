"""First-order transition model over token sequences, and session scoring.

With ``c(a, b)`` the number of times token ``b`` directly follows ``a`` in the
training sequences, the model is ``cp(a, b) = c(a, b) / sum_x c(a, x)``. A test
session's score is the geometric mean of ``cp`` over its adjacent pairs, an
unseen pair counting as a small floor probability; a low score is anomalous.

Inputs are DataFrames with a ``key`` column and an ordered ``token`` array.
Counting happens per pair with partial aggregation before the shuffle, the
per-token totals reuse the pair counts, and the model-to-session lookup is an
equi-join on ``(unigram, next)`` that adaptive execution may turn into a
broadcast once it has measured the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.arrays import adjacent_pairs, bigram_text, collapse_runs
from logsignal.operators.ranking import number_rows

UNSEEN_FLOOR = 0.000001


def session_bigrams(seqs: DataFrame, keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """One row per adjacent token pair, repeats kept: ``keep``, pos, unigram, next, bigram."""
    pairs = seqs.select(*keep, F.inline(adjacent_pairs(F.col("token"))))
    return pairs.withColumn("bigram", bigram_text(F.col("unigram"), F.col("next")))


def bigram_counts(seqs: DataFrame) -> DataFrame:
    """Occurrences of each pair (not sessions): unigram, next, bigram, count."""
    pairs = seqs.select(F.inline(adjacent_pairs(F.col("token"))))
    counts = pairs.groupBy("unigram", "next").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "unigram", "next", bigram_text(F.col("unigram"), F.col("next")).alias("bigram"), "count"
    )


def prefix_counts(counts: DataFrame) -> DataFrame:
    """Pair totals by first token: the denominators of the model."""
    return counts.groupBy("unigram").agg(F.sum("count").cast("long").alias("ugcount"))


def fit_transition_model(seqs: DataFrame) -> DataFrame:
    """bigram, unigram, next, count, ugcount and the unsmoothed cp."""
    counts = bigram_counts(seqs)
    return model_from_counts(counts)


def model_from_counts(counts: DataFrame) -> DataFrame:
    """Turn stored pair counts (unigram, next, count) into the model rows."""
    ug = F.sum("count").over(Window.partitionBy("unigram")).cast("long")
    return counts.select(
        bigram_text(F.col("unigram"), F.col("next")).alias("bigram"),
        "unigram",
        "next",
        F.col("count").cast("long").alias("count"),
        ug.alias("ugcount"),
    ).withColumn("cp", F.col("count").cast("double") / F.col("ugcount"))


def transition_log_probs(
    seqs: DataFrame, model: DataFrame, floor: float = UNSEEN_FLOOR, keep: tuple[str, ...] = ("key",)
) -> DataFrame:
    """Every test pair with its model probability (``floor`` if unseen) and log2."""
    pairs = seqs.select(*keep, F.inline(adjacent_pairs(F.col("token"))))
    lookup = model.select("unigram", "next", F.col("cp").alias("_cp"))
    joined = pairs.join(lookup, ["unigram", "next"], "left")
    cp = F.coalesce(F.col("_cp"), F.lit(floor))
    return joined.select(*keep, "pos", "unigram", "next", cp.alias("cp"), F.log2(cp).alias("logp"))


def score_sessions(log_probs: DataFrame, key: str = "key") -> DataFrame:
    """Geometric mean of the pair probabilities per key: key, score."""
    return log_probs.groupBy(key).agg(F.pow(F.lit(2.0), F.avg("logp")).alias("score"))


def session_perplexity(log_probs: DataFrame, key: str = "key") -> DataFrame:
    """``2 ** -mean(log2 cp)`` per key; higher is more anomalous."""
    return log_probs.groupBy(key).agg(F.pow(F.lit(2.0), -F.avg("logp")).alias("perplexity"))


def score_order(key: str = "key") -> list[Column]:
    """Ranking order (ascending): score rounded to 9 decimals, ties by key."""
    return [F.round(F.col("score"), 9), F.col(key)]


def rank_sessions(scores: DataFrame, key: str = "key") -> DataFrame:
    """Number sessions from 1, most anomalous first, without a one-task sort."""
    return number_rows(scores, score_order(key), name="rank")


def session_evidence(log_probs: DataFrame) -> DataFrame:
    """Per key, the sorted array of (pos, bigram, cp) behind its score."""
    ev = F.struct(
        F.col("pos"), bigram_text(F.col("unigram"), F.col("next")).alias("bigram"), F.col("cp")
    )
    return log_probs.groupBy("key").agg(F.array_sort(F.collect_list(ev)).alias("evidence")).select(
        "key", F.size("evidence").cast("long").alias("n_pairs"), "evidence"
    )


def key_prefix(key: Column) -> Column:
    """Text before the first hyphen, or the whole key."""
    return F.substring_index(key, "-", 1)


def scores_by_key_prefix(scores: DataFrame, log_probs: DataFrame) -> DataFrame:
    """Every (score row, pair row) whose key prefixes match; many to many."""
    s = scores.select(key_prefix(F.col("key")).alias("prefix"), "key", "score")
    p = log_probs.select(
        key_prefix(F.col("key")).alias("prefix"),
        F.col("key").alias("pair_key"),
        bigram_text(F.col("unigram"), F.col("next")).alias("bigram"),
        "cp",
    )
    return s.join(p, "prefix").select("prefix", "key", "score", "pair_key", "bigram", "cp")


def scores_with_sequences(scores: DataFrame, seqs: DataFrame, evidence: DataFrame | None = None) -> DataFrame:
    """Scored keys next to each of their stored token arrays, lowest score first.

    With ``evidence`` (see :func:`session_evidence`) the pairs behind each
    score stand next to them.
    """
    joined = scores.join(seqs.select("key", "token"), "key")
    columns = ["key", "score", "token"]
    if evidence is not None:
        joined, columns = joined.join(evidence.select("key", "evidence"), "key"), [*columns, "evidence"]
    return joined.select(*columns).orderBy(*score_order())


def separation(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """n_keys, mean_real, mean_reversed, auc of two score tables, scores rounded to 9 decimals.

    The area under the curve comes from the ranks of all scores together, equal
    ones sharing their mean rank, so no two scores are ever paired.
    """
    rounded = lambda df, real: df.select("key", F.round("score", 9).alias("score"), F.lit(real).alias("real"))
    both = rounded(positives, 1).unionByName(rounded(negatives, 0))
    ranked = number_rows(both, [F.col("score"), F.col("real"), F.col("key")], name="rank")
    per_score = ranked.groupBy("score").agg(
        F.avg("rank").alias("rank"), F.sum("real").alias("n"), F.count(F.lit(1)).alias("all")
    )
    total = per_score.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_keys"),
        F.sum(F.col("n") * F.col("score")).alias("real"),
        F.sum((F.col("all") - F.col("n")) * F.col("score")).alias("reversed"),
        F.sum(F.col("n") * F.col("rank")).alias("ranks"),
    )
    n = F.nullif(F.col("n_keys"), F.lit(0)).cast("double")
    return total.select(
        "n_keys",
        (F.col("real") / n).alias("mean_real"),
        (F.col("reversed") / n).alias("mean_reversed"),
        ((F.col("ranks") - n * (n + 1) / 2) / (n * n)).alias("auc"),
    )


def collapse_repeats(seqs: DataFrame) -> DataFrame:
    return seqs.withColumn("token", collapse_runs(F.col("token")))
