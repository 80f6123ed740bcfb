"""Sequence-model jobs over the ``token_sessions`` table.

``token_sessions`` holds ``key`` (``user-yyyymmdd``, not unique), an ordered
``token`` array and ``dataset`` (``training`` or ``testing``). The training
rows fit the transition model; the testing rows are scored against it.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import sequences as seq
from logsignal.operators.model_store import update_model
from logsignal.runtime import save_table, work_path
from logsignal.sources.sinks import read_model, write_model, write_ranked_scores
from logsignal.sources.tables import read_table

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def sessions(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "token_sessions").select("key", "token", "dataset")
    return df if dataset is None else df.where(F.col("dataset") == dataset)


def fitted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq.fit_transition_model(sessions(spark, tables_dir, "training"))


def testing_log_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq.transition_log_probs(sessions(spark, tables_dir, "testing"), fitted_model(spark, tables_dir))


def testing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq.score_sessions(testing_log_probs(spark, tables_dir))


def session_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacent token pair of every session row, both datasets, repeats kept."""
    return seq.session_bigrams(sessions(spark, tables_dir), keep=("key", "dataset"))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token pair in the training rows."""
    return seq.bigram_counts(sessions(spark, tables_dir, "training"))


def prefix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training pair totals by first token."""
    return seq.prefix_counts(seq.bigram_counts(sessions(spark, tables_dir, "training")))


def fit_sequence_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the model on the training rows, save it as Parquet and return the saved copy.

    The save refuses to overwrite an existing path.
    """
    path = model_path or work_path(spark, "transition-model")
    write_model(fitted_model(spark, tables_dir), path)
    return read_model(spark, path)


def transition_log_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every testing pair with its model probability (floor for unseen) and its log2."""
    return testing_log_probs(spark, tables_dir)


def score_sequence_sessions(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, scores_path: str | None = None
) -> DataFrame:
    """Score testing keys against the saved model; write ``[key,score]`` lines; rank them.

    The model is read back from Parquet (fitted and saved first when no path is
    given), the scores are written as ascending text lines in at most 10 files,
    and the returned rows carry the rank, 1 being the most anomalous.
    """
    if model_path is None:
        model_path = work_path(spark, "transition-model")
        write_model(fitted_model(spark, tables_dir), model_path)
    model = read_model(spark, model_path)
    scores = save_table(seq.score_sessions(seq.transition_log_probs(sessions(spark, tables_dir, "testing"), model)), "scores")
    write_ranked_scores(scores, scores_path or work_path(spark, "session-scores"))
    return seq.rank_sessions(scores).select("key", "score", "rank")


def session_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``2 ** -mean(log2 cp)`` per testing key: the reciprocal of the score."""
    return seq.session_perplexity(testing_log_probs(spark, tables_dir))


def session_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per testing key, the sorted (pos, bigram, cp) pairs behind its score."""
    return seq.session_evidence(testing_log_probs(spark, tables_dir))


def scores_by_key_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores attached to every testing pair of the same user (key prefix), many to many."""
    log_probs = testing_log_probs(spark, tables_dir)
    return seq.scores_by_key_prefix(seq.score_sessions(log_probs), log_probs)


def scores_with_sequences(spark: SparkSession, tables_dir: str, evidence: bool = False) -> DataFrame:
    """Each scored testing key next to its stored token arrays, lowest score first, if asked with its evidence."""
    log_probs = testing_log_probs(spark, tables_dir)
    pairs = seq.session_evidence(log_probs) if evidence else None
    return seq.scores_with_sequences(seq.score_sessions(log_probs), sessions(spark, tables_dir, "testing"), pairs)


def evaluate_sequence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the model tells real testing sessions from the same sessions in reverse order."""
    real = sessions(spark, tables_dir, "testing")
    model = save_table(fitted_model(spark, tables_dir), "transition-model")
    score = lambda rows: seq.score_sessions(seq.transition_log_probs(rows, model))
    return seq.separation(score(real), score(real.withColumn("token", F.reverse("token"))))


def collapse_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session row with runs of equal adjacent tokens reduced to one."""
    return seq.collapse_repeats(sessions(spark, tables_dir)).select("key", "dataset", "token")


def incremental_model_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the training rows day by day into stored pair counts; return the model."""
    training = sessions(spark, tables_dir, "training").select("key", "token")
    return update_model(spark, training, store or work_path(spark, "pair-count-store"))


def approx_session_score_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 1000
) -> DataFrame:
    """Score quantiles from a mergeable sketch (rank error about ``1 / accuracy``), no sort."""
    scores = testing_scores(spark, tables_dir)
    probs = F.array(*[F.lit(p) for p in quantiles])
    est = scores.agg(F.percentile_approx("score", probs, accuracy).alias("q"))
    return est.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("score"))))


# --- DuckDB statements of the same results -------------------------------------------

PAIRS_CTE = """
idx AS (
  SELECT key, dataset, token, unnest(range(0, len(token) - 1)) AS pos FROM token_sessions
),
pairs AS (
  SELECT key, dataset, pos::BIGINT AS pos, token[pos + 1] AS unigram, token[pos + 2] AS next
  FROM idx WHERE token[pos + 1] IS NOT NULL AND token[pos + 2] IS NOT NULL
),
counts AS (
  SELECT unigram, next, count(*)::BIGINT AS count FROM pairs WHERE dataset = 'training' GROUP BY ALL
),
model AS (
  SELECT unigram || ' ' || next AS bigram, unigram, next, count,
         (sum(count) OVER (PARTITION BY unigram))::BIGINT AS ugcount,
         count / sum(count) OVER (PARTITION BY unigram) AS cp
  FROM counts
),
probs AS (
  SELECT p.key, p.pos, p.unigram, p.next, coalesce(m.cp, 0.000001) AS cp, log2(coalesce(m.cp, 0.000001)) AS logp
  FROM pairs p LEFT JOIN model m ON p.unigram = m.unigram AND p.next = m.next
  WHERE p.dataset = 'testing'
),
scores AS (
  SELECT key, pow(2, avg(logp)) AS score FROM probs GROUP BY key
)
"""

SESSION_BIGRAMS_SQL = f"""WITH {PAIRS_CTE}
SELECT key, dataset, pos, unigram, next, unigram || ' ' || next AS bigram FROM pairs"""

BIGRAM_COUNTS_SQL = f"""WITH {PAIRS_CTE}
SELECT unigram, next, unigram || ' ' || next AS bigram, count FROM counts"""

PREFIX_COUNTS_SQL = f"""WITH {PAIRS_CTE}
SELECT unigram, sum(count)::BIGINT AS ugcount FROM counts GROUP BY unigram"""

TRANSITION_MODEL_SQL = f"""WITH {PAIRS_CTE}
SELECT bigram, unigram, next, count, ugcount, cp FROM model"""

TRANSITION_LOG_PROBS_SQL = f"""WITH {PAIRS_CTE}
SELECT key, pos, unigram, next, cp, logp FROM probs"""

RANKED_SCORES_SQL = f"""WITH {PAIRS_CTE}
SELECT key, score, row_number() OVER (ORDER BY round(score, 9), key)::BIGINT AS rank FROM scores"""

SESSION_PERPLEXITY_SQL = f"""WITH {PAIRS_CTE}
SELECT key, pow(2, -avg(logp)) AS perplexity FROM probs GROUP BY key"""

SESSION_EVIDENCE_SQL = f"""WITH {PAIRS_CTE}
SELECT key, count(*)::BIGINT AS n_pairs,
       list({{'pos': pos, 'bigram': unigram || ' ' || next, 'cp': cp}}
            ORDER BY pos, unigram || ' ' || next, cp) AS evidence
FROM probs GROUP BY key"""

SCORES_BY_KEY_PREFIX_SQL = f"""WITH {PAIRS_CTE}
SELECT split_part(s.key, '-', 1) AS prefix, s.key, s.score, p.key AS pair_key,
       p.unigram || ' ' || p.next AS bigram, p.cp
FROM scores s JOIN probs p ON split_part(s.key, '-', 1) = split_part(p.key, '-', 1)"""

SCORES_WITH_SEQUENCES_SQL = f"""WITH {PAIRS_CTE}
SELECT s.key, s.score, t.token FROM scores s JOIN token_sessions t
  ON s.key = t.key AND t.dataset = 'testing'
ORDER BY round(s.score, 9), s.key"""

COLLAPSE_REPEATS_SQL = """
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rid, key, dataset, token FROM token_sessions),
e AS (SELECT rid, unnest(token) AS t, unnest(range(1, len(token) + 1)) AS i FROM r),
f AS (SELECT rid, t, i, lag(t) OVER (PARTITION BY rid ORDER BY i) AS p FROM e),
c AS (SELECT rid, list(t ORDER BY i) AS token FROM f WHERE i = 1 OR t IS DISTINCT FROM p GROUP BY rid)
SELECT r.key, r.dataset,
  CASE WHEN r.token IS NULL THEN NULL WHEN len(r.token) = 0 THEN []::VARCHAR[] ELSE c.token END AS token
FROM r LEFT JOIN c USING (rid)"""
