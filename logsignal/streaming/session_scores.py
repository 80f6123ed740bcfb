"""Score page sessions while their events stream in.

The transition model is fit beforehand on the training sessions and saved.
The stream keeps, per session, the set of its hits (a set, so repeated
deliveries count once); whenever a session changes, its pages are ordered by
(ts, hit_id) and its score is recomputed against the saved model and appended
to the update log. The latest score per session is the result, equal to the
batch job's whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import page_sessions as ps
from logsignal.operators import sequences as seq
from logsignal.plans.page_jobs import SPLIT_AT
from logsignal.sources.tables import read_table, table_path
from logsignal.streaming.common import (
    append_updates,
    latest_rows,
    run_until_caught_up,
    saved_once,
    state_folder,
    stream_folder,
)


def score_changed_sessions(model: DataFrame, split_at: str = SPLIT_AT):
    """The per-batch step: rebuild each changed session and score it if it is a testing one.

    A late hit can move a session's start before ``split_at``. Such a session
    gets a row with a null score, which withdraws the one it had.
    """

    def prepare(changed: DataFrame) -> DataFrame:
        ordered = changed.select("key", F.array_sort("hits").alias("_h"))
        testing = F.col("_h")[0]["ts"] >= F.to_timestamp_ntz(F.lit(split_at))
        sessions = ordered.where(testing).select("key", F.transform("_h", lambda h: h["page"]).alias("token"))
        withdrawn = ordered.where(~testing).select("key", F.lit(None).cast("double").alias("score"))
        scores = seq.score_sessions(seq.transition_log_probs(sessions, model))
        return scores.select("key", "score").unionByName(withdrawn)

    return prepare


def stream_scores(
    spark: SparkSession, source: str, model: DataFrame, base: str, max_files: int | None = None
) -> DataFrame:
    schema = spark.read.parquet(source).schema
    hits = stream_folder(spark, source, schema, max_files).where(
        F.col("session_key").isNotNull() & F.col("page").isNotNull()
    )
    per_session = hits.groupBy(F.col("session_key").alias("key")).agg(
        F.collect_set(F.struct("ts", "hit_id", "page")).alias("hits")
    )
    writer = per_session.writeStream.outputMode("update").foreachBatch(
        append_updates(f"{base}/updates", score_changed_sessions(model))
    )
    run_until_caught_up(writer, f"{base}/checkpoint")
    return latest_rows(spark, f"{base}/updates", ["key"], "key string, score double").where("score is not null")


def stream_session_scores(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Fit the model on training sessions, then score testing sessions from the event stream."""
    base = state_folder(spark, "stream-session-scores", state)
    sessions = ps.sessionize(read_table(spark, tables_dir, "page_hits"), SPLIT_AT)
    model = seq.fit_transition_model(sessions.where(F.col("dataset") == "training"))
    return stream_scores(spark, table_path(tables_dir, "page_hits"), saved_once(model, f"{base}/model"), base).select("key", "score")
