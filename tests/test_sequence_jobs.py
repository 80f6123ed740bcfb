from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logsignal.operators import model_store
from logsignal.operators import sequences as seq
from logsignal.plans import sequence_jobs as sj
from tests.conftest import assert_same, duck, duck_rows, spark_rows

SCHEMA = "key string, token array<string>"


def test_small_case_model_and_scores(spark):
    train = spark.createDataFrame(
        [("s1", ["a", "b", "c"]), ("s2", ["a", "b", "a", "c"]), ("s3", ["a"])], SCHEMA
    )
    test = spark.createDataFrame(
        [("t1", ["a", "b", "c"]), ("t2", ["x", "y"]), ("t3", ["a", "b", "z"]), ("t4", ["a"])], SCHEMA
    )
    model = {r["bigram"]: (r["count"], r["ugcount"], r["cp"]) for r in seq.fit_transition_model(train).collect()}
    assert model == {
        "a b": (2, 3, pytest.approx(2 / 3)),
        "a c": (1, 3, pytest.approx(1 / 3)),
        "b a": (1, 2, 0.5),
        "b c": (1, 2, 0.5),
    }
    scores = seq.score_sessions(seq.transition_log_probs(test, seq.fit_transition_model(train)))
    got = {r["key"]: r["score"] for r in scores.collect()}
    assert set(got) == {"t1", "t2", "t3"}
    assert got["t1"] == pytest.approx(0.577350269, abs=1e-9)
    assert got["t2"] == pytest.approx(0.000001, abs=1e-12)
    assert got["t3"] == pytest.approx(0.000816497, abs=1e-9)
    ranked = [r["key"] for r in seq.rank_sessions(scores).orderBy("rank").collect()]
    assert ranked == ["t2", "t3", "t1"]


def test_odd_sequences(spark):
    rows = [
        ("e", []),
        ("n", None),
        ("nulltok", ["a", None, "b", "c"]),
        ("space", ["add to cart", "Add to cart ", "add to cart"]),
        ("dup", ["a", "b"]),
        ("dup", ["b", "a"]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    pairs = seq.session_bigrams(df).collect()
    got = sorted((r["key"], r["pos"], r["unigram"], r["next"]) for r in pairs)
    assert got == sorted(
        [
            ("nulltok", 2, "b", "c"),
            ("space", 0, "add to cart", "Add to cart "),
            ("space", 1, "Add to cart ", "add to cart"),
            ("dup", 0, "a", "b"),
            ("dup", 0, "b", "a"),
        ]
    )
    model = seq.fit_transition_model(df)
    sums = model.groupBy("unigram").agg(F.sum("cp").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0) for r in sums)
    collapsed = {
        r["key"]: r["token"]
        for r in seq.collapse_repeats(
            spark.createDataFrame(
                [("c", ["a", "a", None, None, "b", "B", "b", "b"]), ("n", None), ("e", [])], SCHEMA
            )
        ).collect()
    }
    assert collapsed == {"c": ["a", None, "b", "B", "b"], "n": None, "e": []}


def test_rank_is_partition_independent(spark):
    df = spark.range(0, 500).select(
        F.col("id").cast("string").alias("key"), ((F.col("id") * 7919) % 101 / 100.0).alias("score")
    )
    a = seq.rank_sessions(df.repartition(7))
    b = seq.rank_sessions(df.coalesce(1))
    ra = {r["key"]: r["rank"] for r in a.collect()}
    rb = {r["key"]: r["rank"] for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 501))


@pytest.mark.parametrize(
    "job, sql",
    [
        (sj.session_bigrams, sj.SESSION_BIGRAMS_SQL),
        (sj.bigram_counts, sj.BIGRAM_COUNTS_SQL),
        (sj.prefix_counts, sj.PREFIX_COUNTS_SQL),
        (sj.transition_log_probs, sj.TRANSITION_LOG_PROBS_SQL),
        (sj.session_perplexity, sj.SESSION_PERPLEXITY_SQL),
        (sj.session_evidence, sj.SESSION_EVIDENCE_SQL),
        (sj.scores_by_key_prefix, sj.SCORES_BY_KEY_PREFIX_SQL),
        (sj.collapse_repeats, sj.COLLAPSE_REPEATS_SQL),
        (sj.fit_sequence_model, sj.TRANSITION_MODEL_SQL),
        (sj.incremental_model_update, sj.TRANSITION_MODEL_SQL),
    ],
)
def test_against_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_ranked_scores_against_sql(spark, sf001):
    got = spark_rows(sj.score_sequence_sessions(spark, sf001))
    want = duck_rows(duck(sf001), sj.RANKED_SCORES_SQL)
    assert got == want


def test_scores_with_sequences_order(spark, odd_dir):
    df = sj.scores_with_sequences(spark, odd_dir)
    rows = df.collect()
    want = duck(odd_dir).execute(sj.SCORES_WITH_SEQUENCES_SQL).fetchall()
    assert len(rows) == len(want)
    assert [r["key"] for r in rows] == [w[0] for w in want]


def test_quantiles_within_bound(spark, sf001):
    scores = sorted(r["score"] for r in sj.testing_scores(spark, sf001).collect())
    n = len(scores)
    est = sj.approx_session_score_quantiles(spark, sf001).orderBy("p").collect()
    assert [r["p"] for r in est] == list(sj.QUANTILES)
    prev = -1.0
    for r in est:
        ranks = [i + 1 for i, s in enumerate(scores) if s == r["score"]]
        assert ranks, r
        assert min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1
        assert r["score"] >= prev
        prev = r["score"]


def test_incremental_update_resumes(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = sj.incremental_model_update(spark, sf0001, store=store)
    again = sj.incremental_model_update(spark, sf0001, store=store)
    assert spark_rows(first) == spark_rows(again)
    assert_same(again, duck(sf0001), sj.TRANSITION_MODEL_SQL)


def test_model_save_refuses_overwrite(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    sj.fit_sequence_model(spark, sf0001, model_path=path)
    with pytest.raises(Exception):
        sj.fit_sequence_model(spark, sf0001, model_path=path)


def test_keys_without_a_date_are_merged_too(spark, tmp_path):
    rows = [("u1-20250225", ["a", "b"]), ("u2-", ["a", "b", "c"]), ("", ["a", "c"]), (None, ["a", "c"])]
    training = spark.createDataFrame(rows, "key string, token array<string>")
    for _ in range(2):
        model = model_store.update_model(spark, training, f"{tmp_path}/store")
        assert spark_rows(model) == spark_rows(seq.fit_transition_model(training))
