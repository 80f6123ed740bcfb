from __future__ import annotations

import random

import numpy as np
import pytest
from helpers import SCHEMA, prose, with_odd_rows
from pyspark.sql import functions as F

from logsignal.llm import quality, toxicity

#: Made-up insults, so that the tests hold no real ones.
INSULTS = ["grobnik", "zwurfel", "pladdock", "snorvig"]


def labelled(spark, rows, label):
    docs = spark.createDataFrame([(k, text, None, 0, None) for k, (text, _) in enumerate(rows)], SCHEMA)
    return docs, spark.createDataFrame([(k, y) for k, (_, y) in enumerate(rows)], f"doc_id long, {label} int")


@pytest.fixture(scope="module")
def toxic_corpus():
    """Every fourth text holds one or two of the insults, half of them inflected."""
    r, rows = random.Random(4), []
    for k in range(480):
        words = prose(1000 + k, 40).split()
        if k % 4 == 0:
            for _ in range(r.randint(1, 2)):
                words.insert(r.randrange(40), r.choice(INSULTS) + r.choice(["", "ta"]))
        rows.append((" ".join(words), int(k % 4 == 0)))
    return rows


def test_toxicity_on_held_out_texts(spark, toxic_corpus):
    docs, labels = labelled(spark, toxic_corpus, "toxic")
    model = toxicity.fit(docs, labels.where("doc_id < 320"), toxicity.count_trigrams(docs))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.score_texts(model, F.col("text")).alias("s")).collect()}
    right = [(scores[k] >= 0.7) == bool(toxic_corpus[k][1]) for k in range(320, 480)]
    assert np.mean(right) > 0.97
    # Disguised spellings of a known insult, made up for the test.
    disguised = ["you gr0bn1k there", "you g r o b n i k there", "you grrrobniiik there", "you g.r.o.b.n.i.k there", "calm words only there"]
    odd = with_odd_rows(spark, disguised).select("doc_id", toxicity.score_texts(model, F.col("text")).alias("s")).collect()
    by_id = {r["doc_id"]: r["s"] for r in odd if r["doc_id"]}
    assert all(by_id[k] > 0.7 for k in (1, 2, 3, 4))
    assert all(by_id[k] < 0.5 for k in (5, 6, 7, 8, 9))
    assert len(odd) == 11


def test_doubled_letters_and_symbols_at_the_end_are_undone():
    # Made-up insults and disguises.
    model = toxicity.ToxicityModel({}, {"grobnik": 6.0, "zwass": 6.0, "plat": 6.0, "snorvi-": 6.0}, -3.0, frozenset({"platt"}))
    score = lambda text: model.scores([text], toxicity.Restorer({}), {}, {})[0]
    assert all(score(f"you {t} there") > 0.7 for t in ["grobbnik", "grobniik", "zwa$$", "zwa$$!!", "zwwass", "pla+", "pla+.", "snoorvigs"])
    assert all(score(f"you {t} there") < 0.1 for t in ["platt", "zwas", "zwas!", "pla!", "hello!", "$$$", "tall"])
    assert score("grobnik!") == score("grobnik")


def test_letters_set_apart_are_read_as_a_word():
    # A made-up insult of three letters.
    model = toxicity.ToxicityModel({}, {"zwa": 6.0}, -3.0)
    score = lambda text: model.scores([text], toxicity.Restorer({}), {}, {})[0]
    assert all(score(f"you {t} there") > 0.7 for t in ["zwa", "z w a", "z  w  a", "z   w a"])
    assert all(score(f"you {t} there") < 0.1 for t in ["z w", "a b c", "zw a"])


def test_toxicity_without_labels_or_documents(spark):
    docs, labels = labelled(spark, [("some text", None), ("more text", 7)], "toxic")
    model = toxicity.fit(docs, labels, toxicity.count_trigrams(docs))
    assert [r[0] for r in docs.select(toxicity.score_texts(model, F.col("text"))).collect()] == [0.5, 0.5]
    assert toxicity.count_trigrams(docs.limit(0)) == {}


def test_ordinary_words_are_read_as_they_stand():
    restorer = toxicity.Restorer({})
    assert [restorer.words(t) for t in ["Hello,", "tall", "2024", "(été)", "..."]] == [["hello"], ["tall"], [], ["été"], []]


def junk(k: int) -> str:
    words = prose(k, 60).split()
    return [" ".join(w.upper() + "!!" for w in words), " ".join(w + "###" for w in words), " ".join([words[0]] * 40 + [words[1]] * 20)][k % 3]


def test_quality_on_held_out_texts(spark):
    rows = [(junk(k), 0) if k % 5 == 0 else (". ".join(prose(k, 60).capitalize().split(" ta")), 1) for k in range(400)]
    docs, labels = labelled(spark, rows, "quality")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels.where("doc_id < 250")).collect()}
    assert np.mean([(scores[k] >= 0.3) == bool(rows[k][1]) for k in range(250, 400)]) > 0.97


def test_quality_of_odd_rows_and_tables(spark):
    docs = with_odd_rows(spark, ["a text", "b text"])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")
    scores = quality.score_quality(docs, labels).collect()
    assert len(scores) == 8 and all(0 <= r["score"] <= 1 for r in scores)
    assert quality.score_quality(docs.limit(0), labels).collect() == []
    assert len({r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()}) == 1


def test_discriminant_matches_the_densities():
    r = np.random.default_rng(3)
    x = [r.normal(size=(400, 3)) @ r.normal(size=(3, 3)) + k for k in (0, 1)]
    n = np.array([400.0, 400.0])
    model = quality.fit_moments(n, np.array([a.sum(axis=0) for a in x]), np.array([a.T @ a for a in x]))
    pooled = sum(np.cov(a.T, bias=True) for a in x) / 2
    logs = []
    for a in x:
        c = 0.9 * np.cov(a.T, bias=True) + 0.1 * pooled
        c = 0.99 * c + (0.01 * np.trace(c) / 3 + 1e-9) * np.eye(3)
        d = x[0] - a.mean(axis=0)
        logs.append(-0.5 * np.log(np.linalg.det(c)) - 0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(c), d))
    assert np.allclose(model.scores(x[0]), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30))))
