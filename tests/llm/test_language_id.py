from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsignal.llm import language_id

SCHEMA = "doc_id long, text string, lang string, found string, score string"
SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ne", "ka"],
    "bb": ["schu", "ber", "gen", "ne", "ich"],
    "cc": ["ção", "os", "ar", "mo", "que"],
    "dd": ["ый", "ка", "то", "не", "про"],
    "ee": ["ti", "ich", "os", "eau", "oix"],
}


def made_up(lang: str, words: int, r: random.Random) -> str:
    """Text in an invented language."""
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    r = random.Random(1)
    rows = [(k, made_up(lang, 60, r), lang, "x", "y") for k in range(20) for lang in SYLLABLES]
    rows += [(900, None, "aa", "", ""), (901, "", "bb", "", ""), (902, "ka ka", None, "", "")]
    return language_id.fit(spark.createDataFrame(rows, SCHEMA))


def test_unseen_texts_are_recognised(spark, model):
    r = random.Random(2)
    rows = [(k, made_up(lang, r.randint(8, 40), r).upper() + " 123 &!", lang, "", "") for k in range(40) for lang in SYLLABLES]
    got = spark.createDataFrame(rows, SCHEMA).select("lang", language_id.identify(model, F.col("text")).alias("f")).collect()
    assert np.mean([q["lang"] == q["f"]["lang"] for q in got]) > 0.97
    assert all(0 <= q["f"]["score"] <= 1 for q in got)


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 34 !?", "ka", made_up("dd", 50_000, random.Random(3))]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    got = docs.select("doc_id", language_id.identify(model, F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [tuple(q["f"]) for q in got[:4]] == [("und", 0.0, True)] * 4
    assert got[4]["f"]["lang"] == "aa" and got[5]["f"]["lang"] == "dd"


def test_texts_in_two_languages_are_ambiguous(model):
    one, other = (made_up(lang, 3000, random.Random(4)) for lang in ("aa", "dd"))
    shares = [model.probabilities(language_id.ngram_buckets(one[:n] + " " + other[: 4000 - n])) for n in range(0, 4001, 250)]
    assert min(map(max, shares)) < language_id.CLEAR
    assert shares[0].argmax() == 3 and shares[-1].argmax() == 0 and min(shares[0].max(), shares[-1].max()) > language_id.CLEAR


def test_one_language_or_none(spark):
    docs = spark.createDataFrame([(1, "ka ti", "aa", "", ""), (2, "mo", None, "", "")], SCHEMA)
    only = language_id.fit(docs)
    assert [tuple(r[0]) for r in docs.select(language_id.identify(only, F.col("text"))).collect()] == [("aa", 1.0, False)] * 2
    nothing = language_id.fit(docs.where("doc_id = 2"))
    assert [tuple(r[0]) for r in docs.select(language_id.identify(nothing, F.col("text"))).collect()] == [("und", 0.0, True)] * 2


@pytest.mark.parametrize("n", [2, 4, 7, 30, 180])
def test_codewords_correct_errors(n):
    code = language_id.codewords(n)
    assert (np.abs(code.sum(axis=0)) < n).all()
    apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= code.shape[1] // 4
    if 4 <= n <= 7:
        r = np.random.default_rng(0)
        for k in range(n):
            read = code[k].copy()
            read[r.choice(len(read), (min(apart) - 1) // 2, replace=False)] *= -1
            assert (code @ read).argmax() == k
