from __future__ import annotations

import hashlib

import numpy as np
from helpers import SCHEMA, with_odd_rows
from hypothesis import given, settings
from hypothesis import strategies as st

from logsignal.llm import period_runs


def brute_force(words, least=12):
    """Runs by comparing the words with themselves at every lag; of equal stretches the smallest period counts."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(len(words) - lag + 1):
            if end == len(words) - lag or words[end] != words[end + lag]:
                if end - start + lag >= max(least, 2 * lag):
                    found.setdefault((start, end - start + lag), lag)
                start = end + 1
    return [[s, n, p] for (s, n), p in sorted(found.items(), key=lambda r: (r[0][0], r[1]))]


word = st.integers(0, 3)
repeated = st.tuples(st.lists(word, min_size=1, max_size=90), st.integers(1, 6)).map(lambda r: r[0] * r[1])
few_words_long = st.tuples(st.lists(word, min_size=1, max_size=4), st.integers(8, 60), st.integers(1, 3), word).map(lambda r: (r[0] * r[1] + [r[3]]) * r[2])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.lists(word, max_size=30), repeated, few_words_long), max_size=5))
def test_runs_match_brute_force(parts):
    words = [w for part in parts for w in part]
    assert period_runs.find_runs(np.array(words, np.int64)).tolist() == brute_force(words)


def test_a_long_text_of_one_word_and_long_periods():
    assert period_runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    r = np.random.default_rng(3)
    period = r.integers(0, 10_000, 5_000)
    words = np.concatenate([r.integers(20_000, 30_000, 777), period, period, period[:1234], [-1]])
    assert period_runs.find_runs(words).tolist() == [[777, 11_234, 5_000]]


def test_documents(spark):
    pair = "again and and " * 8
    texts = ["one two three", f"start {pair} end", " ".join(map(str, range(50))), ("a b c d e\n" * 3 + "x ") * 2]
    docs = with_odd_rows(spark, texts)
    got = [(r["doc_id"], [tuple(q) for q in r["runs"]], r["collapsed"]) for r in period_runs.collapse_runs(docs).collect()]
    want = []
    for d in docs.collect():
        words = period_runs.WORD.findall(d["text"] or "")
        runs = [(0, 120_000, 6)] if len(words) == 120_000 else [tuple(r) for r in brute_force(words)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((d["doc_id"], runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert (2, [(1, 16, 2)], "start again and and end") in got


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b c " * 4 + "z " + "x y " * 7, "n", 0, "")], SCHEMA)
    row = period_runs.run_report(docs).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(row) == (1, 2, 13, 14, 2, 7000, sha("0,12,3\n13,14,2\n"), sha("a b c z x y"))
    nothing = period_runs.run_report(spark.createDataFrame([(2, None, "n", 0, "")], SCHEMA)).first()
    assert tuple(nothing) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert period_runs.run_report(spark.createDataFrame([], SCHEMA)).collect() == []
