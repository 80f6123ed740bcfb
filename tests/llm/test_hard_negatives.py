from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsignal.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, v string, score long, block int"


def brute_force(rows, every):
    """Every anchor's positives and their hard negatives by scoring all rows."""
    whole = {}
    for vec_id, v, label, *_ in rows:
        if label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v):
            whole[vec_id] = (label, [math.floor(256 * c) for c in v])
    out = []
    for a in (i for i in whole if i % every == 0):
        label, v = whole[a]
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in whole.items() if len(w) == len(v)}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != a and whole[i][0] == label][:5]:
            fits = [i for i in ranked if whole[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("least_slice, strip, width", [(512, 256, 8192), (40, 7, 16)])
def test_negatives_match_brute_force(spark, monkeypatch, least_slice, strip, width):
    for name, value in (("LEAST_SLICE", least_slice), ("STRIP", strip), ("WIDTH", width)):
        monkeypatch.setattr(hard_negatives, name, value)
    r = np.random.default_rng(5)
    near = r.normal(size=(12, 16))
    x = np.concatenate([r.normal(size=(120, 16)), near.repeat(12, axis=0) + r.normal(size=(144, 16)) * 0.4, np.tile(near[0], (60, 1))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(k, v.tolist(), int(r.integers(0, 3)), "x", 1, 2) for k, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 16, [inf] * 16, [None] + [0.1] * 15, [0.0] * 16, [0.5] * 3, [0.4] * 3, []]
    rows += [(500 + 5 * k, v, 1, None, None, None) for k, v in enumerate(odd)] + [(600, x[0].tolist(), None, "", 0, 0)]
    vectors = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    want = brute_force(rows, 5)
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 0, "", 0, 0), (0, [1.0, 0.0], 0, "", 0, 0)]
    for given in (rows, []):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(given, SCHEMA), F.col("vec_id") >= 0).collect() == []


def test_the_index_leaves_out_dimensions_but_no_pair():
    r = np.random.default_rng(6)
    rows = np.floor(256 * r.normal(size=(400, 32)) * np.linspace(0.01, 0.3, 32)).astype(np.int64)
    anchors = rows[:50]
    exact = anchors @ rows.T
    least = np.full(50, 0.6 * exact.max())
    index = hard_negatives.SliceIndex(rows, float(np.linalg.norm(anchors, axis=1).max()), float(least.min()))
    i, j = index.candidates(anchors, least)
    assert set(zip(*np.nonzero(exact >= least[:, None]))) <= set(zip(i, j))
    assert index.left_out.mean() > 5 and len(i) < exact.size / 4
