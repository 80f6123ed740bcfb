from __future__ import annotations

import itertools

import numpy as np
from helpers import components

from logsignal.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, v string, component long"


def test_groups_match_brute_force(spark, monkeypatch):
    r = np.random.default_rng(7)
    x = r.normal(size=(60, 16))
    x = np.concatenate([x, x[:30] + r.normal(size=(30, 16)) * 0.12, x[0] + r.normal(size=(80, 16)) * 0.05]).astype(np.float32)
    labels = [0 if 90 <= k or k % 30 == 0 else k % 30 % 3 for k in range(len(x))]
    rows = [(k, v.tolist(), labels[k], "x", 1) for k, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [nan] * 16, 0), (1003, [inf] + [1.0] * 15, 0), (1004, [None] * 16, 0), (1005, x[0].tolist(), None), (1006, [], 0)]
    vectors = spark.createDataFrame(rows + [(*o, None, None) for o in odd], SCHEMA)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(len(x)), 2) if labels[a] == labels[b] and u[a] @ u[b] >= 0.98]
    at = components([*range(len(x)), *(o[0] for o in odd)], links)
    n = {k: sum(k in link for link in links) for k in at}
    for block, exact in ((1024, True), (20, True), (20, False)):  # all in one cell, and large components over several
        monkeypatch.setattr(embedding_dedup.link_counts, "__defaults__", (block,))
        got = {q["vec_id"]: (q["n_links"], q["component_id"], q["kept"]) for q in embedding_dedup.near_duplicates(vectors, exact=exact).collect()}
        assert got == {k: (n[k], at[k], at[k] == k) for k in at}


def test_no_link_is_missed_in_a_tight_label(spark):
    r = np.random.default_rng(11)
    x = np.ones(64) / 8 + r.normal(size=(4000, 64)) * 0.022  # typical cosine 0.97
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.985
    np.fill_diagonal(near, False)
    vectors = spark.createDataFrame([(k, v.tolist(), 0, "x", 1) for k, v in enumerate(x)], SCHEMA.replace("float", "double"))
    got = {q["vec_id"]: (q["n_links"], q["component_id"]) for q in embedding_dedup.near_duplicates(vectors, 0.985, exact=True).collect()}
    at = components(range(len(x)), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    assert near.any() and got == {k: (near[k].sum(), at[k]) for k in at}


def test_sorted_passes_find_nearly_all_pairs(spark):
    """Labels whose vectors have a typical cosine of 0, 0.8 and 0.9, far larger than the window."""
    r = np.random.default_rng(13)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rows, pairs = [], 200
    for label, typical in enumerate((0.0, 0.8, 0.9)):
        x = unit(np.sqrt(typical) * unit(r.normal(size=64)) + np.sqrt(1 - typical) * r.normal(size=(6000, 64)) / 8)
        aside = r.normal(size=(pairs, 64))
        aside = unit(aside - (aside * x[:pairs]).sum(axis=1, keepdims=True) * x[:pairs])
        x[pairs : 2 * pairs] = 0.983 * x[:pairs] + np.sqrt(1 - 0.983**2) * aside
        rows += [(10_000 * label + k, v.tolist(), label, "x", 1) for k, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    got = {q["vec_id"]: q for q in embedding_dedup.near_duplicates(vectors, window=128).collect()}
    for label in range(3):
        found = [got[10_000 * label + pairs + k]["component_id"] == 10_000 * label + k for k in range(pairs)]
        assert np.mean(found) >= 0.9
    exact = {q["vec_id"]: q["n_links"] for q in embedding_dedup.near_duplicates(vectors, exact=True).collect()}
    assert all(q["n_links"] <= exact[i] for i, q in got.items())


def test_copies_count_as_links_and_the_smallest_vector_of_an_id_is_used(spark):
    a, b = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(k, a, 0, None, None) for k in range(5, 3005)] + [(1, [1.0, 0.0, 0.11], 0, None, None), (2, b, 0, None, None), (2, a, 0, None, None)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(q["n_links"], q["component_id"]) for q in got if q["vec_id"] != 2} == {(3000, 1)}
    assert {(q["n_links"], q["component_id"]) for q in got if q["vec_id"] == 2} == {(0, 2)}


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
