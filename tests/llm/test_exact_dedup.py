from __future__ import annotations

import hashlib
import re

import numpy as np
from helpers import SCHEMA, documents, prose, with_odd_rows

from logsignal.llm import exact_dedup


def expected(rows):
    norm = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in enumerate(t for _, t in rows)}
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in norm if norm[j] == norm[i]]
        keep = min((x for x in ids if x is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(norm[i].encode()).hexdigest()))
    return sorted(out, key=repr)


def test_marks_match_brute_force_on_odd_rows(spark):
    texts = [prose(k % 7, 8) for k in range(30)] + ["a  b", "a\tb", "a b ", "é b"]
    docs = with_odd_rows(spark, texts)
    got = sorted((tuple(r) for r in exact_dedup.mark_duplicates(docs).collect()), key=repr)
    assert got == expected([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(docs).collect() == []
    assert exact_dedup.drop_duplicates(docs).collect() == []


def test_drop_duplicates_leaves_one_row_of_each_text_with_all_columns(spark):
    docs = with_odd_rows(spark, ["same text", "same  text", "other"])
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], (r["text"] or "")[:9]) for r in left.collect()) == [(1, "same text"), (3, "other"), (4, ""), (6, " \n\t "), (7, "very long")]


def test_one_row_stays_of_equal_texts_under_one_id(spark):
    rows = [(5, "a b", "x", 0, None), (5, "a  b", "x", 0, None), (5, "a c", "x", 0, None), (6, "a\tb", "x", 0, None)]
    left = exact_dedup.drop_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], " ".join(r["text"].split())) for r in left) == [(5, "a b"), (5, "a c")]


def test_perfect_hash_fills_every_slot_once():
    words = np.frombuffer(b"".join(hashlib.sha256(str(k).encode()).digest() for k in range(5000)), "<u8").reshape(-1, 4)
    sizes, bits = exact_dedup.perfect_hash(words)
    assert sorted(exact_dedup.slots(words, sizes, bits)) == list(range(5000))


def test_index_answers_members_only(spark):
    old = exact_dedup.digest_groups(exact_dedup.text_digests(documents(spark, [f"text {k % 50}" for k in range(90)])))
    new = exact_dedup.digest_groups(exact_dedup.text_digests(documents(spark, [f"text {k}" for k in range(40, 60)], 1000)))
    found = exact_dedup.probe_index(exact_dedup.build_index(old, 3), new, 3).collect()
    assert sorted((r["keep_id"], r["group_size"]) for r in found) == [(k + 1, 1) for k in range(40, 50)]
