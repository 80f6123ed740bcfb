from __future__ import annotations

import itertools
import random

import pytest
import xxhash
from helpers import SCHEMA, components, documents, prose, with_odd_rows
from pyspark.sql import functions as F

from logsignal.llm import simhash_dedup


def plain_fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force_on_odd_rows(spark):
    long = prose(1, 4000)
    texts = [long, long.replace("ta", "Ta", 1), long + " more", prose(2, 300), "Short", "short", "two words", *[prose(k, 40) for k in range(20)]]
    docs = with_odd_rows(spark, texts)
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    at = components(range(len(rows)), [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if (rows[i][1] ^ rows[j][1]).bit_count() <= 2])
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[at[i]] = min(smallest.get(at[i], doc_id), doc_id)
    want = sorted(((d, f"{f:016x}", smallest.get(at[i])) for i, (d, f) in enumerate(rows)), key=repr)
    got = sorted((tuple(r) for r in simhash_dedup.near_duplicate_groups(docs).collect()), key=repr)
    assert got == want
    stay = simhash_dedup.one_per_group(docs)
    assert stay.columns == docs.columns
    assert {r["doc_id"] for r in stay.collect()} == {None, *smallest.values()}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_anchors_miss_no_link(spark, max_bits):
    r = random.Random(max_bits)
    base = [r.getrandbits(64) for _ in range(30)]
    near = [b ^ sum(1 << k for k in r.sample(range(64), r.randint(1, max_bits + 2))) for b in base for _ in range(6)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in base + near})
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits)
    want = {(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert {tuple(x) for x in links.collect()} == want


def test_replicated_fingerprints_are_not_broadcast(spark, capsys):
    simhash_dedup.fingerprint_links(spark.range(100).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash_dedup.near_duplicate_groups(documents(spark, [prose(k, 20) for k in range(4)])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_texts_longer_than_a_hash_block(monkeypatch):
    text = prose(3, 500)
    whole = simhash_dedup.fingerprint(text)
    monkeypatch.setattr(simhash_dedup, "HASH_BLOCK", 7)
    assert simhash_dedup.fingerprint(text) == whole == plain_fingerprint(text)


def test_empty_table(spark):
    assert simhash_dedup.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_hash_equals_the_built_in_one(spark):
    text = "one two three"
    built_in = documents(spark, [text]).select(F.xxhash64("text")).first()[0]
    assert built_in % (1 << 64) == xxhash.xxh64_intdigest(text.encode(), 42)
