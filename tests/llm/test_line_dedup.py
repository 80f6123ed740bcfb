from __future__ import annotations

import itertools
import random
import re

import pytest
from helpers import SCHEMA, components, documents, prose, with_odd_rows
from pyspark.sql import functions as F

from logsignal.llm import line_dedup


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(r, line, times):
    for _ in range(times):
        at = r.randrange(len(line))
        line = r.choice([line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "q" + line[at + 1 :]])
    return line


def test_edit_distance_matches_the_plain_one(spark):
    r = random.Random(1)
    pairs = [(a, changed(r, a, r.randint(0, 4))) for a in ("".join(r.choices("ab", k=r.randint(5, 12))) for _ in range(400))]
    rows = spark.createDataFrame(pairs, "a string, b string")
    got = rows.select("a", "b", *[line_dedup.within_edits(F.col("a"), F.col("b"), k).alias(f"k{k}") for k in (0, 1, 2, 3)]).collect()
    for row in got:
        assert [row[f"k{k}"] for k in (0, 1, 2, 3)] == [edits(row["a"], row["b"]) <= k for k in (0, 1, 2, 3)]


def test_join_misses_no_pair(spark):
    r = random.Random(2)
    lines = sorted({changed(r, base, r.randint(0, 3)) for base in ("".join(r.choices("abc ", k=r.randint(20, 26))) for _ in range(12)) for _ in range(15)})
    got = line_dedup.similar_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()
    want = {(a, b) for a, b in itertools.combinations(range(len(lines)), 2) if edits(lines[a], lines[b]) <= 2}
    assert {tuple(sorted(x)) for x in got} == want
    assert len(got) == len(want)


def test_keys_come_from_methods_that_the_jvm_compiles(spark, capsys):
    lines = spark.range(3).select("id", F.concat(F.lit("é and so on "), "id").alias("line"))
    for side in line_dedup.entries(lines, 2):
        side.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert len(sizes) == 2 and max(sizes) < 8000  # bytes; longer methods are interpreted


def test_keys_do_not_depend_on_bytes_per_character(spark):
    lines = spark.createDataFrame([(1, "abcdefghi"), (2, "abcdefghé")], "id long, line string")
    keys = {i: {r["key"] for r in line_dedup.keyed(lines.where(F.col("id") == i), line_dedup.segment_places(2), 2).collect()} for i in (1, 2)}
    assert len(keys[1] & keys[2]) == 2


@pytest.mark.parametrize("crowd", [1, 8, 64])
def test_groups_match_brute_force(spark, crowd):
    r = random.Random(3)
    bases = ["".join(r.choices("abc ", k=24)) for _ in range(6)]
    lines = sorted({changed(r, r.choice(bases[:2] * 5 + bases), r.randint(0, 3)) for _ in range(160)})
    rows = [(k, line, 1 + 50 * (line in bases)) for k, line in enumerate(lines)]
    got = {q["id"]: q["component"] for q in line_dedup.line_groups(spark.createDataFrame(rows, "id long, line string, seen long"), crowd=crowd).collect()}
    links = [(a, b) for a, b in itertools.combinations(range(len(lines)), 2) if edits(lines[a], lines[b]) <= 2]
    linked = {i for link in links for i in link}
    assert got == {i: c for i, c in components(range(len(lines)), links).items() if i in linked}


def test_near_copies_are_not_all_compared(spark, monkeypatch):
    base = prose(9, 30)
    compared = []

    def near_pairs(pairs, *rest, plain=line_dedup.near_pairs):
        compared.append(pairs.count())
        return plain(pairs, *rest)

    monkeypatch.setattr(line_dedup, "near_pairs", near_pairs)
    sums = []
    for n in (100, 200):
        lines = [base, *(f"{base[:k]}#{base[k + 1 :]}" for k in range(10, 10 + n // 2)), *(f"{base[:k]}%{base[k + 1 :]}" for k in range(10, 10 + n // 2))]
        rows = [(k, line, 9 if k == 0 else 1) for k, line in enumerate(lines)]
        groups = line_dedup.line_groups(spark.createDataFrame(rows, "id long, line string, seen long"), crowd=8)
        assert {q["component"] for q in groups.collect()} == {0} and groups.count() == n + 1
        sums.append(sum(compared))
        compared.clear()
    assert sums[1] <= 2.5 * sums[0]


def test_repeated_lines_on_odd_rows(spark):
    line = prose(5, 6)
    texts = [f"{line}\n\nshort\n{prose(6, 6)}", f"  {line}x\nshort!\nshort", f"{line}xy\n{line}xyz"]
    got = {r["doc_id"]: (r["n_lines"], r["repeated"]) for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert got == {1: (3, []), 2: (3, [0, 2]), 3: (2, [0, 1])}
    odd = {r["doc_id"]: r for r in line_dedup.repeated_lines(with_odd_rows(spark, texts)).collect()}
    assert set(odd) == {None, 1, 2, 3, 4, 5, 6, 7}
    assert all((odd[k]["n_lines"], odd[k]["repeated"]) == (0, []) for k in (4, 5, 6))
    assert odd[1]["n_lines"] == 6 and odd[7]["repeated"] == []


def test_empty_table(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


