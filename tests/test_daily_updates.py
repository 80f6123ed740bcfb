"""Results kept current day by day: entity map, growth from daily sketches, refitted models."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logsignal.operators import components as cc
from logsignal.operators import entity_updates as eu
from logsignal.operators.growth import daily_sketches, growth_by_history
from logsignal.operators.threshold_search import ranked_lists, top_sums
from logsignal.plans import link_jobs as lj
from logsignal.plans import page_jobs as pj
from tests.conftest import assert_same, duck, spark_rows

OBS = "entityId string, linkId string"


def as_map(df):
    return {r["entity"]: r["representative"] for r in df.collect()}


def test_entity_map_follows_the_days(spark, tmp_path):
    r = random.Random(8)
    store, seen, last = f"{tmp_path}/map", [], {}
    days = [[(f"e{r.randrange(60):02d}", f"l{r.randrange(45):02d}") for _ in range(18)] for _ in range(4)]
    days.insert(1, [("alone", "l-own")])
    days.append([("Beside", "l-own"), ("alone", "l00")])
    for k, day in enumerate(days):
        obs = spark.createDataFrame(day + day[:3], OBS)
        changes = eu.add_day(spark, store, f"day-{k}", obs).collect()
        seen += day
        want = as_map(cc.resolve_entities(spark.createDataFrame(seen, OBS)))
        assert as_map(eu.current_map(spark, store)) == want
        assert {c["entity"]: (c["old_representative"], c["representative"]) for c in changes} == {
            e: (last.get(e), rep) for e, rep in want.items() if last.get(e) != rep
        }
        last = want
    again = eu.add_day(spark, store, "day-0", spark.createDataFrame([("x", "l00"), ("y", "l00")], OBS))
    assert again.count() > 0 and as_map(eu.current_map(spark, store)) == last
    assert len(eu.added_days(spark, store)) == len(days)


def test_an_unfinished_day_is_added_again(spark, tmp_path, monkeypatch):
    store = f"{tmp_path}/map"
    first, second = ([("a", "l1"), ("b", "l1")], [("b", "l2"), ("c", "l2")])
    eu.add_day(spark, store, "1", spark.createDataFrame(first, OBS))
    recorded = eu.added_days(spark, store)
    with monkeypatch.context() as broken:
        broken.setattr(eu, "added_days", lambda *_: recorded)
        broken.setattr(eu, "ADDED", "no schema")  # the record, written last, fails
        with pytest.raises(Exception):
            eu.add_day(spark, store, "2", spark.createDataFrame(second, OBS))
    assert as_map(eu.current_map(spark, store)) == {"a": "a", "b": "a"}
    eu.add_day(spark, store, "2", spark.createDataFrame(second, OBS))
    assert as_map(eu.current_map(spark, store)) == {"a": "a", "b": "a", "c": "a"}


def test_growth_against_every_history(spark, odd_dir):
    seen = defaultdict(set)
    for r in lj.observations(spark, odd_dir).collect():
        seen[r["file_name"], r["linkId"]].add(r["entityId"])
    files = lj.file_names(spark, odd_dir)
    want = set()
    for (name, link), entities in seen.items():
        at, known = files.index(name), set()
        for days in range(1, at + 1):
            known |= seen.get((files[at - days], link), set())
            want.add((name, days, link, len(entities - known)))
    assert {tuple(r) for r in lj.link_growth_lookback(spark, odd_dir).collect()} == want


def test_large_links_are_estimated_closely(spark):
    day = lambda name, low, high: spark.range(low, high).select(F.lit(name).alias("file_name"), F.lit("l").alias("linkId"), F.concat(F.lit("e"), "id").alias("entityId"))
    obs = day("a", 0, 60_000).unionByName(day("b", 40_000, 90_000)).unionByName(day("c", 50_000, 100_000))
    got = {(r["test_day"], r["days"]): r["new_entities"] for r in growth_by_history(daily_sketches(obs), ["a", "b", "c"]).collect()}
    for key, (new, both) in {("b", 1): (30_000, 90_000), ("c", 1): (10_000, 60_000), ("c", 2): (10_000, 100_000)}.items():
        assert abs(got[key] - new) <= 0.05 * both


def test_refitted_models(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(pj.refit_backtest(spark, d), duck(d), pj.REFIT_BACKTEST_SQL, 8)
    first = {str(r["day"]): r for r in pj.refit_backtest(spark, sf001).collect()}
    assert first["2025-03-01"]["fixed_score"] == pytest.approx(first["2025-03-01"]["refit_score"])
    assert all(r["refit_unseen"] <= r["fixed_unseen"] for r in first.values())


def test_top_sums_match_adding_up_lists(spark):
    r = random.Random(4)
    lists = {f: {f"x{r.randrange(400):03d}": min(r.randrange(1, 40), r.randrange(1, 40)) for _ in range(300)} for f in "abcdef"}
    lists["g"] = {f"x{k:03d}": 1 for k in range(400)}
    sets = {"ab": 3, "abc": 1, "cdef": 20, "g": 7, "ag": 2, "bg": 500}
    votes = spark.createDataFrame([(f, x, n) for f, v in lists.items() for x, n in v.items()], "f string, label string, votes long")
    members = spark.createDataFrame([(s, f) for s in sets for f in s], "sig string, f string")
    got = top_sums(members, spark.createDataFrame(list(sets.items()), "sig string, k long"), ranked_lists(votes, ["f"]))
    want = []
    for s, k in sets.items():
        total = defaultdict(int)
        for f in s:
            for x, n in lists[f].items():
                total[x] += n
        want += [(s, i + 1, x, n) for i, (x, n) in enumerate(sorted(total.items(), key=lambda t: (-t[1], t[0]))[:k])]
    assert spark_rows(got) == sorted(want, key=repr)


def test_component_rounds_send_no_edges_to_the_driver(spark, capsys):
    edges = spark.range(9).select((F.col("id") + 1).alias("v"), F.col("id").alias("u"))
    cc._small_star(cc._large_star(edges)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
