from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsignal.operators import components as cc
from logsignal.operators import graph as g
from logsignal.operators import neighbours as nb
from logsignal.operators.growth import degree_growth_alerts, tag_roles
from logsignal.plans import link_jobs as lj
from logsignal.sources import link_log as ll
from logsignal.sources.entity_map import read_entity_map, write_entity_map
from tests.conftest import assert_same, duck, spark_rows

OBS = "entityId string, linkId string"
BASE = [("A", "l1"), ("A", "l1"), ("B", "l1"), ("A", "l2"), ("B", "l2"), ("B", "l3"), ("C", "l3"), ("D", "l4"), ("E", "l4"), ("F", "l5")]
TEST = [("A", "l9"), ("B", "l9"), ("C", "l9"), ("A", "l5"), ("D", "l5"), ("F", "l5"), ("G", "l5"), ("C", "l1")]


def test_small_link_graph(spark):
    base = spark.createDataFrame(BASE, OBS)
    test = spark.createDataFrame(TEST, OBS)
    el = g.entity_link_edges(base)
    assert g.graph_size(el).first().asDict() == {"num_vertices": 11, "num_edges": 9}
    assert el.where("src = 'A' AND dst = 'l1'").first()["weight"] == 2
    both = g.entity_link_edges(base.unionByName(test))
    assert g.graph_size(both).first().asDict() == {"num_vertices": 13, "num_edges": 16}
    co = {(r["src"], r["dst"]): r["weight"] for r in g.cooccurrence_edges(base).collect()}
    assert co == {("A", "B"): 2, ("B", "C"): 1, ("D", "E"): 1}
    deg = {r["name"]: r["in_degree"] for r in g.in_degrees(g.cooccurrence_edges(base)).collect()}
    assert deg == {"A": 0, "B": 1, "C": 1, "D": 0, "E": 1}
    sub = g.hub_subgraph(g.cooccurrence_edges(base), g.in_degrees(g.cooccurrence_edges(base)), 0)
    assert sorted(tuple(r) for r in sub.collect()) == sorted(
        [("vertex", "B", None, None), ("vertex", "C", None, None), ("vertex", "E", None, None), ("edge", "B", "C", 1)]
    )
    res = {r["entity"]: r["representative"] for r in cc.resolve_entities(base).collect()}
    assert res == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D"}
    alerts = {r["linkId"]: (r["deg_baseline"], r["deg_combined"]) for r in degree_growth_alerts(tag_roles(base, test)).collect()}
    assert alerts == {"l5": (1, 4), "l9": (0, 3)}
    mapping = cc.resolve_entities(base)
    resolved = degree_growth_alerts(tag_roles(g.relabel(base, mapping), g.relabel(test, mapping)))
    assert [r["linkId"] for r in resolved.collect()] == ["l5"]


def test_pair_slicing_matches_unsliced(spark):
    rows = [(f"e{i:03d}", "hot") for i in range(60)] + [(f"e{i:03d}", f"l{i % 7}") for i in range(40)]
    obs = spark.createDataFrame(rows, OBS)
    sliced = spark_rows(g.cooccurrence_edges(obs, chunk=7))
    whole = spark_rows(g.cooccurrence_edges(obs, chunk=10_000))
    assert sliced == whole
    assert len([r for r in sliced]) >= 60 * 59 // 2


def test_components_long_path_and_union_find(spark):
    n = 300
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n)] + [("x1", "x2"), ("x3", "x2"), ("y", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in cc.connected_components(df).collect()}
    parent: dict[str, str] = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for v in parent}
    assert got == want


def test_csv_and_naive_fields(spark):
    header = "linkId,eventTime,channel,entityId,region,device,sessionRef,bytes"
    lines = spark.createDataFrame(
        [
            (1, "f", '"l1","x,y",z,"A"'),
            (2, "f", 'l2,t,web,E2,us,"Tablet, 10in",s,9'),
            (3, "f", ""),
            (4, "f", header),
            (5, "f", "l5,t"),
            (6, "f", '"l6","t","we""b","E6","r","d","s","1"'),
            (7, "f", 'l7,t,"web",,r,d'),
        ],
        "line_id long, file_name string, line string",
    )
    naive = {r["line_id"]: (r["linkId"], r["entityId"]) for r in ll.scan_link_log(lines).collect()}
    assert naive[1] == ("l1", "z") and naive[3] == ("", None) and naive[5] == ("l5", None)
    csv = {r["line_id"]: r.asDict() for r in ll.read_by_header(lines, header).collect()}
    assert set(csv) == {1, 2, 5, 6, 7}
    assert csv[1]["entityId"] == "A" and csv[1]["eventTime"] == "x,y"
    assert csv[2]["device"] == "Tablet, 10in"
    assert csv[5]["entityId"] is None
    assert csv[6]["channel"] == 'we"b'
    status = {r["line_id"]: r["status"] for r in ll.validate_lines(lines, header).collect()}
    assert status == {1: "shifted", 2: "ok", 3: "empty", 4: "header", 5: "short", 6: "ok", 7: "bad_id"}
    with pytest.raises(KeyError):
        ll.read_by_header(lines, header, ["linkId", "nope"])


def test_hashed_ids_fail_on_collision(spark):
    names = spark.createDataFrame([("a",), ("b",)], "name string")
    ok = g.hashed_vertex_ids(names).collect()
    assert len({r["id"] for r in ok}) == 2
    weak = spark.createDataFrame([("ab",), ("cd",), ("e",)], "name string")
    with pytest.raises(Exception, match="collision"):
        g.hashed_vertex_ids(weak, hash_fn=F.length).collect()


@pytest.mark.parametrize(
    "job, sql",
    [
        (lj.scan_link_log, lj.SCAN_LINK_LOG_SQL),
        (lj.entity_link_graph, lj.ENTITY_LINK_GRAPH_SQL),
        (lj.cooccurrence_graph, lj.COOCCURRENCE_GRAPH_SQL),
        (lj.graph_size, lj.GRAPH_SIZE_SQL),
        (lj.link_in_degrees, lj.LINK_IN_DEGREES_SQL),
        (lj.graph_triplets, lj.GRAPH_TRIPLETS_SQL),
        (lj.hub_subgraph, lj.HUB_SUBGRAPH_SQL),
        (lj.remove_hubs, lj.REMOVE_HUBS_SQL),
        (lj.dense_vertex_ids, lj.DENSE_VERTEX_IDS_SQL),
        (lj.detect_link_growth, lj.DETECT_LINK_GROWTH_SQL),
        (lj.daily_link_growth_scan, lj.DAILY_LINK_GROWTH_SCAN_SQL),
        (lj.resolve_link_entities, lj.RESOLVE_LINK_ENTITIES_SQL),
    ],
)
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("above", [0, 1, 2, 10])
def test_head_pairs_remove_the_same_hubs(spark, sf001, odd_dir, above):
    # l6 is a large link; E sits in a small link and in l6, F only in l6.
    big = [(f"x{i:02d}", "l6") for i in range(15)] + [("E", "l6"), ("F", "l6"), ("x03", "l7"), ("x04", "l7")]
    cases = [spark.createDataFrame(BASE + big, OBS)]
    cases += [lj.baseline_obs(spark, d) for d in (sf001, odd_dir)]
    for obs in cases:
        edges = g.cooccurrence_edges(obs)
        want = spark_rows(g.remove_hubs(edges, g.in_degrees(edges), above))
        assert spark_rows(g.edges_without_hubs(obs, above)) == want


@pytest.mark.parametrize("direction", ["in", "both"])
@pytest.mark.parametrize("hot", [1, 3, 20, 1000])
def test_neighbours_are_counted_without_pairs(spark, odd_dir, direction, hot):
    big = [(f"x{i:02d}", link) for link, step in (("h1", 1), ("h2", 2), ("h3", 3)) for i in range(0, 60, step)]
    small = [(f"x{i:02d}", f"s{i // 3}") for i in range(0, 60, 2)] + [(f"y{i}", f"s{i}") for i in range(9)] + [("lone", "s99"), (None, "h1")]
    for obs in (spark.createDataFrame(BASE + big + small, OBS), lj.baseline_obs(spark, odd_dir)):
        want = spark_rows(g.in_degrees(g.cooccurrence_edges(obs), direction))
        assert spark_rows(nb.neighbour_counts(obs, direction, hot=hot)) == want


def test_rows_for_a_large_link_grow_with_its_members(spark):
    n = 70_000  # 2.4 billion pairs
    obs = spark.range(n).select(F.format_string("e%06d", "id").alias("entityId"), F.lit("l").alias("linkId"))
    got = nb.neighbour_counts(obs)
    assert got.agg(F.count("*"), F.sum("in_degree"), F.max("in_degree")).first() == (n, n * (n - 1) // 2, n - 1)
    placed = obs.select(F.col("linkId").alias("g"), F.bitmap_bucket_number(F.substring("entityId", 2, 6).cast("long") + 1).alias("bucket"), F.lit(0).cast("long").alias("position"))
    assert nb.link_bitmaps(placed).count() == 3


def test_without_hubs_against_sql(spark, odd_dir):
    assert_same(lj.remove_hubs(spark, odd_dir), duck(odd_dir), lj.REMOVE_HUBS_SQL)


def test_entity_map_round_trip(spark, sf001):
    assert spark_rows(lj.scan_entity_map(spark, sf001)) == spark_rows(lj.resolved_map(spark, sf001))


def test_entity_map_keeps_carriage_returns(spark, tmp_path):
    rows = [("e1\r", "a\r"), ("e2", "a\r"), (" E3 ", "a\r")]
    write_entity_map(spark.createDataFrame(rows, "entity string, representative string"), f"{tmp_path}/map")
    assert sorted(map(tuple, read_entity_map(spark, f"{tmp_path}/map").collect())) == sorted(rows)


def test_hub_export(spark, sf001, tmp_path):
    got = {r["entity"]: r for r in lj.inspect_link_hubs(spark, sf001, above=2, export_path=f"{tmp_path}/plot").collect()}
    edges = g.cooccurrence_edges(lj.baseline_obs(spark, sf001))
    hubs = {r["name"]: r["in_degree"] for r in g.in_degrees(edges).where("in_degree > 2").collect()}
    assert hubs and {e: r["in_degree"] for e, r in got.items()} == hubs
    assert [e for e, _ in sorted(got.items(), key=lambda r: r[1]["node_index"])] == sorted(hubs)
    links = {(r["source"], r["target"], r["weight"]) for r in spark.read.json(f"{tmp_path}/plot/links").collect()}
    inner = [r for r in edges.collect() if r["src"] in hubs and r["dst"] in hubs]
    assert links == {(got[r["src"]]["node_index"], got[r["dst"]]["node_index"], r["weight"]) for r in inner}
    assert all(got[r["src"]]["component"] == got[r["dst"]]["component"] <= r["src"] for r in inner)


def test_resolution_laws(spark, sf001):
    full = {r["entity"]: r["representative"] for r in lj.resolved_map(spark, sf001).collect()}
    assert all(full[r] == r for r in full.values())
    nohub = {r["entity"]: r["representative"] for r in lj.resolve_entities_without_hubs(spark, sf001).collect()}
    groups: dict[str, set] = {}
    for e, r in nohub.items():
        groups.setdefault(r, set()).add(full[e])
    assert all(len(s) == 1 for s in groups.values())
    resolved = {r["linkId"]: r["delta"] for r in lj.detect_resolved_link_growth(spark, sf001).collect()}
    plain = {r["linkId"]: r["delta"] for r in lj.detect_link_growth(spark, sf001, threshold=0).collect()}
    assert all(d <= plain[k] for k, d in resolved.items())


def test_components_cover_every_vertex(spark, sf001):
    comps = lj.connected_components(spark, sf001)
    obs = lj.observations(spark, sf001)
    n_ent = obs.select("entityId").distinct().count()
    n_link = obs.select("linkId").distinct().count()
    assert comps.where("kind = 'entity'").count() == n_ent
    assert comps.where("kind = 'link'").count() == n_link
    ents = {r["name"] for r in comps.where("kind = 'entity'").collect()}
    assert {r["component"] for r in comps.collect()} <= ents


def test_approx_counts_bounds(spark, sf001):
    exact = {
        r["linkId"]: r["n"]
        for r in lj.observations(spark, sf001).groupBy("linkId").agg(F.countDistinct("entityId").alias("n")).collect()
    }
    approx = {r["linkId"]: r["approx_entities"] for r in lj.approx_link_entity_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n <= 10:
            assert approx[k] == n
        assert abs(approx[k] - n) <= 0.2 * n


def test_long_quoted_field_is_read_whole(spark):
    long = "x," * 50_000
    header = "linkId,eventTime,channel,entityId"
    lines = spark.createDataFrame([(1, "f", f'l1,t,"{long}",e1')], "line_id long, file_name string, line string")
    row = ll.read_by_header(lines, header, ("linkId", "channel", "entityId")).first()
    assert (row["linkId"], row["channel"], row["entityId"]) == ("l1", long, "e1")
    assert ll.validate_lines(lines, header).first()["status"] == "shifted"
