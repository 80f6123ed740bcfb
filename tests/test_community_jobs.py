from __future__ import annotations

import pytest

from logsignal.operators import communities as cm
from logsignal.plans import community_jobs as cj
from logsignal.runtime import RoundKeeper
from logsignal.sources import login_log as lg
from tests.conftest import assert_same, duck, spark_rows

LOGIN = "file_name string, orgId string, userId string, IP string, Br string, chad string"
BASE = [("o1", "ip1", "b1"), ("o1", "ip1", "b1"), ("o2", "ip1", "b1"), ("o3", "ip1", "b1"), ("o4", "ip2", "b2"), ("o5", "ip2", "b2"), ("o6", "ip3", "b3")]
TEST = [("o1", "bA"), ("o2", "bA"), ("o1", "bB"), ("o2", "bB"), ("o6", "bB"), ("o4", "bC"), ("o9", "bC"), ("o4", "bD"), ("o5", "bD")]


def _graph(spark, rows):
    logins = spark.createDataFrame([("f", o, "u", ip, br, "c") for o, ip, br in rows], LOGIN)
    feats = cm.entity_features(logins)
    return feats, cj.propagate


def test_small_communities(spark):
    feats, _ = _graph(spark, BASE)
    graph = cm.community_graph(feats).collect()
    assert sum(1 for r in graph if r["kind"] == "org_feature") == 12
    oo = [r for r in graph if r["kind"] == "org_org"]
    assert len(oo) == 4 and all(r["votes"] == 2 for r in oo)

    def labels(rounds):
        comm = cm.org_communities(cj.propagate(feats, rounds))
        return {r["entity"]: r["label"] for r in comm.collect()}

    five = labels(5)
    assert five == {"o1": "Org:o1", "o2": "Org:o1", "o3": "Org:o1", "o4": "Org:o4", "o5": "Org:o4", "o6": "IP:ip3"}
    assert labels(4)["o6"] == "Org:o6"
    assert labels(6)["o6"] == "Org:o6"
    test = spark.createDataFrame([(o, "u", "ip9", br, "c") for o, br in TEST], "orgId string, userId string, IP string, Br string, chad string")
    att = cm.attach_communities(test, cm.org_communities(cj.propagate(feats, 5)))
    cmp = {r["Br"]: (r["old_count"], r["new_count"]) for r in cm.compare_alerts(att).collect()}
    assert cmp == {"bA": (2, 1), "bB": (3, 2), "bC": (1, 1), "bD": (2, 1)}
    eff = cm.alert_efficacy(cm.compare_alerts(att)).first()
    assert tuple(eff) == (3, 1, 3)


def test_rounds_hold_numbers_instead_of_names(spark, monkeypatch):
    kept, keep = [], RoundKeeper.keep
    monkeypatch.setattr(RoundKeeper, "keep", lambda self, df, *folders: kept.append(dict(df.dtypes)) or keep(self, df, *folders))
    labels = cj.propagate(_graph(spark, BASE)[0], 2)
    assert [(r["id"], r["label"]) for r in kept] == [("bigint", "bigint")] * 2
    assert ("Org:o2", "Org", "Org:o1") in spark_rows(labels)


@pytest.mark.parametrize("hot", [1, 3])
def test_hot_features_give_the_same_labels(spark, hot):
    # ip1 is shared by five orgs and o8 holds two features that are hot at threshold 3.
    feats, _ = _graph(spark, BASE + [("o7", "ip1", "b7"), ("o8", "ip1", "b2"), ("o8", "ip2", "b8")])
    for rounds in (1, 5):
        assert spark_rows(cj.propagate(feats, rounds, hot_members=hot)) == spark_rows(cj.propagate(feats, rounds))


@pytest.mark.parametrize("seed", [7, 11])
def test_hot_path_on_random_skewed_graphs(spark, seed):
    import random

    rng = random.Random(seed)
    rows = []
    for i in range(40):
        org = f"o{i:02d}"
        # Every org uses the shared address; browsers and other addresses are drawn from small pools.
        rows.append((org, "ip-shared", f"b{rng.randrange(12)}"))
        for _ in range(rng.randrange(3)):
            rows.append((org, f"ip{rng.randrange(8)}", rng.choice(["b-kiosk", f"b{rng.randrange(12)}"])))
    feats, _ = _graph(spark, rows)
    for rounds in (1, 3):
        want = spark_rows(cj.propagate(feats, rounds))
        assert spark_rows(cj.propagate(feats, rounds, hot_members=6)) == want


def test_hot_path_against_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(cj.label_propagation(spark, d, hot_members=3), duck(d), cj.LABEL_PROPAGATION_SQL)


def test_file_roles():
    names = ["testing/b", "baseline.df", "baseline/z", "baseline/a", "testing/a"]
    assert lg.file_roles(names, 2) == [
        ("baseline.df", 0, "baseline"),
        ("baseline/a", 1, "baseline"),
        ("baseline/z", 2, "baseline"),
        ("testing/a", 3, "test"),
        ("testing/b", 4, "test"),
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (cj.scan_login_log, cj.SCAN_LOGIN_LOG_SQL),
        (cj.split_login_files, cj.SPLIT_LOGIN_FILES_SQL),
        (cj.validate_login_log, cj.VALIDATE_LOGIN_LOG_SQL),
        (cj.entity_features, cj.ENTITY_FEATURES_SQL),
        (cj.typed_vertices, cj.TYPED_VERTICES_SQL),
        (cj.shared_feature_edges, cj.SHARED_FEATURE_EDGES_SQL),
        (cj.community_graph, cj.COMMUNITY_GRAPH_SQL),
        (cj.label_propagation, cj.LABEL_PROPAGATION_SQL),
        (cj.org_communities, cj.ORG_COMMUNITIES_SQL),
        (cj.top_communities, cj.TOP_COMMUNITIES_SQL),
        (cj.attach_communities, cj.ATTACH_COMMUNITIES_SQL),
        (cj.browser_org_alerts, cj.BROWSER_ORG_ALERTS_SQL),
        (cj.browser_community_alerts, cj.BROWSER_COMMUNITY_ALERTS_SQL),
        (cj.compare_browser_alerts, cj.COMPARE_BROWSER_ALERTS_SQL),
        (cj.tune_alert_efficacy, cj.ALERT_EFFICACY_SQL),
    ],
)
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_sweep_matches_single_runs(spark, sf0001):
    sweep = {r["duration"]: (r["old_alerts"], r["new_alerts"], r["improved"]) for r in cj.alert_efficacy_sweep(spark, sf0001, (1, 5, 8)).collect()}
    for d in (1, 5, 8):
        assert sweep[d] == tuple(cj.tune_alert_efficacy(spark, sf0001, duration=d).first())


def test_odd_logins_against_sql(spark, odd_dir):
    assert_same(cj.compare_browser_alerts(spark, odd_dir), duck(odd_dir), cj.COMPARE_BROWSER_ALERTS_SQL)
