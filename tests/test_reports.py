"""Reports that combine several analyses, against plain Python over the collected inputs."""

from __future__ import annotations

import gzip
import itertools
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from logsignal.operators import graph as g
from logsignal.plans import community_jobs as cj
from logsignal.plans import link_jobs as lj
from logsignal.plans import page_jobs as pj
from logsignal.plans import sequence_jobs as sj
from logsignal.sources import link_log as ll
from logsignal.sources import log_files, login_log
from logsignal.sources.link_log import BASELINE_FILES, TEST_FILES


def groups_of(links):
    """Smallest member of each connected group of entities sharing links."""
    parent = {e: e for members in links.values() for e in members}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for members in links.values():
        for e in members:
            a, b = sorted((root(min(members)), root(e)))
            parent[b] = a
    return {e: root(e) for e in parent}


@pytest.fixture(scope="module")
def seen(spark, odd_dir):
    """(baseline, test): counted (link, entity) pairs."""
    rows = lj.observations(spark, odd_dir, BASELINE_FILES + TEST_FILES).collect()
    pair = lambda files: Counter((r["linkId"], r["entityId"]) for r in rows if r["file_name"] in files)
    return pair(BASELINE_FILES), pair(TEST_FILES)


def by_link(pairs):
    links = defaultdict(set)
    for link, entity in pairs:
        links[link].add(entity)
    return links


def test_explained_growth(spark, odd_dir, seen):
    base, test = seen
    links, group = by_link(base), groups_of(by_link(base))
    entity_links = Counter(e for _, e in base)
    shared = {e for members in links.values() if len(members) > 1 for e in members}
    want = set()
    for link, members in by_link(p for p in test if p not in base).items():
        if len(members) >= 3:
            near = {group[e] for e in links.get(link, ()) if e in shared}
            want |= {(link, e, test[link, e], entity_links[e], e in shared and group[e] in near) for e in members}
    assert {tuple(r) for r in lj.explain_link_growth(spark, odd_dir).collect()} == want
    assert want


@pytest.mark.parametrize("above", [1, 3, 10])
def test_hub_removal_effect(spark, odd_dir, seen, above):
    links = by_link(seen[0])
    group = {e: r for e, r in groups_of(links).items() if any(len(m) > 1 and e in m for m in links.values())}
    near = defaultdict(set)
    for members in links.values():
        for e in members:
            near[e] |= members - {e}
    hubs = {e for e in group if len(near[e]) > above}
    parts = groups_of({(a, b): {a, b} for a in group if a not in hubs for b in near[a] - hubs} | {e: {e} for e in group if e not in hubs})
    want = {}
    for name in set(group.values()):
        members = [e for e in group if group[e] == name]
        sizes = Counter(parts[e] for e in members if e not in hubs)
        want[name] = (len(members), len(members) - sum(sizes.values()), len(sizes), max(sizes.values(), default=0))
    got = {r["representative"]: tuple(r)[1:] for r in lj.hub_removal_effect(spark, odd_dir, above).collect()}
    assert got == want


def test_hubs_counted_in_both_directions(spark, odd_dir):
    obs = lj.baseline_obs(spark, odd_dir)
    edges = g.cooccurrence_edges(obs)
    for above in (0, 2, 5):
        want = g.remove_hubs(edges, g.in_degrees(edges, "both"), above).collect()
        assert sorted(g.edges_without_hubs(obs, above, direction="both").collect()) == sorted(want)
    with pytest.raises(ValueError, match="direction"):
        g.in_degrees(edges, "out")


def test_largest_pair_block_does_not_grow_with_its_link(spark):
    def largest(members):
        obs = spark.range(members).select(F.lit("hot").alias("g"), F.col("id").cast("string").alias("m"))
        left, right = g.pair_blocks(obs, "g", "m", chunk=20)
        count = lambda side: side.groupBy("_i", "_j").count()
        return count(left).join(count(right).withColumnRenamed("count", "other"), ["_i", "_j"]).agg(F.max(F.col("count") * F.col("other"))).first()[0]

    assert max(largest(2000), largest(500)) <= 45 * 45


def test_growth_by_channel(spark, odd_dir):
    header = ll.header_line(spark, odd_dir)
    rows = ll.read_by_header(ll.read_lines(spark, odd_dir), header, ("linkId", "channel", "entityId")).collect()
    seen = {True: defaultdict(set), False: defaultdict(set)}
    for r in rows:
        if all((r["linkId"], r["channel"], r["entityId"])) and r["file_name"] in BASELINE_FILES + TEST_FILES:
            seen[r["file_name"] in BASELINE_FILES][r["linkId"], r["channel"]].add(r["entityId"])
    want = set()
    for key, entities in seen[False].items():
        old = seen[True].get(key, set())
        if len(entities - old) >= 3:
            want.add((*key, len(old), len(old | entities), len(entities - old)))
    assert {tuple(r) for r in lj.link_growth_by_channel(spark, odd_dir).collect()} == want


def test_new_orgs_get_the_community_of_most_features(spark, odd_dir):
    labels = {r["id"]: r["label"] for r in cj.label_propagation(spark, odd_dir).collect()}
    features = defaultdict(set)
    for r in cj.test_logins(spark, odd_dir).collect():
        if r["orgId"] is not None and f"Org:{r['orgId']}" not in labels:
            features[r["orgId"]] |= {f"{kind}:{v}" for kind, v in (("browserId", r["Br"]), ("IP", r["IP"])) if v is not None}
    want = {}
    for org, keys in features.items():
        votes = Counter(labels[k] for k in keys if k in labels)
        label = min(votes, key=lambda v: (-votes[v], v.encode()), default=None)
        want[org] = (len(keys), label, votes.get(label, 0))
    assert {r["orgId"]: tuple(r)[1:] for r in cj.place_new_orgs(spark, odd_dir).collect()} == want


def test_model_separates_real_from_reversed(spark, odd_dir):
    score = lambda rows: {r["key"]: round(r["score"], 9) for r in rows.collect()}
    from logsignal.operators import sequences as seq

    real = sj.sessions(spark, odd_dir, "testing")
    model = sj.fitted_model(spark, odd_dir)
    a, b = (score(seq.score_sessions(seq.transition_log_probs(s, model))) for s in (real, real.withColumn("token", F.reverse("token"))))
    auc = sum((x > y) + 0.5 * (x == y) for x, y in itertools.product(a.values(), b.values())) / len(a) ** 2
    got = sj.evaluate_sequence_model(spark, odd_dir).first()
    assert tuple(got) == (len(a), pytest.approx(sum(a.values()) / len(a)), pytest.approx(sum(b.values()) / len(b)), pytest.approx(auc))
    empty = seq.separation(spark.createDataFrame([], "key string, score double"), spark.createDataFrame([], "key string, score double"))
    assert tuple(empty.first()) == (0, None, None, None)


def test_session_report_explains_each_score(spark, odd_dir):
    ranks = {r["key"]: (r["rank"], r["score"]) for r in pj.page_hit_session_anomalies(spark, odd_dir).collect()}
    report = pj.session_anomaly_report(spark, odd_dir).collect()
    assert {r["key"]: (r["rank"], pytest.approx(r["score"])) for r in report} == ranks
    for r in report:
        assert [(e["pos"], e["bigram"]) for e in r["evidence"]] == [(k, " ".join(p)) for k, p in enumerate(zip(r["token"], r["token"][1:]))]
    with_evidence = sj.scores_with_sequences(spark, odd_dir, evidence=True)
    assert with_evidence.columns == ["key", "score", "token", "evidence"]


def test_link_logs_are_loaded_from_gzip_files_once(spark, tmp_path):
    lines = ['"l1",t,c,"e1"', "", "short,line", "l2,t,c,e2\r"]
    paths = []
    for day in ("22", "23"):
        path = tmp_path / f"applog-02-{day}.csv.gz"
        path.write_bytes(gzip.compress("".join(f"{x}\n" for x in lines).encode()))
        paths.append(str(path))
    table = str(tmp_path / "observations")
    one = [("l1", "e1"), ("", None), ("short", None), ("l2", "e2\r")]
    got = lambda: sorted((tuple(r) for r in log_files.load_link_logs(spark, paths, table).collect()), key=repr)
    want = sorted(((p.rsplit("/", 1)[-1], *x) for p in paths for x in one), key=repr)
    assert got() == want
    assert got() == want


def test_logins_are_loaded_from_their_folders(spark, tmp_path):
    names = ["baseline.df", "baseline/login-1.log", "baseline/login-2.log", "testing/login-3.log"]
    for k, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"o{k}`u`ip`br`ch\r\n\n", newline="")
    got = log_files.load_logins(spark, str(tmp_path), duration=1).collect()
    roles = {n: r for n, _, r in login_log.file_roles(names, 1)}
    assert sorted((r["file_name"], r["role"], r["orgId"], r["chad"]) for r in got if r["chad"]) == [
        (n, roles[n], f"o{k}", "ch\r") for k, n in enumerate(names)
    ]
    assert len(got) == 8


def test_learning_rates_are_compared(spark, sf0001, tmp_path):
    rows = {r["run"]: r for r in pj.tune_autoencoder(spark, sf0001, rates=(0.1, 0.01), out=f"{tmp_path}/runs").collect()}
    vectors = pj.scaled_session_vectors(spark, sf0001)
    n_test, n_train = (vectors.where(F.col("dataset") == d).count() for d in ("test", "baseline"))
    assert set(rows) == {f"{rate}-20-{min(256, n_train)}" for rate in (0.1, 0.01)}
    assert any(r["final_cost"] < r["first_cost"] for r in rows.values())
    for run, r in rows.items():
        assert (r["n_test"], r["n_in_bag"]) == (n_test, min(n_test, n_train))
        assert all(0 <= r[c] <= 1 for c in ("first_cost", "final_cost", "oob_err", "ib_err"))
        assert spark.read.parquet(f"{tmp_path}/runs/{run}/cost").count() == 20
        assert spark.read.parquet(f"{tmp_path}/runs/{run}/oob").count() == n_test
