from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from logsignal.plans import events_jobs as ej
from logsignal.plans import page_jobs as pj
from tests.conftest import assert_same, duck

HIT = (
    "hit_id long, session_key string, org_id string, user_id string, page string, ts timestamp_ntz, "
    "received_at timestamp_ntz, ip string, browser_id string, user_agent string, referrer string, "
    "status int, latency_ms int, bytes long"
)


def _hit(i, sess, page, sec, late=0):
    t = dt.datetime(2025, 3, 2, 10, 0, 0) + dt.timedelta(seconds=sec)
    return (i, sess, "org-a", "u1", page, t, t + dt.timedelta(seconds=late), "10.0.0.1", "br-1", "ua", None, 200, 5, 10)


@pytest.mark.parametrize(
    "job, sql",
    [
        (pj.clean_page_hits, pj.CLEAN_PAGE_HITS_SQL),
        (pj.sessionize_page_hits, pj.SESSIONIZE_PAGE_HITS_SQL),
        (pj.extract_session_transitions, pj.EXTRACT_SESSION_TRANSITIONS_SQL),
        (pj.page_hit_session_anomalies, pj.PAGE_HIT_SESSION_ANOMALIES_SQL),
        (pj.hit_user_resolution, pj.HIT_USER_RESOLUTION_SQL),
        (ej.events_session_anomaly, ej.EVENTS_SESSION_ANOMALY_SQL),
        (ej.events_link_growth, ej.EVENTS_LINK_GROWTH_SQL),
        (ej.events_entity_resolution, ej.EVENTS_ENTITY_RESOLUTION_SQL),
    ],
)
def test_against_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_events_views_match_known_counts(spark, sf001):
    assert ej.events_session_anomaly(spark, sf001).count() == 959
    assert ej.events_link_growth(spark, sf001).count() == 100
    assert tuple(ej.events_alert_efficacy(spark, sf001).first()) == (662, 525, 197)
    assert ej.events_entity_resolution(spark, sf001).count() == 132


def test_org_top_sessions(spark, sf001):
    top = pj.org_session_anomaly_top(spark, sf001).collect()
    per_org: dict[str, list] = {}
    for r in top:
        per_org.setdefault(r["org_id"], []).append(r)
    for org, rs in per_org.items():
        ranks = sorted(r["rank"] for r in rs)
        assert ranks == list(range(1, len(rs) + 1)) and len(rs) <= 10
        ordered = sorted(rs, key=lambda r: r["rank"])
        keys = [(round(r["score"], 9), r["key"]) for r in ordered]
        assert keys == sorted(keys)


def test_hit_user_groups(spark, sf001):
    rows = pj.hit_user_resolution(spark, sf001).collect()
    rep = {r["user_id"]: r["representative"] for r in rows}
    assert all(rep[r] == r for r in rep.values())
    assert all(r["group_size"] >= 2 for r in rows)
    assert pj.hit_browser_alert_efficacy(spark, sf001).where(F.col("new_alerts") > F.col("old_alerts")).count() == 0


def test_session_vectors_match_plain_calculation(spark, odd_dir):
    hits = {h["hit_id"]: h for h in pj.hits(spark, odd_dir).collect() if h["session_key"] is not None and h["page"] is not None}
    sessions: dict[str, list] = {}
    for h in sorted(hits.values(), key=lambda h: (h["ts"], h["hit_id"])):
        sessions.setdefault(h["session_key"], []).append(h)
    split = dt.datetime.fromisoformat(pj.SPLIT_AT)
    steps = {k: [((a["page"], b["page"]), (b["ts"] - a["ts"]).total_seconds()) for a, b in zip(s, s[1:])] for k, s in sessions.items() if len(s) > 1}
    role = {k: "baseline" if sessions[k][0]["ts"] < split else "test" for k in steps}
    tally = Counter(pair for k, s in steps.items() if role[k] == "baseline" for pair, _ in s)
    vocabulary = sorted(sorted(tally, key=lambda p: (-tally[p], p[0].encode(), p[1].encode()))[:64], key=lambda p: (p[0].encode(), p[1].encode()))
    cells = {}
    for k, s in steps.items():
        lapses = {p: [t for q, t in s if q == p] for p in {q for q, _ in s}}
        mean = [sum(lapses[p]) / len(lapses[p]) if p in lapses else 0.0 for p in vocabulary]
        cells[k] = mean + [float(len(lapses.get(p, []))) for p in vocabulary]
    got = {r["session_key"]: (r["dataset"], r["features"]) for r in pj.build_session_matrix(spark, odd_dir).collect()}
    assert got == {k: (role[k], pytest.approx(c[:64])) for k, c in cells.items()}
    scales = []
    for i in range(128):
        values = sorted(c[i] for k, c in cells.items() if role[k] == "baseline" and c[i])
        scales.append(next(v for n, v in enumerate(values, 1) if n >= 0.99 * len(values)) if values else 1.0)
    scaled = {r["session_key"]: r["features"] for r in pj.scaled_session_vectors(spark, odd_dir).collect()}
    assert scaled == {k: pytest.approx([min(v / s, 1.0) for v, s in zip(c, scales)]) for k, c in cells.items()}
