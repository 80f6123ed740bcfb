from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from logsignal.operators import sequences as seq
from logsignal.plans import community_jobs as cj
from logsignal.plans import link_jobs as lj
from logsignal.plans import page_jobs as pj
from logsignal.sources import link_log as ll
from logsignal.sources import login_log as lg
from logsignal.streaming import browser_alerts, common, hit_ingest, hourly_activity, link_growth, session_scores, session_vectors
from tests.conftest import spark_rows


def _arrivals(df, folder, order, parts):
    """Split a table into ``parts`` files in arrival order, written one by one into ``folder``."""
    ranked = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(src_paths, dest, upto):
    """Expose the first ``upto`` arrival files in ``dest`` (links, so nothing is copied)."""
    os.makedirs(dest, exist_ok=True)
    for p in src_paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                link = os.path.join(dest, os.path.basename(p) + "-" + f)
                if not os.path.exists(link):
                    os.symlink(os.path.join(p, f), link)


def test_ingest_exactly_once_across_restarts(spark, sf0001, tmp_path):
    hits = pj.hits(spark, sf0001)
    parts = _arrivals(hits, str(tmp_path / "arrivals"), ["received_at", "hit_id"], 4)
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _stage(parts, src, 2)
    hit_ingest.ingest_hits(spark, src, target, ckpt, max_files=1)
    _stage(parts, src, 4)
    hit_ingest.ingest_hits(spark, src, target, ckpt, max_files=1)
    out = hit_ingest.ingest_hits(spark, src, target, ckpt, max_files=1)
    assert out.count() == out.select("hit_id").distinct().count() == hits.select("hit_id").distinct().count()
    assert spark_rows(out.select(*hits.columns)) == spark_rows(hits.dropDuplicates(["hit_id"]))


def test_a_late_hit_splits_a_transition():
    timeline = session_vectors.Timeline({(0, 1): 0, (0, 2): 1, (2, 1): 2})
    for hit in [(10_000_000, 1, 0), (40_000_000, 2, 1), (40_000_000, 2, 1)]:
        timeline.add(hit)
    assert timeline.features(3) == [30.0, 0.0, 0.0]
    late = session_vectors.Timeline(timeline.vocabulary, timeline.saved())
    late.add((15_000_000, 3, 2))
    assert late.features(3) == [0.0, 5.0, 25.0]


def test_stream_link_growth_equals_batch(spark, sf001, tmp_path):
    lines = ll.read_lines(spark, sf001, ll.TEST_FILES)
    parts = _arrivals(lines, str(tmp_path / "arrivals"), ["line_id"], 3)
    header = ll.header_line(spark, sf001)
    base, src = str(tmp_path / "state"), str(tmp_path / "in")
    baseline = lj.observations(spark, sf001, ll.BASELINE_FILES)
    _stage(parts, src, 1)
    link_growth.stream_growth(spark, src, header, baseline, base, max_files=1)
    _stage(parts, src, 3)
    got = link_growth.stream_growth(spark, src, header, baseline, base, max_files=1)
    assert spark_rows(got) == spark_rows(lj.detect_link_growth(spark, sf001))
    alerts = link_growth.alert_log(spark, base)
    assert alerts.count() == alerts.select("linkId").distinct().count() == got.count()


def test_stream_browser_alerts_equal_batch(spark, sf001, tmp_path):
    _, test = lg.split_files(spark, sf001)
    lines = lg.read_lines(spark, sf001, test)
    parts = _arrivals(lines, str(tmp_path / "arrivals"), ["file_name", "line_id"], 3)
    base, src = str(tmp_path / "state"), str(tmp_path / "in")
    _stage(parts, src, 2)
    comm = cj.communities(spark, sf001)
    browser_alerts.stream_alerts(spark, src, comm, base, max_files=1)
    _stage(parts, src, 3)
    got = browser_alerts.stream_alerts(spark, src, comm, base, max_files=1)
    assert spark_rows(got) == spark_rows(cj.compare_browser_alerts(spark, sf001))


def test_hourly_activity_matches_batch_rule(spark, sf0001, tmp_path):
    hits = pj.hits(spark, sf0001)
    parts = _arrivals(hits, str(tmp_path / "arrivals"), ["received_at", "hit_id"], 3)
    base, src = str(tmp_path / "state"), str(tmp_path / "in")
    _stage(parts, src, 3)
    got = hourly_activity.stream_activity(spark, src, base, max_files=1)
    counted = hourly_activity.counted_hits(hits.dropDuplicates(["hit_id"]))
    want = counted.groupBy("org_id", "window_start").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")
    )
    assert spark_rows(got) == spark_rows(want)
    unique = hits.dropDuplicates(["hit_id"])
    late = unique.where(F.col("received_at") > F.date_trunc("hour", "ts") + F.make_dt_interval(hours=F.lit(3))).count()
    assert late > 0
    assert counted.count() == unique.count() - late


def test_hourly_state_is_evicted(spark, sf001, tmp_path, monkeypatch):
    progress = []

    def run_and_record(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        progress.extend(p["stateOperators"] for p in query.recentProgress)

    monkeypatch.setattr(hourly_activity, "run_until_caught_up", run_and_record)
    hits = pj.hits(spark, sf001)
    parts = _arrivals(hits, str(tmp_path / "arrivals"), ["received_at", "hit_id"], 6)
    src = str(tmp_path / "in")
    _stage(parts, src, 6)
    got = hourly_activity.stream_activity(spark, src, str(tmp_path / "state"), max_files=1)
    want = hourly_activity.counted_hits(hits.dropDuplicates(["hit_id"])).groupBy("org_id", "window_start").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")
    )
    assert spark_rows(got) == spark_rows(want)
    windows = want.count()
    held = [op["numRowsTotal"] for ops in progress for op in ops if op["operatorName"] == "stateStoreSave"]
    removed = sum(op["numRowsRemoved"] for ops in progress for op in ops)
    assert len(held) >= 6 and removed > 0
    assert max(held) < windows / 2



def _hits(spark, rows):
    """Page hits from (hit_id, session_key, user_id, page, ts, received_at), all of one tenant."""
    df = spark.createDataFrame(rows, "hit_id long, session_key string, user_id string, page string, ts string, received_at string")
    times = {c: F.to_timestamp_ntz(F.col(c)) for c in ("ts", "received_at")}
    return df.withColumns(times).withColumn("org_id", F.lit("org-1"))


def _write_files(frames, folder):
    for k, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(os.path.join(folder, f"part-{k}"))
    return [os.path.join(folder, f"part-{k}") for k in range(len(frames))]


def test_late_hit_before_the_split_withdraws_a_score(spark, tmp_path):
    hit = lambda n, page, ts: (n, "s-1", "u", page, ts, ts)
    first = [hit(1, "/a", "2025-03-01 00:10:00"), hit(2, "/b", "2025-03-01 00:11:00")]
    late = [hit(3, "/a", "2025-02-28 23:59:00")]
    parts = _write_files([_hits(spark, first), _hits(spark, late)], str(tmp_path / "arrivals"))
    sessions = spark.createDataFrame([("t", ["/a", "/b", "/a", "/c"])], "key string, token array<string>")
    model = seq.fit_transition_model(sessions)
    src, base = str(tmp_path / "in"), str(tmp_path / "state")
    _stage(parts, src, 1)
    assert [r["key"] for r in session_scores.stream_scores(spark, src, model, base, max_files=1).collect()] == ["s-1"]
    _stage(parts, src, 2)
    assert session_scores.stream_scores(spark, src, model, base, max_files=1).collect() == []


def test_link_alert_is_raised_once(spark, tmp_path):
    header = "linkId,eventTime,channel,entityId"
    batch = lambda *ids: spark.createDataFrame([(k, "f", f"l1,t,c,e{k}") for k in ids], "line_id long, file_name string, line string")
    parts = _write_files([batch(1, 2), batch(2, 3), batch(4), batch(5)], str(tmp_path / "arrivals"))
    baseline = spark.createDataFrame([("l1", "e0")], "linkId string, entityId string")
    src, base = str(tmp_path / "in"), str(tmp_path / "state")
    _stage(parts, src, 4)
    got = link_growth.stream_growth(spark, src, header, baseline, base, max_files=1)
    assert [tuple(r) for r in got.collect()] == [("l1", 1, 6, 5)]
    assert [(r["linkId"], r["delta"]) for r in link_growth.alert_log(spark, base).collect()] == [("l1", 3)]


def test_future_dated_hit_holds_no_window_back(spark, tmp_path):
    hit = lambda n, ts, received: (n, "s", f"u{n % 2}", "/a", f"2025-02-2{ts}", f"2025-02-2{received}")
    batches = [
        [hit(1, "1 10:05:00", "1 10:05:00"), hit(2, "3 10:05:00", "1 10:06:00")],
        [hit(3, "1 10:20:00", "1 10:30:00")],
        [hit(4, "1 10:40:00", "1 12:50:00"), hit(3, "1 10:20:00", "1 12:51:00")],
        [hit(5, "1 10:50:00", "1 13:10:00")],
    ]
    parts = _write_files([_hits(spark, b) for b in batches], str(tmp_path / "arrivals"))
    src = str(tmp_path / "in")
    _stage(parts, src, 4)
    got = hourly_activity.stream_activity(spark, src, str(tmp_path / "state"), max_files=1).collect()
    assert sorted((str(r["window_start"]), r["hits"], r["users"]) for r in got) == [("2025-02-21 10:00:00", 3, 2), ("2025-02-23 10:00:00", 1, 1)]


def test_damaged_log_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert common.latest_rows(spark, str(tmp_path / "none"), ["k"], "k string").collect() == []
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception, match="part-0"):
        common.latest_rows(spark, str(tmp_path / "log"), ["k"], "k string").collect()


def test_inputs_are_saved_once_even_after_a_broken_run(spark, tmp_path):
    path = tmp_path / "kept"
    (path / "half-written").mkdir(parents=True)
    assert common.saved_once(spark.range(3), str(path)).count() == 3
    assert common.saved_once(spark.range(9), str(path)).count() == 3
