"""Jobs over raw page events (``page_hits``).

Sessions starting before ``SPLIT_AT`` are the training (baseline) period and
the rest are scored. Repeated deliveries of a hit are exact copies sharing a
``hit_id`` and are kept once; all orderings use event time ``ts`` then
``hit_id``, so late arrival changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logsignal.operators import autoencoder as ae
from logsignal.operators import backtest as bt
from logsignal.operators import communities as cm
from logsignal.operators import components as cc
from logsignal.operators import page_sessions as ps
from logsignal.operators import sequences as seq
from logsignal.operators.ranking import top_k_per_group
from logsignal.runtime import save_table, work_path
from logsignal.sources.tables import read_table

SPLIT_AT = "2025-03-01 00:00:00"
TOP_PER_ORG = 10
SEED = 42
OUTLIER_QUANTILE = 0.99


def hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_hits")


def clean_page_hits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Valid hits, once each; invalid ones go to a quarantine folder with a reason.

    One pass deduplicates, checks and writes all hits, by ``checked=valid`` and
    ``checked=quarantine``.
    """
    checked = ps.checked_hits(hits(spark, tables_dir))
    base = out or work_path(spark, "clean-hits")
    side = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("checked", side).write.mode("errorifexists").partitionBy("checked").parquet(base)
    stored = spark.read.schema(StructType([*checked.schema.fields, StructField("checked", StringType())])).parquet(base)
    return stored.where("checked = 'valid'").select(*ps.HIT_COLUMNS)


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ps.sessionize(hits(spark, tables_dir), SPLIT_AT)


def sessionize_page_hits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ordered page sequences per session, tagged training or testing by start time."""
    s = sessions(spark, tables_dir)
    s.select("key", "token", "dataset").write.mode("errorifexists").parquet(out or work_path(spark, "page-sequences"))
    return s


def extract_session_transitions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Consecutive page pairs of every session with the microseconds between them."""
    t = ps.transitions(hits(spark, tables_dir))
    path = out or work_path(spark, "page-transitions")
    t.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def saved_transitions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sessions' transitions with their dataset, and the vocabulary, both saved: one pass over the hits."""
    trans = save_table(ps.dated_transitions(hits(spark, tables_dir), SPLIT_AT), "transitions")
    return trans, save_table(ps.transition_vocabulary(trans), "vocabulary")


def build_session_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 64-wide mean-lapse vector per session over the most frequent baseline transitions."""
    return save_table(ps.session_matrix(*saved_transitions(spark, tables_dir)), "session-vectors")


def scaled_session_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lapses and counts per session over the same transitions, scaled to 0..1 by the baseline sessions."""
    trans, vocab = saved_transitions(spark, tables_dir)
    cells = save_table(ps.session_cells(trans, vocab, counts=True), "session-cells")
    positions = vocab.select("unigram", "next", F.explode(F.array("position", F.col("position") + ps.VOCABULARY_SIZE)).alias("position"))
    scaled = save_table(positions.join(ps.cell_scales(cells), "position", "left").fillna(1.0, ["scale"]), "scaled-vocabulary")
    scales = {r["position"]: r["scale"] for r in scaled.collect()}  # two per vocabulary entry
    return save_table(ps.scaled_matrix(cells, scales), "scaled-session-vectors")


def session_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = sessions(spark, tables_dir)
    model = seq.fit_transition_model(s.where(F.col("dataset") == "training"))
    return seq.score_sessions(seq.transition_log_probs(s.where(F.col("dataset") == "testing"), model))


def page_hit_session_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later sessions ranked by how unlikely their page transitions are."""
    return seq.rank_sessions(session_scores(spark, tables_dir)).select("key", "score", "rank")


def session_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each later session with its rank, score and pages, and the probability of every transition."""
    s = save_table(sessions(spark, tables_dir), "page-sessions")
    model = seq.fit_transition_model(s.where(F.col("dataset") == "training"))
    log_probs = save_table(seq.transition_log_probs(s.where(F.col("dataset") == "testing"), model), "session-pairs")
    ranked = seq.rank_sessions(seq.score_sessions(log_probs))
    report = ranked.join(s.select("key", "token"), "key").join(seq.session_evidence(log_probs), "key")
    return report.select("rank", "key", "score", "token", "evidence")


def refit_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per later day, how session scores differ between a model refitted on all earlier days and the first one."""
    s = sessions(spark, tables_dir).select("key", "token", F.to_date("start_ts").alias("day"))
    return bt.refit_backtest(s, SPLIT_AT[:10])


def org_session_anomaly_top(spark: SparkSession, tables_dir: str, k: int = TOP_PER_ORG) -> DataFrame:
    """Each tenant's ``k`` most anomalous later sessions."""
    orgs = ps.first_hit_org(hits(spark, tables_dir)).withColumnRenamed("session_key", "key")
    scored = session_scores(spark, tables_dir).join(orgs, "key")
    return top_k_per_group(scored, ["org_id"], seq.score_order(), k).select("org_id", "key", "score", "rank")


def hit_user_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users sharing a browser, grouped; each group named by its smallest user id."""
    members = hits(spark, tables_dir).where(F.col("user_id").isNotNull()).select(
        F.col("browser_id").alias("g"), F.col("user_id").alias("m")
    )
    comps = cc.connected_components(cc.link_star_edges(members, "g", "m"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("representative"), "group_size"
    )


def hit_browser_alert_efficacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser-shared-across-tenants alerts before and after grouping tenants."""
    h = hits(spark, tables_dir).select(
        F.col("org_id").alias("orgId"), F.col("ip").alias("IP"), F.col("browser_id").alias("Br"), "ts"
    )
    split = F.to_timestamp_ntz(F.lit(SPLIT_AT))
    base = h.where(F.col("ts") < split)
    feats = cm.entity_features(base)
    labels = cm.label_propagation(
        cm.typed_vertices(feats).select("id", "entityType"), cm.incidence(feats)
    )
    comm = cm.org_communities(labels)
    test = h.where(F.col("ts") >= split).select("orgId", "Br")
    att = cm.attach_communities(test, comm)
    return cm.alert_efficacy(cm.compare_alerts(att))


def hits_autoencoder_scoring(
    spark: SparkSession, tables_dir: str, seed: int = SEED, quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Train the autoencoder on scaled baseline session vectors and flag test sessions it fits badly.

    The threshold is the ``quantile`` of the baseline sessions' own errors.
    """
    return flag_badly_fitted(scaled_session_vectors(spark, tables_dir), seed, quantile)[0]


def flag_badly_fitted(vectors: DataFrame, seed: int = SEED, quantile: float = OUTLIER_QUANTILE) -> tuple[DataFrame, ae.TrainingResult]:
    """session_key, rms, threshold of the flagged test sessions, and the training they rest on."""
    vectors = vectors.withColumnRenamed("session_key", "vec_key")
    baseline = vectors.where(F.col("dataset") == "baseline")
    result = ae.fit_autoencoder(baseline, seed, scaled_init=True, accumulator=0.0)
    scored = save_table(ae.score_vectors(vectors, result.net, keep=("vec_key", "dataset")), "session-errors")
    threshold = scored.where(F.col("dataset") == "baseline").agg(F.percentile_approx("rms", quantile, 10000)).first()[0]
    flagged = scored.where((F.col("dataset") == "test") & (F.col("rms") > F.lit(threshold)))
    return flagged.select(F.col("vec_key").alias("session_key"), "rms", F.lit(threshold).alias("threshold")), result


def tune_autoencoder(
    spark: SparkSession, tables_dir: str, rates: Sequence[float] = (0.1, 0.01, 0.001), seed: int = SEED, out: str | None = None
) -> DataFrame:
    """Loss, test error and in-bag error of the autoencoder trained at several learning rates, all at the same time."""
    vectors = scaled_session_vectors(spark, tables_dir).withColumnRenamed("session_key", "vec_key")
    train, test = (vectors.where(F.col("dataset") == d) for d in ("baseline", "test"))
    n_test, n_train = test.count(), train.count()
    sample = save_table(ae.seeded_sample(train, min(n_test, n_train), seed), "in-bag-sample")

    def tried(rate: float) -> tuple:
        run = f"{rate}-{ae.EPOCHS}-{min(ae.BATCH, n_train)}"
        result = ae.fit_autoencoder(train, seed, rate, scaled_init=True, accumulator=0.0)
        base = f"{out or work_path(spark, 'tuning')}/{run}"
        spark.createDataFrame(result.curve, "epoch bigint, cost double").write.parquet(f"{base}/cost")
        errors = []
        for name, part in (("oob", test), ("ib", sample)):
            ae.score_vectors(part, result.net, keep=("vec_key",)).write.parquet(f"{base}/{name}")
            errors.append(spark.read.parquet(f"{base}/{name}").agg(F.avg("rms")).first()[0])
        return run, result.curve[0][1], result.curve[-1][1], n_test, errors[0], min(n_test, n_train), errors[1]

    # The steps of one training follow each other in one task; several trainings fill several.
    with ThreadPoolExecutor(max(1, len(rates))) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(tried), rate) for rate in rates]
        rows = [run.result() for run in runs]
    return spark.createDataFrame(
        rows, "run string, first_cost double, final_cost double, n_test bigint, oob_err double, n_in_bag bigint, ib_err double"
    )


# --- DuckDB statements of the same results -------------------------------------------

HITS_CTE = """
uniq AS (SELECT * FROM page_hits QUALIFY row_number() OVER (PARTITION BY hit_id) = 1),
kept AS (SELECT * FROM uniq WHERE session_key IS NOT NULL AND page IS NOT NULL),
trans AS (
  SELECT session_key, (row_number() OVER w - 1)::BIGINT AS pos, page AS unigram,
         lead(page) OVER w AS next, ts, lead(ts) OVER w AS next_ts
  FROM kept WINDOW w AS (PARTITION BY session_key ORDER BY ts, hit_id)
)
"""

CLEAN_PAGE_HITS_SQL = f"""WITH {HITS_CTE}
SELECT hit_id, session_key, org_id, user_id, page, ts, received_at, ip, browser_id, user_agent,
       referrer, status, latency_ms, bytes
FROM uniq WHERE session_key IS NOT NULL AND page IS NOT NULL AND trim(page, ' ') <> '' AND received_at >= ts"""

SESSIONIZE_PAGE_HITS_SQL = f"""WITH {HITS_CTE}
SELECT session_key AS key, list(page ORDER BY ts, hit_id) AS token, count(*)::BIGINT AS n_hits,
       min(ts) AS start_ts, max(ts) AS end_ts,
       CASE WHEN min(ts) < TIMESTAMP '2025-03-01 00:00:00' THEN 'training' ELSE 'testing' END AS dataset
FROM kept GROUP BY session_key"""

EXTRACT_SESSION_TRANSITIONS_SQL = f"""WITH {HITS_CTE}
SELECT session_key, pos, unigram, next, unigram || ' ' || next AS bigram,
       date_diff('microsecond', ts, next_ts)::BIGINT AS lapse_us
FROM trans WHERE next_ts IS NOT NULL"""

PAGE_HIT_SESSION_ANOMALIES_SQL = f"""WITH {HITS_CTE},
sess AS (
  SELECT session_key AS key, CASE WHEN min(ts) < TIMESTAMP '2025-03-01 00:00:00' THEN 'training' ELSE 'testing' END AS dataset
  FROM kept GROUP BY session_key
),
pairs AS (SELECT t.session_key AS key, s.dataset, t.unigram, t.next FROM trans t JOIN sess s ON t.session_key = s.key WHERE t.next IS NOT NULL),
counts AS (SELECT unigram, next, count(*) AS c FROM pairs WHERE dataset = 'training' GROUP BY ALL),
model AS (SELECT unigram, next, c / sum(c) OVER (PARTITION BY unigram) AS cp FROM counts),
probs AS (
  SELECT p.key, log2(coalesce(m.cp, 0.000001)) AS logp FROM pairs p
  LEFT JOIN model m ON p.unigram = m.unigram AND p.next = m.next WHERE p.dataset = 'testing'
),
scores AS (SELECT key, pow(2, avg(logp)) AS score FROM probs GROUP BY key)
SELECT key, score, row_number() OVER (ORDER BY round(score, 9), key)::BIGINT AS rank FROM scores"""

REFIT_BACKTEST_SQL = f"""WITH {HITS_CTE},
sess AS (SELECT session_key AS key, min(ts)::DATE AS day FROM kept GROUP BY session_key),
pairs AS (SELECT t.session_key AS key, s.day, t.unigram, t.next FROM trans t JOIN sess s ON t.session_key = s.key WHERE t.next IS NOT NULL),
days AS (SELECT DISTINCT day FROM pairs WHERE day >= DATE '2025-03-01'),
models AS (
  SELECT day, refit, unigram, next, count(*) AS c, count(*) / sum(count(*)) OVER (PARTITION BY day, refit, unigram) AS cp
  FROM (
    SELECT d.day, m.refit, p.unigram, p.next FROM days d CROSS JOIN (VALUES (true), (false)) m(refit)
    JOIN pairs p ON p.day < CASE WHEN m.refit THEN d.day ELSE DATE '2025-03-01' END
  ) GROUP BY day, refit, unigram, next
),
probs AS (
  SELECT p.day, p.key, log2(coalesce(f.cp, 0.000001)) AS fixed, log2(coalesce(r.cp, 0.000001)) AS refit,
         (f.cp IS NULL)::INT AS fixed_new, (r.cp IS NULL)::INT AS refit_new
  FROM pairs p
  LEFT JOIN models f ON NOT f.refit AND f.day = p.day AND f.unigram = p.unigram AND f.next = p.next
  LEFT JOIN models r ON r.refit AND r.day = p.day AND r.unigram = p.unigram AND r.next = p.next
  WHERE p.day >= DATE '2025-03-01'
),
scored AS (
  SELECT day, key, pow(2, avg(fixed)) AS fixed_score, pow(2, avg(refit)) AS refit_score,
         sum(fixed_new) AS fixed_new, sum(refit_new) AS refit_new, count(*) AS n
  FROM probs GROUP BY day, key
)
SELECT day, count(*)::BIGINT AS n_sessions, avg(fixed_score) AS fixed_score, avg(refit_score) AS refit_score,
       sum(fixed_new) / sum(n) AS fixed_unseen, sum(refit_new) / sum(n) AS refit_unseen
FROM scored GROUP BY day"""

HIT_USER_RESOLUTION_SQL = """WITH RECURSIVE
inc AS (SELECT DISTINCT browser_id, user_id FROM page_hits WHERE user_id IS NOT NULL),
edges AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM inc a JOIN inc b ON a.browser_id = b.browser_id AND a.user_id <> b.user_id),
reach(v, r) AS (SELECT a, a FROM edges UNION SELECT e.b, reach.r FROM reach JOIN edges e ON reach.v = e.a),
rep AS (SELECT v AS user_id, min(r) AS representative FROM reach GROUP BY v)
SELECT user_id, representative, (count(*) OVER (PARTITION BY representative))::BIGINT AS group_size FROM rep"""
