"""The three analyses applied to a generic event table (``events``).

``events`` has ``event_id``, ``ts``, ``user_id``, ``event_type``, ``value`` and a
JSON ``props`` string carrying an integer ``k``. Views derived from it stand in
for the three log shapes: user-day token sessions, a link log and a login log.
The baseline is everything before ``SPLIT_AT``. Rows missing a field a view
uses are skipped; identifiers are compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import communities as cm
from logsignal.operators import components as cc
from logsignal.operators import sequences as seq
from logsignal.operators.growth import GROWTH_THRESHOLD, degree_growth_alerts
from logsignal.sources.tables import read_table

SPLIT_AT = "2024-01-21 00:00:00"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with ``k`` parsed from props (null when absent or not an integer)."""
    ev = read_table(spark, tables_dir, "events")
    k = F.expr("try_cast(get_json_object(props, '$.k') AS INT)")
    return ev.withColumn("k", k).withColumn("baseline", F.col("ts") < F.to_timestamp_ntz(F.lit(SPLIT_AT)))


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def user_day_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key (user-yyyyMMdd), token array ordered by (ts, event_id, token), dataset."""
    ev = _complete(events(spark, tables_dir), ["event_id", "ts", "user_id", "event_type", "k"])
    rows = ev.select(
        F.concat(_text("user_id"), F.lit("-"), F.date_format("ts", "yyyyMMdd")).alias("key"),
        "ts",
        "event_id",
        F.concat(F.col("event_type"), F.lit("_"), (F.col("k") / 10).cast("int").cast("string")).alias("tok"),
        F.when(F.col("baseline"), "training").otherwise("testing").alias("dataset"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("ts", "event_id", "tok")))
    return rows.groupBy("key", "dataset").agg(ordered.alias("_t")).select(
        "key", F.transform("_t", lambda t: t["tok"]).alias("token"), "dataset"
    )


def events_session_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-days of the test period ranked by how unlike the earlier ones their transitions are."""
    s = user_day_sessions(spark, tables_dir)
    model = seq.fit_transition_model(s.where(F.col("dataset") == "training"))
    scores = seq.score_sessions(seq.transition_log_probs(s.where(F.col("dataset") == "testing"), model))
    return seq.rank_sessions(scores).select("key", "score", "rank")


def _user_group(size: int) -> Column:
    """Number of the group of ``size`` consecutive user ids, as text; whole-number division keeps large ids apart."""
    return F.expr(f"user_id div {size}").cast("string")


def link_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """entityId = user, linkId = (user div 15):event_type:k, with the baseline flag."""
    ev = _complete(events(spark, tables_dir), ["ts", "user_id", "event_type", "k"])
    return ev.select(
        _text("user_id").alias("entityId"),
        F.concat_ws(":", _user_group(15), F.col("event_type"), _text("k")).alias(
            "linkId"
        ),
        F.col("baseline").alias("in_baseline"),
    )


def events_link_growth(spark: SparkSession, tables_dir: str, threshold: int = GROWTH_THRESHOLD) -> DataFrame:
    """Links gaining at least ``threshold`` new users in the test period."""
    return degree_growth_alerts(link_view(spark, tables_dir), threshold)


def login_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """orgId = user, IP = ip(user div 5):(k mod 10), Br = br(user div 15):event_type:k."""
    ev = _complete(events(spark, tables_dir), ["ts", "user_id", "event_type", "k"])
    return ev.select(
        _text("user_id").alias("orgId"),
        F.concat(F.lit("ip"), _user_group(5), F.lit(":"), F.pmod("k", F.lit(10)).cast("string")).alias("IP"),
        F.concat(
            F.lit("br"), _user_group(15), F.lit(":"), F.col("event_type"), F.lit(":"), _text("k")
        ).alias("Br"),
        "baseline",
    )


def events_alert_efficacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert reduction from label-propagation communities on the login view."""
    logins = login_view(spark, tables_dir)
    feats = cm.entity_features(logins.where("baseline"))
    labels = cm.label_propagation(cm.typed_vertices(feats).select("id", "entityType"), cm.incidence(feats))
    att = cm.attach_communities(logins.where(~F.col("baseline")).select("orgId", "IP", "Br"), cm.org_communities(labels))
    return cm.alert_efficacy(cm.compare_alerts(att))


def events_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users sharing sparse links in the baseline, grouped under their smallest user id."""
    ev = _complete(events(spark, tables_dir), ["ts", "user_id", "k", "value"]).where("baseline")
    links = ev.select(
        _text("user_id").alias("entityId"),
        F.concat_ws(
            ":", _user_group(15), _text("k"), F.floor("value").cast("long").cast("string")
        ).alias("linkId"),
    )
    return cc.resolve_entities(links)


# --- DuckDB statements of the same results -------------------------------------------

EVENTS_CTE = """
ev AS (
  SELECT *, TRY_CAST(json_extract_string(props, '$.k') AS INTEGER) AS k, ts < TIMESTAMP '2024-01-21 00:00:00' AS base
  FROM events
)
"""

EVENTS_SESSION_ANOMALY_SQL = f"""WITH {EVENTS_CTE},
toks AS (
  SELECT user_id::VARCHAR || '-' || strftime(ts, '%Y%m%d') AS key, base, ts, event_id,
         event_type || '_' || (k // 10)::VARCHAR AS tok
  FROM ev WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND k IS NOT NULL
),
s AS (SELECT key, base, list(tok ORDER BY ts, event_id, tok) AS token FROM toks GROUP BY key, base),
idx AS (SELECT key, base, token, unnest(range(0, len(token) - 1)) AS pos FROM s),
pairs AS (SELECT key, base, token[pos + 1] AS unigram, token[pos + 2] AS next FROM idx),
counts AS (SELECT unigram, next, count(*) AS c FROM pairs WHERE base GROUP BY ALL),
model AS (SELECT unigram, next, c / sum(c) OVER (PARTITION BY unigram) AS cp FROM counts),
probs AS (
  SELECT p.key, log2(coalesce(m.cp, 0.000001)) AS logp FROM pairs p
  LEFT JOIN model m ON p.unigram = m.unigram AND p.next = m.next WHERE NOT p.base
),
scores AS (SELECT key, pow(2, avg(logp)) AS score FROM probs GROUP BY key)
SELECT key, score, row_number() OVER (ORDER BY round(score, 9), key)::BIGINT AS rank FROM scores"""

EVENTS_LINK_GROWTH_SQL = f"""WITH {EVENTS_CTE},
lk AS (
  SELECT user_id::VARCHAR AS entityId, (user_id // 15)::VARCHAR || ':' || event_type || ':' || k::VARCHAR AS linkId, base
  FROM ev WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND k IS NOT NULL
),
t AS (SELECT linkId, entityId, bool_or(base) AS b FROM lk GROUP BY ALL),
d AS (SELECT linkId, count(*) FILTER (WHERE b)::BIGINT AS deg_baseline, count(*)::BIGINT AS deg_combined FROM t GROUP BY linkId)
SELECT linkId, deg_baseline, deg_combined, (deg_combined - deg_baseline)::BIGINT AS delta FROM d
WHERE deg_combined - deg_baseline >= 3"""

EVENTS_ENTITY_RESOLUTION_SQL = f"""WITH RECURSIVE {EVENTS_CTE},
lk AS (
  SELECT DISTINCT user_id::VARCHAR AS e, (user_id // 15)::VARCHAR || ':' || k::VARCHAR || ':' || floor(value)::BIGINT::VARCHAR AS l
  FROM ev WHERE base AND user_id IS NOT NULL AND k IS NOT NULL AND value IS NOT NULL
),
edges AS (SELECT DISTINCT a.e AS a, b.e AS b FROM lk a JOIN lk b ON a.l = b.l AND a.e <> b.e),
reach(v, r) AS (SELECT a, a FROM edges UNION SELECT e.b, reach.r FROM reach JOIN edges e ON reach.v = e.a)
SELECT v AS entity, min(r) AS representative FROM reach GROUP BY v"""
