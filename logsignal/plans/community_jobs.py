"""Community and browser-alert jobs over ``login_lines``.

The baseline is the seed file plus the first ``duration`` files of the sorted
listing; the test set is the rest. Baseline logins build the org / IP / browser
graph, label propagation groups the orgs, and the test logins of known orgs
are used to compare the old alert rule (several orgs on one browser) with the
new one (several communities on one browser).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import communities as cm
from logsignal.runtime import work_path
from logsignal.sources import login_log as lg

TOP_K = 50
SWEEP_DURATIONS = tuple(range(1, 9))
#: What the alert rules look at; distinct logins with every field take several times the room.
ALERT_FIELDS = ("orgId", "Br")


def baseline_logins(spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION) -> DataFrame:
    base, _ = lg.split_files(spark, tables_dir, duration)
    return lg.logins(lg.read_lines(spark, tables_dir, base))


def test_logins(spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION) -> DataFrame:
    _, test = lg.split_files(spark, tables_dir, duration)
    return lg.logins(lg.read_lines(spark, tables_dir, test)).select(*lg.FIELDS)


def baseline_features(spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION) -> DataFrame:
    return cm.entity_features(baseline_logins(spark, tables_dir, duration))


def propagate(
    features: DataFrame, rounds: int = cm.ROUNDS, scope: tuple[str, ...] = (), hot_members: int = cm.HOT_MEMBERS
) -> DataFrame:
    return cm.label_propagation(
        cm.typed_vertices(features, scope).select(*scope, "id", "entityType"),
        cm.incidence(features, scope),
        rounds,
        scope,
        hot_members,
    )


def communities(spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION) -> DataFrame:
    return cm.org_communities(propagate(baseline_features(spark, tables_dir, duration)))


def attached(spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION) -> DataFrame:
    return cm.attach_communities(test_logins(spark, tables_dir, duration), communities(spark, tables_dir, duration))


def scan_login_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login line cut on backticks into its five named fields."""
    return lg.scan_login_log(lg.read_lines(spark, tables_dir))


def split_login_files(spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION) -> DataFrame:
    """Each login file's position in the sorted listing and its role."""
    rows = lg.file_roles(lg.list_files(spark, tables_dir), duration)
    return spark.createDataFrame(rows, "file_name string, position bigint, role string")


def validate_login_log(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Status of every login line; failing lines are written to a quarantine table."""
    checked = lg.validate_lines(lg.read_lines(spark, tables_dir), keep=("line",))
    bad = checked.where(F.col("status") != "ok")
    bad.write.mode("errorifexists").parquet(quarantine_path or work_path(spark, "login-quarantine"))
    return checked.drop("line")


def entity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline logins unpivoted into org-to-browser and org-to-IP rows."""
    return baseline_features(spark, tables_dir)


def typed_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every baseline org, IP and browser once, with its typed key."""
    return cm.typed_vertices(baseline_features(spark, tables_dir))


def shared_feature_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline org pairs sharing browsers or IPs, one vote per shared feature."""
    return cm.shared_feature_edges(baseline_features(spark, tables_dir))


def community_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed graph label propagation runs on, as an edge table."""
    return cm.community_graph(baseline_features(spark, tables_dir))


def label_propagation(
    spark: SparkSession, tables_dir: str, rounds: int = cm.ROUNDS, hot_members: int = cm.HOT_MEMBERS
) -> DataFrame:
    """Labels of every baseline vertex after five synchronous rounds."""
    return propagate(baseline_features(spark, tables_dir), rounds, hot_members=hot_members).select(
        "id", "entityType", "label"
    )


def org_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community label of every baseline org."""
    return communities(spark, tables_dir)


def top_communities(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest communities by number of orgs."""
    return cm.top_communities(communities(spark, tables_dir), k)


def attach_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct test logins of baseline orgs, with the org's community."""
    return attached(spark, tables_dir).select(*lg.FIELDS, "label")


def place_new_orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orgs first seen in the test logins, with the baseline community most of their browsers and IPs belong to.

    Each distinct feature that is a baseline vertex casts one vote; ties go to
    the smallest label.
    """
    labels = propagate(baseline_features(spark, tables_dir))
    logins = test_logins(spark, tables_dir)
    known = cm.org_communities(labels).select(F.col("entity").alias("orgId"))
    new = logins.where(F.col("orgId").isNotNull()).select("orgId").distinct().join(known, "orgId", "left_anti")
    features = cm.entity_features(logins).select(
        F.col("entity").alias("orgId"), cm.vertex_key(F.col("feature_type"), F.col("feature")).alias("id")
    )
    votes = (
        features.distinct().join(new, "orgId", "left_semi").join(labels.select("id", "label"), "id", "left")
        .groupBy("orgId", "label").agg(F.count(F.lit(1)).alias("n"))
    )
    voted = F.when(F.col("label").isNotNull(), F.struct((-F.col("n")).alias("n"), "label"))
    best = votes.groupBy("orgId").agg(F.sum("n").alias("n_features"), F.min(voted).alias("best"))
    return new.join(best, "orgId", "left").select(
        "orgId",
        F.coalesce("n_features", F.lit(0)).alias("n_features"),
        F.col("best.label").alias("label"),
        F.coalesce(-F.col("best.n"), F.lit(0)).alias("votes"),
    )


def browser_org_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old rule: distinct orgs per browser among attached test logins."""
    return cm.browser_org_alerts(attached(spark, tables_dir))


def browser_community_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rule: distinct communities per browser among attached test logins."""
    return cm.browser_community_alerts(attached(spark, tables_dir))


def compare_browser_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new counts of every browser the old rule flags."""
    return cm.compare_alerts(attached(spark, tables_dir)).where(F.col("old_count") > 1)


def tune_alert_efficacy(
    spark: SparkSession, tables_dir: str, duration: int = lg.DEFAULT_DURATION, report_path: str | None = None
) -> DataFrame:
    """How many browser alerts vanish once orgs are grouped into communities.

    Also saves the 50 largest communities and the (Br, old, new) rows of the
    alerting browsers under ``report_path``.
    """
    comm = communities(spark, tables_dir, duration)
    att = cm.attach_communities(test_logins(spark, tables_dir, duration).select(*ALERT_FIELDS), comm)
    compared = cm.compare_alerts(att)
    out = report_path or work_path(spark, "alert-efficacy")
    cm.top_communities(comm, TOP_K).write.mode("errorifexists").parquet(f"{out}/top_communities")
    compared.where(F.col("old_count") > 1).write.mode("errorifexists").parquet(f"{out}/alerting_browsers")
    return cm.alert_efficacy(compared)


def alert_efficacy_sweep(
    spark: SparkSession, tables_dir: str, durations: tuple[int, ...] = SWEEP_DURATIONS
) -> DataFrame:
    """Alert efficacy for every baseline length in ``durations``, in one set of jobs.

    Each login line is tagged with every duration for which its file is in
    the baseline or in the test set (a broadcast table of files x durations),
    and propagation, attachment and counting all run grouped by duration.
    """
    files = lg.list_files(spark, tables_dir)
    plan = []
    for d in durations:
        plan.extend((d, f, role == "baseline") for f, _, role in lg.file_roles(files, d))
    roles = spark.createDataFrame(plan, "duration bigint, file_name string, in_baseline boolean")
    tagged = lg.logins(lg.read_lines(spark, tables_dir)).join(F.broadcast(roles), "file_name")
    scope = ("duration",)
    feats = cm.entity_features(tagged.where("in_baseline"), scope=scope)
    comm = cm.org_communities(propagate(feats, scope=scope), scope)
    test = tagged.where(~F.col("in_baseline")).select("duration", *ALERT_FIELDS)
    att = cm.attach_communities(test, comm, scope)
    eff = cm.alert_efficacy(cm.compare_alerts(att, scope=scope), scope)
    every = spark.createDataFrame([(d,) for d in durations], "duration bigint")
    return every.join(eff, "duration", "left").select(
        "duration",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("old_alerts", "new_alerts", "improved")],
    )


# --- DuckDB statements of the same results -------------------------------------------

LOGIN_CTE = """
lines AS (SELECT line_id, file_name, string_split(line, '`') AS f FROM login_lines),
listing AS (
  SELECT file_name, row_number() OVER (ORDER BY CASE WHEN file_name LIKE 'baseline/%' THEN 0 ELSE 1 END, file_name) AS pos
  FROM (SELECT DISTINCT file_name FROM login_lines)
  WHERE file_name LIKE 'baseline/%' OR file_name LIKE 'testing/%'
),
roles AS (
  SELECT 'baseline.df' AS file_name, 0 AS pos, 'baseline' AS role
  UNION ALL SELECT file_name, pos, CASE WHEN pos <= 5 THEN 'baseline' ELSE 'test' END FROM listing
),
logins AS (
  SELECT r.role, nullif(f[1], '') AS orgId, nullif(f[2], '') AS userId, nullif(f[3], '') AS IP,
         nullif(f[4], '') AS Br, nullif(f[5], '') AS chad
  FROM lines JOIN roles r USING (file_name) WHERE len(f) >= 5
),
feats AS (
  SELECT orgId AS entity, 'Org' AS entity_type, Br AS feature, 'browserId' AS feature_type
  FROM logins WHERE role = 'baseline' AND orgId IS NOT NULL AND Br IS NOT NULL
  UNION ALL
  SELECT orgId, 'Org', IP, 'IP' FROM logins WHERE role = 'baseline' AND orgId IS NOT NULL AND IP IS NOT NULL
)
"""

SCAN_LOGIN_LOG_SQL = """
SELECT line_id, file_name, f[1] AS orgId, f[2] AS userId, f[3] AS IP, f[4] AS Br, f[5] AS chad
FROM (SELECT line_id, file_name, string_split(line, '`') AS f FROM login_lines)"""

SPLIT_LOGIN_FILES_SQL = f"""WITH {LOGIN_CTE}
SELECT file_name, pos::BIGINT AS position, role FROM roles
WHERE file_name IN (SELECT file_name FROM login_lines)"""

VALIDATE_LOGIN_LOG_SQL = """
SELECT line_id, file_name, len(f)::BIGINT AS n_fields,
  CASE WHEN line = '' THEN 'empty' WHEN len(f) < 5 THEN 'short'
       WHEN f[1] = '' OR f[3] = '' OR f[4] = '' THEN 'blank_field'
       WHEN len(f) > 5 THEN 'extra' ELSE 'ok' END AS status
FROM (SELECT line_id, file_name, line, string_split(line, '`') AS f FROM login_lines)"""

ENTITY_FEATURES_SQL = f"""WITH {LOGIN_CTE} SELECT entity, entity_type, feature, feature_type FROM feats"""

TYPED_VERTICES_SQL = f"""WITH {LOGIN_CTE}
SELECT DISTINCT t || ':' || v AS id, v AS entity, t AS entityType FROM (
  SELECT entity AS v, entity_type AS t FROM feats UNION ALL SELECT feature, feature_type FROM feats
)"""

SHARED_FEATURE_EDGES_SQL = f"""WITH {LOGIN_CTE},
inc AS (SELECT DISTINCT entity, feature_type || ':' || feature AS k FROM feats)
SELECT a.entity AS src, b.entity AS dst, count(*)::BIGINT AS votes
FROM inc a JOIN inc b ON a.k = b.k AND a.entity < b.entity GROUP BY ALL"""

COMMUNITY_GRAPH_SQL = f"""WITH {LOGIN_CTE},
inc AS (SELECT DISTINCT entity, feature_type || ':' || feature AS k FROM feats),
oo AS (
  SELECT a.entity AS src, b.entity AS dst, count(*)::BIGINT AS votes
  FROM inc a JOIN inc b ON a.k = b.k AND a.entity < b.entity GROUP BY ALL
)
SELECT 'org_feature' AS kind, 'Org:' || entity AS src, feature_type || ':' || feature AS dst,
       count(*)::BIGINT AS weight, 1::BIGINT AS votes FROM feats GROUP BY ALL
UNION ALL
SELECT 'org_org', 'Org:' || src, 'Org:' || dst, votes, votes FROM oo"""


def _propagation_sql(rounds: int) -> str:
    """DuckDB CTEs unrolling ``rounds`` rounds over explicit org-org and org-feature edges."""
    parts = [
        """inc AS (SELECT DISTINCT 'Org:' || entity AS org, feature_type || ':' || feature AS f FROM feats),
oo AS (
  SELECT a.org AS a, b.org AS b, count(*) AS votes FROM inc a JOIN inc b ON a.f = b.f AND a.org <> b.org GROUP BY ALL
),
edges AS (SELECT org AS a, f AS b, 1 AS votes FROM inc UNION ALL SELECT f, org, 1 FROM inc UNION ALL SELECT a, b, votes FROM oo),
verts AS (SELECT DISTINCT id, entityType FROM (
  SELECT org AS id, 'Org' AS entityType FROM inc UNION ALL SELECT f, split_part(f, ':', 1) FROM inc)),
l0 AS (SELECT id, entityType, id AS label FROM verts)"""
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"""v{k} AS (SELECT e.a AS id, l.label, sum(e.votes) AS votes FROM edges e JOIN l{k - 1} l ON e.b = l.id GROUP BY ALL),
b{k} AS (SELECT id, label FROM (
  SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY votes DESC, label) AS rn FROM v{k}) WHERE rn = 1),
l{k} AS (SELECT p.id, p.entityType, coalesce(b.label, p.label) AS label FROM l{k - 1} p LEFT JOIN b{k} b USING (id))"""
        )
    parts.append(
        f"""comm AS (SELECT substr(id, 5) AS entity, label FROM l{rounds} WHERE entityType = 'Org'),
att AS (
  SELECT DISTINCT t.orgId, t.userId, t.IP, t.Br, t.chad, c.label
  FROM (SELECT DISTINCT orgId, userId, IP, Br, chad FROM logins WHERE role = 'test') t
  JOIN comm c ON t.orgId = c.entity
),
cmp AS (
  SELECT Br, count(DISTINCT orgId)::BIGINT AS old_count, count(DISTINCT label)::BIGINT AS new_count
  FROM att WHERE Br IS NOT NULL GROUP BY Br
)"""
    )
    return ",\n".join(parts)


PROPAGATION_CTE = f"{LOGIN_CTE},\n{_propagation_sql(cm.ROUNDS)}"

LABEL_PROPAGATION_SQL = f"WITH {PROPAGATION_CTE} SELECT id, entityType, label FROM l{cm.ROUNDS}"

ORG_COMMUNITIES_SQL = f"WITH {PROPAGATION_CTE} SELECT entity, label FROM comm"

TOP_COMMUNITIES_SQL = f"""WITH {PROPAGATION_CTE}
SELECT label, count, row_number() OVER (ORDER BY count DESC, label)::BIGINT AS rank FROM (
  SELECT label, count(DISTINCT entity)::BIGINT AS count FROM comm GROUP BY label
) QUALIFY rank <= 50"""

ATTACH_COMMUNITIES_SQL = f"WITH {PROPAGATION_CTE} SELECT orgId, userId, IP, Br, chad, label FROM att"

BROWSER_ORG_ALERTS_SQL = f"""WITH {PROPAGATION_CTE}
SELECT Br, string_agg(DISTINCT orgId, ';' ORDER BY orgId) AS orgs, count(DISTINCT orgId)::BIGINT AS old_count
FROM att WHERE Br IS NOT NULL GROUP BY Br"""

BROWSER_COMMUNITY_ALERTS_SQL = f"""WITH {PROPAGATION_CTE}
SELECT Br, string_agg(DISTINCT label, ';' ORDER BY label) AS labels, count(DISTINCT label)::BIGINT AS new_count
FROM att WHERE Br IS NOT NULL GROUP BY Br"""

COMPARE_BROWSER_ALERTS_SQL = f"WITH {PROPAGATION_CTE} SELECT Br, old_count, new_count FROM cmp WHERE old_count > 1"

ALERT_EFFICACY_SQL = f"""WITH {PROPAGATION_CTE}
SELECT count(*) FILTER (WHERE old_count > 1)::BIGINT AS old_alerts,
       count(*) FILTER (WHERE new_count > 1)::BIGINT AS new_alerts,
       count(*) FILTER (WHERE old_count > new_count)::BIGINT AS improved
FROM cmp"""
