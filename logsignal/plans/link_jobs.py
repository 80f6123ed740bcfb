"""Link-graph jobs over ``link_log_lines`` and ``link_log_header``.

Lines are parsed the historical way (quotes deleted, split on commas, fields by
position found in the header) into (entityId, linkId) observations. The
baseline is four daily files and the test is an earlier day; both lists are
parameters. Each job is a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import components as cc
from logsignal.operators import entity_updates as eu
from logsignal.operators import graph as g
from logsignal.operators.growth import GROWTH_THRESHOLD, daily_sketches, degree_growth_alerts, growth_by_history
from logsignal.operators.neighbours import neighbour_counts
from logsignal.operators.ranking import number_rows
from logsignal.runtime import save_table, work_path
from logsignal.sources import link_log as ll
from logsignal.sources.entity_map import read_entity_map, write_entity_map

HUB_IN_DEGREE = 10
SCAN_TEST_FILES = ("applog-02-26.csv.gz", "applog-02-27.csv.gz", "applog-02-28.csv.gz")
SCAN_BASELINE_DAYS = 4


def observations(spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    header = ll.header_line(spark, tables_dir)
    return ll.link_observations(ll.read_lines(spark, tables_dir, files), header)


def baseline_obs(spark: SparkSession, tables_dir: str, files: Sequence[str] = ll.BASELINE_FILES) -> DataFrame:
    return observations(spark, tables_dir, files)


def cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.cooccurrence_edges(baseline_obs(spark, tables_dir))


def file_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """The daily files in order; one name per day."""
    return sorted(r["file_name"] for r in ll.read_lines(spark, tables_dir).select("file_name").distinct().collect())


def scan_link_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line cut the historical way: quotes deleted, commas split, fields 0 and 3."""
    return ll.scan_link_log(ll.read_lines(spark, tables_dir)).select("line_id", "file_name", "linkId", "entityId")


def link_log_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty, non-header line parsed as real CSV, fields found by header name."""
    header = ll.header_line(spark, tables_dir)
    return ll.read_by_header(ll.read_lines(spark, tables_dir), header)


def validate_link_log(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Status of every line; lines that are not ``ok`` are written to a quarantine table."""
    header = ll.header_line(spark, tables_dir)
    checked = ll.validate_lines(ll.read_lines(spark, tables_dir), header, keep=("line",))
    bad = checked.where(F.col("status") != "ok")
    bad.write.mode("errorifexists").parquet(quarantine_path or work_path(spark, "link-log-quarantine"))
    return checked.drop("line")


def entity_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline entity-to-link edges weighted by the number of lines seen."""
    return g.entity_link_edges(baseline_obs(spark, tables_dir))


def cooccurrence_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline entity pairs sharing links, weighted by distinct shared links."""
    return cooccurrence(spark, tables_dir)


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge counts of the entity-to-link graph: baseline, and baseline plus test."""
    base = g.entity_link_edges(baseline_obs(spark, tables_dir))
    both = g.entity_link_edges(observations(spark, tables_dir, ll.BASELINE_FILES + ll.TEST_FILES))
    return (
        g.graph_size(base)
        .select(F.lit("baseline").alias("graph"), "*")
        .unionByName(g.graph_size(both).select(F.lit("combined").alias("graph"), "*"))
    )


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurrence edges with both ends' in-degrees."""
    obs = save_table(baseline_obs(spark, tables_dir).select("entityId", "linkId").distinct(), "baseline-pairs")
    return g.triplets(g.cooccurrence_edges(obs), neighbour_counts(obs))


def link_in_degrees(spark: SparkSession, tables_dir: str, direction: str = "in") -> DataFrame:
    """In-degree of every co-occurrence vertex: its neighbours with smaller names, or all with ``both``."""
    return neighbour_counts(baseline_obs(spark, tables_dir), direction)


def hub_graph(spark: SparkSession, tables_dir: str, above: int, direction: str = "in") -> tuple[DataFrame, DataFrame]:
    """The hubs (name, in_degree) and the co-occurrence edges among them; only hubs are paired."""
    obs = save_table(baseline_obs(spark, tables_dir).select("entityId", "linkId").distinct(), "baseline-pairs")
    hubs = save_table(neighbour_counts(obs, direction).where(F.col("in_degree") > above), "hubs")
    of_hubs = obs.join(hubs.select(F.col("name").alias("entityId")), "entityId", "left_semi")
    return hubs, save_table(g.cooccurrence_edges(of_hubs), "hub-edges")


def hub_subgraph(
    spark: SparkSession, tables_dir: str, above: int = HUB_IN_DEGREE, direction: str = "in"
) -> DataFrame:
    """Hub vertices (in-degree above ``above``) and the edges among them."""
    hubs, edges = hub_graph(spark, tables_dir, above, direction)
    return g.hub_subgraph(edges, hubs, above)


def remove_hubs(
    spark: SparkSession, tables_dir: str, above: int = HUB_IN_DEGREE, direction: str = "in"
) -> DataFrame:
    """Co-occurrence edges touching no hub, built from each link's first members only."""
    return g.edges_without_hubs(baseline_obs(spark, tables_dir), above, direction=direction)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity and link of all files with its component's smallest entity."""
    return cc.label_entities_and_links(observations(spark, tables_dir))


def resolved_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.resolve_entities(baseline_obs(spark, tables_dir))


def resolve_link_entities(spark: SparkSession, tables_dir: str, map_path: str | None = None) -> DataFrame:
    """Baseline entities sharing links, mapped to their group's smallest entity.

    The map is also written as ``(entity,representative)`` text lines.
    """
    mapping = resolved_map(spark, tables_dir)
    write_entity_map(mapping, map_path or work_path(spark, "entity-map"))
    return mapping


def resolve_entities_without_hubs(spark: SparkSession, tables_dir: str, above: int = HUB_IN_DEGREE) -> DataFrame:
    """Groups over the co-occurrence graph after removing hubs."""
    comps = cc.connected_components(g.edges_without_hubs(baseline_obs(spark, tables_dir), above))
    return comps.select(F.col("vertex").alias("entity"), F.col("component").alias("representative"))


def relabel_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline and test observations with entities replaced by representatives."""
    mapping = resolved_map(spark, tables_dir)
    obs = observations(spark, tables_dir, ll.BASELINE_FILES + ll.TEST_FILES)
    return g.relabel(obs, mapping).select("line_id", "file_name", "entityId", "linkId")


def scan_entity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the resolved map as text lines and read it back."""
    path = work_path(spark, "entity-map")
    write_entity_map(resolved_map(spark, tables_dir), path)
    return read_entity_map(spark, path)


def dense_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline entity and link names numbered 1..N in name order."""
    names = g.vertex_names(baseline_obs(spark, tables_dir), "entityId", "linkId")
    return g.dense_vertex_ids(names)


def hashed_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit ids hashed from names over all files; fails on a collision."""
    names = g.vertex_names(observations(spark, tables_dir), "entityId", "linkId")
    return g.hashed_vertex_ids(names)


def detect_link_growth(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = GROWTH_THRESHOLD,
    baseline_files: Sequence[str] = ll.BASELINE_FILES,
    test_files: Sequence[str] = ll.TEST_FILES,
) -> DataFrame:
    """Links gaining at least ``threshold`` distinct entities on the test day."""
    obs = observations(spark, tables_dir, list(baseline_files) + list(test_files))
    return degree_growth_alerts(ll.with_role(obs, baseline_files, test_files), threshold)


def detect_resolved_link_growth(
    spark: SparkSession, tables_dir: str, threshold: int = GROWTH_THRESHOLD, map_path: str | None = None
) -> DataFrame:
    """Growth after replacing entities by their group representative (saved map read back)."""
    if map_path is None:
        map_path = work_path(spark, "entity-map")
        write_entity_map(resolved_map(spark, tables_dir), map_path)
    mapping = read_entity_map(spark, map_path)
    obs = observations(spark, tables_dir, ll.BASELINE_FILES + ll.TEST_FILES)
    tagged = ll.with_role(g.relabel(obs, mapping), ll.BASELINE_FILES, ll.TEST_FILES)
    return degree_growth_alerts(tagged, threshold)


def link_growth_by_channel(spark: SparkSession, tables_dir: str, threshold: int = GROWTH_THRESHOLD) -> DataFrame:
    """Links gaining at least ``threshold`` distinct entities within one client channel on the test day."""
    lines = ll.read_lines(spark, tables_dir, list(ll.BASELINE_FILES + ll.TEST_FILES))
    rows = ll.read_by_header(lines, ll.header_line(spark, tables_dir), ("linkId", "channel", "entityId"))
    named = rows.where("linkId <> '' and channel <> '' and entityId <> ''")
    tagged = ll.with_role(named, ll.BASELINE_FILES, ll.TEST_FILES)
    grown = degree_growth_alerts(tagged, threshold, group=["channel"])
    return grown.select("linkId", "channel", "deg_baseline", "deg_combined", "delta")


def explain_link_growth(spark: SparkSession, tables_dir: str, threshold: int = GROWTH_THRESHOLD) -> DataFrame:
    """The new entities behind each growth alert, and what the baseline knew of them.

    ``known_group`` tells whether the entity belongs to the group of an entity
    that the link had in the baseline.
    """
    obs = ll.with_role(observations(spark, tables_dir, ll.BASELINE_FILES + ll.TEST_FILES), ll.BASELINE_FILES, ll.TEST_FILES)
    pairs = save_table(
        obs.groupBy("linkId", "entityId").agg(
            F.max("in_baseline").alias("in_baseline"), F.count_if(~F.col("in_baseline")).alias("test_lines")
        ),
        "link-pairs",
    )
    flagged = degree_growth_alerts(pairs, threshold).select("linkId")
    new = pairs.where("not in_baseline").join(flagged, "linkId", "left_semi").select("linkId", "entityId", "test_lines")
    old = pairs.where("in_baseline").select("linkId", "entityId")
    known = old.groupBy("entityId").agg(F.count(F.lit(1)).alias("baseline_links"))
    group = save_table(cc.resolve_entities(old).select(F.col("entity").alias("entityId"), "representative"), "entity-groups")
    groups_of_link = old.join(group, "entityId").select("linkId", "representative", F.lit(True).alias("known_group")).distinct()
    found = new.join(known, "entityId", "left").join(group, "entityId", "left").join(groups_of_link, ["linkId", "representative"], "left")
    return found.select(
        "linkId",
        "entityId",
        "test_lines",
        F.coalesce("baseline_links", F.lit(0)).cast("long").alias("baseline_links"),
        F.coalesce("known_group", F.lit(False)).alias("known_group"),
    )


def hub_removal_effect(spark: SparkSession, tables_dir: str, above: int = HUB_IN_DEGREE) -> DataFrame:
    """How far each group of linked entities falls apart without the entities that have over ``above`` neighbours."""
    obs = save_table(baseline_obs(spark, tables_dir).select("linkId", "entityId").distinct(), "baseline-pairs")
    groups = cc.resolve_entities(obs)
    _, others = g.non_hub_pairs(obs, above, direction="both")
    parts = cc.connected_components(g.edges_without_hubs(obs, above, direction="both"))
    named = (
        groups.join(others.select(F.col("name").alias("entity"), F.lit(True).alias("stays")), "entity", "left")
        .join(parts.withColumnRenamed("vertex", "entity"), "entity", "left")
        .select("representative", F.when(F.col("stays"), F.coalesce("component", "entity")).alias("part"))
    )
    sizes = named.groupBy("representative", "part").agg(F.count(F.lit(1)).alias("n"))
    in_part = F.when(F.col("part").isNotNull(), F.col("n"))
    return sizes.groupBy("representative").agg(
        F.sum("n").alias("n_entities"),
        F.coalesce(F.sum(F.when(F.col("part").isNull(), F.col("n"))), F.lit(0)).alias("n_hubs"),
        F.count("part").alias("n_parts"),
        F.coalesce(F.max(in_part), F.lit(0)).alias("largest_part"),
    )


def inspect_link_hubs(
    spark: SparkSession, tables_dir: str, above: int = HUB_IN_DEGREE, export_path: str | None = None
) -> DataFrame:
    """Hubs of the co-occurrence graph, numbered from 0, with their hub-only components.

    The node table and the hub-to-hub link table (source, target, weight by
    node index) are written as JSON for a force-directed plot.
    """
    hubs, hub_edges = hub_graph(spark, tables_dir, above)
    nodes = number_rows(hubs, [F.col("name")], name="node_index", start=0)
    comps = cc.connected_components(hub_edges)
    labelled = save_table(
        nodes.join(comps.withColumnRenamed("vertex", "name"), "name", "left").select(
            F.col("name").alias("entity"),
            "node_index",
            "in_degree",
            F.coalesce(F.col("component"), F.col("name")).alias("component"),
        ),
        "hub-nodes",
    )
    out = export_path or work_path(spark, "hub-plot")
    labelled.write.mode("errorifexists").json(f"{out}/nodes")
    idx = labelled.select("entity", "node_index")
    links = (
        hub_edges.join(idx.withColumnRenamed("entity", "src").withColumnRenamed("node_index", "source"), "src")
        .join(idx.withColumnRenamed("entity", "dst").withColumnRenamed("node_index", "target"), "dst")
        .select("source", "target", "weight")
    )
    links.write.mode("errorifexists").json(f"{out}/links")
    return labelled


def daily_link_growth_scan(
    spark: SparkSession,
    tables_dir: str,
    test_files: Sequence[str] = SCAN_TEST_FILES,
    baseline_days: int = SCAN_BASELINE_DAYS,
    threshold: int = GROWTH_THRESHOLD,
) -> DataFrame:
    """Growth alerts of each test file against the ``baseline_days`` files before it.

    All test files are handled in one pass: a small assignment table (one row
    per test file and file it reads, bounded by the number of files) is
    broadcast and joined to the observations, and the growth aggregation is
    grouped by test file.
    """
    files = file_names(spark, tables_dir)
    rows = []
    for t in test_files:
        if t not in files:
            continue
        i = files.index(t)
        rows.append((t, t, False))
        rows.extend((t, f, True) for f in files[max(0, i - baseline_days) : i])
    plan = spark.createDataFrame(rows, "test_file string, file_name string, in_baseline boolean")
    obs = observations(spark, tables_dir, sorted({r[1] for r in rows}))
    tagged = obs.join(F.broadcast(plan), "file_name")
    return degree_growth_alerts(tagged, threshold, group=("test_file",))


def update_entity_map(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add every daily file in turn to the saved entity map; one row per file and map row that it added or changed."""
    store = store or work_path(spark, "entity-map")
    added = []
    for name in file_names(spark, tables_dir):
        changes = eu.add_day(spark, store, name, observations(spark, tables_dir, [name]))
        added.append(changes.select(F.lit(name).alias("file_name"), "entity", "old_representative", "representative"))
    return reduce(DataFrame.unionByName, added)


def link_growth_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New entities per link and daily file against every number of files before it, from stored daily sketches."""
    sketches = save_table(daily_sketches(observations(spark, tables_dir)), "link-days")
    return growth_by_history(sketches, file_names(spark, tables_dir)).withColumnRenamed("test_day", "test_file")


def approx_link_entity_counts(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct entities per link from mergeable HLL sketches, no (link, entity) shuffle.

    With ``2 ** lg_k`` registers the relative standard error is about
    ``1.04 / 2 ** (lg_k / 2)`` (0.8 % for the default); small links stay in the
    sketch's exact list mode, so their counts are exact.
    """
    obs = observations(spark, tables_dir)
    sk = obs.groupBy("linkId").agg(F.hll_sketch_agg("entityId", lg_k).alias("_sk"))
    return sk.select("linkId", F.hll_sketch_estimate("_sk").cast("long").alias("approx_entities"))


# --- DuckDB statements of the same results -------------------------------------------

OBS_CTE = """
hdr AS (SELECT header_line FROM link_log_header),
parsed AS (
  SELECT line_id, file_name, line, string_split(replace(line, '"', ''), ',') AS f FROM link_log_lines
),
obs AS (
  SELECT line_id, file_name, f[4] AS entityId, f[1] AS linkId FROM parsed
  WHERE len(f) >= 4 AND f[1] <> '' AND f[4] <> '' AND line <> (SELECT header_line FROM hdr)
),
base AS (
  SELECT * FROM obs WHERE file_name IN ('applog-02-25.csv.gz', 'applog-02-26.csv.gz',
                                        'applog-02-27.csv.gz', 'applog-02-28.csv.gz')
),
test AS (SELECT * FROM obs WHERE file_name = 'applog-02-23.csv.gz'),
inc AS (SELECT DISTINCT entityId, linkId FROM base),
cooc AS (
  SELECT a.entityId AS src, b.entityId AS dst, count(*)::BIGINT AS weight
  FROM inc a JOIN inc b ON a.linkId = b.linkId AND a.entityId < b.entityId GROUP BY ALL
),
deg AS (
  SELECT name, sum(i)::BIGINT AS in_degree FROM (
    SELECT dst AS name, 1 AS i FROM cooc UNION ALL SELECT src AS name, 0 AS i FROM cooc
  ) GROUP BY name
)
"""

SCAN_LINK_LOG_SQL = """
SELECT line_id, file_name, f[1] AS linkId, f[4] AS entityId
FROM (SELECT line_id, file_name, string_split(replace(line, '"', ''), ',') AS f FROM link_log_lines)"""

ENTITY_LINK_GRAPH_SQL = f"""WITH {OBS_CTE}
SELECT entityId AS src, linkId AS dst, count(*)::BIGINT AS weight FROM base GROUP BY ALL"""

COOCCURRENCE_GRAPH_SQL = f"""WITH {OBS_CTE} SELECT src, dst, weight FROM cooc"""

GRAPH_SIZE_SQL = f"""WITH {OBS_CTE},
both_obs AS (SELECT * FROM base UNION ALL SELECT * FROM test)
SELECT 'baseline' AS graph,
  (SELECT count(*) FROM (SELECT entityId AS n FROM base UNION SELECT linkId FROM base))::BIGINT AS num_vertices,
  (SELECT count(*) FROM (SELECT DISTINCT entityId, linkId FROM base))::BIGINT AS num_edges
UNION ALL
SELECT 'combined',
  (SELECT count(*) FROM (SELECT entityId AS n FROM both_obs UNION SELECT linkId FROM both_obs))::BIGINT,
  (SELECT count(*) FROM (SELECT DISTINCT entityId, linkId FROM both_obs))::BIGINT"""

LINK_IN_DEGREES_SQL = f"""WITH {OBS_CTE} SELECT name, in_degree FROM deg"""

GRAPH_TRIPLETS_SQL = f"""WITH {OBS_CTE}
SELECT c.src, c.dst, c.weight, s.in_degree AS src_in_degree, d.in_degree AS dst_in_degree
FROM cooc c JOIN deg s ON c.src = s.name JOIN deg d ON c.dst = d.name"""

HUB_SUBGRAPH_SQL = f"""WITH {OBS_CTE},
hub AS (SELECT name FROM deg WHERE in_degree > 10)
SELECT 'vertex' AS kind, name AS src, NULL::VARCHAR AS dst, NULL::BIGINT AS weight FROM hub
UNION ALL
SELECT 'edge', src, dst, weight FROM cooc
WHERE src IN (SELECT name FROM hub) AND dst IN (SELECT name FROM hub)"""

REMOVE_HUBS_SQL = f"""WITH {OBS_CTE},
hub AS (SELECT name FROM deg WHERE in_degree > 10)
SELECT src, dst, weight FROM cooc
WHERE src NOT IN (SELECT name FROM hub) AND dst NOT IN (SELECT name FROM hub)"""

DENSE_VERTEX_IDS_SQL = f"""WITH {OBS_CTE},
names AS (SELECT entityId AS name FROM base UNION SELECT linkId FROM base)
SELECT row_number() OVER (ORDER BY name)::BIGINT AS id, name FROM names"""

DETECT_LINK_GROWTH_SQL = f"""WITH {OBS_CTE},
tagged AS (
  SELECT linkId, entityId, bool_or(role) AS in_base FROM (
    SELECT linkId, entityId, true AS role FROM base UNION ALL SELECT linkId, entityId, false FROM test
  ) GROUP BY ALL
),
d AS (
  SELECT linkId, count(*) FILTER (WHERE in_base)::BIGINT AS deg_baseline, count(*)::BIGINT AS deg_combined
  FROM tagged GROUP BY linkId
)
SELECT linkId, deg_baseline, deg_combined, (deg_combined - deg_baseline)::BIGINT AS delta
FROM d WHERE deg_combined - deg_baseline >= 3"""

DAILY_LINK_GROWTH_SCAN_SQL = f"""WITH {OBS_CTE},
files AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS i FROM (SELECT DISTINCT file_name FROM link_log_lines)),
tests AS (SELECT file_name AS test_file, i FROM files
          WHERE file_name IN ('applog-02-26.csv.gz', 'applog-02-27.csv.gz', 'applog-02-28.csv.gz')),
plan AS (
  SELECT t.test_file, f.file_name, f.i < t.i AS in_base FROM tests t JOIN files f
    ON f.i BETWEEN t.i - 4 AND t.i
),
tagged AS (
  SELECT p.test_file, o.linkId, o.entityId, bool_or(p.in_base) AS in_base
  FROM obs o JOIN plan p ON o.file_name = p.file_name GROUP BY ALL
),
d AS (
  SELECT test_file, linkId, count(*) FILTER (WHERE in_base)::BIGINT AS deg_baseline,
         count(*)::BIGINT AS deg_combined FROM tagged GROUP BY ALL
)
SELECT test_file, linkId, deg_baseline, deg_combined, (deg_combined - deg_baseline)::BIGINT AS delta
FROM d WHERE deg_combined - deg_baseline >= 3"""

RESOLVE_LINK_ENTITIES_SQL = f"""WITH RECURSIVE {OBS_CTE},
edges AS (SELECT src AS a, dst AS b FROM cooc UNION SELECT dst, src FROM cooc),
reach(v, r) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, reach.r FROM reach JOIN edges e ON reach.v = e.a
)
SELECT v AS entity, min(r) AS representative FROM reach GROUP BY v"""
