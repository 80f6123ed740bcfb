"""Org communities by label propagation, and the browser alerts they suppress.

The graph has three kinds of vertex, keyed ``Org:<org>``, ``IP:<address>`` and
``browserId:<browser>``. Each distinct (org, feature) pair is an edge, and two
orgs sharing a feature get one more edge per shared feature. Label propagation
(Raghavan et al., 2007) starts every vertex with its own key; in each of a
fixed number of synchronous rounds every vertex with edges takes the label
with the most votes from its neighbours (each edge votes once, in both
directions), ties going to the smallest label.

The org-to-org edges are never built for propagation. The votes an org gets
through them equal, for each of its features, the number of other orgs on that
feature carrying each label. So each round counts labels per feature (a
histogram, aggregated before the shuffle) and joins it back to the feature's
orgs, subtracting the org's own label once per feature.

Joining a histogram back to every member costs members x distinct labels,
which is quadratic for a feature shared by a large share of all orgs (a public
address, a kiosk browser), above all in the first round, when every org still
has its own label. Features with more than ``hot_members`` orgs are therefore
handled differently, and still exactly:

* orgs are grouped by their set of hot features (their signature), and the
  votes a signature has for a label are the sum over its features' histograms;
* an org's candidate labels are those of its small features, its features' own
  labels and its own label; for these the exact score is the local votes plus a
  lookup in the histogram of each of its hot features;
* any other label scores exactly what its signature has for it, so the best of
  them is the signature's first label, by votes and then label, that is not a
  candidate. With c candidates it lies within the first c + 1, and
  :mod:`logsignal.operators.threshold_search` finds these from the heads of the single
  histograms, which are ranked once per round.

Work per round is then linear in the incidences (times ``hot_members`` for the
small features) plus the heads read for the distinct signatures.
Everything accepts optional ``scope`` columns, so several independent graphs
(for example one per baseline length) propagate in the same jobs.

The rounds work on numbers in the order of the vertex names, which take less room in
every shuffle than the names and settle ties alike; names are put back at the end.

Alerts: the old rule flags a browser seen with more than one org, the new rule
one seen with more than one community.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.operators.graph import pairs_within_groups
from logsignal.operators.ranking import number_rows
from logsignal.operators.threshold_search import ranked_lists, top_sums
from logsignal.runtime import RoundKeeper, cut_lineage

ROUNDS = 5
# Features with more member orgs than this skip the per-member histogram join.
HOT_MEMBERS = 1000
ORG = "Org"
FEATURE_TYPES = (("Br", "browserId"), ("IP", "IP"))


def vertex_key(kind: F.Column | str, value: F.Column | str) -> F.Column:
    k = F.lit(kind) if isinstance(kind, str) else kind
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k, F.lit(":"), v)


def entity_features(
    logins: DataFrame,
    entity: str = "orgId",
    features: Sequence[tuple[str, str]] = FEATURE_TYPES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """entity, entity_type, feature, feature_type: one row per login and non-null feature."""
    rows = logins.where(F.col(entity).isNotNull()).select(
        *scope,
        F.col(entity).alias("entity"),
        F.explode(
            F.array(*[F.struct(F.col(c).alias("feature"), F.lit(t).alias("feature_type")) for c, t in features])
        ).alias("f"),
    )
    return rows.where(F.col("f.feature").isNotNull()).select(
        *scope, "entity", F.lit(ORG).alias("entity_type"), "f.feature", "f.feature_type"
    )


def typed_vertices(features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """id, entity, entityType for every distinct org and feature value."""
    orgs = features.select(*scope, F.col("entity"), F.col("entity_type").alias("entityType"))
    feats = features.select(*scope, F.col("feature").alias("entity"), F.col("feature_type").alias("entityType"))
    both = orgs.unionByName(feats).distinct()
    return both.select(*scope, vertex_key(F.col("entityType"), F.col("entity")).alias("id"), "entity", "entityType")


def incidence(features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct (org key, feature key) pairs."""
    return features.select(
        *scope,
        vertex_key(F.col("entity_type"), F.col("entity")).alias("org"),
        vertex_key(F.col("feature_type"), F.col("feature")).alias("f"),
    ).distinct()


def shared_feature_edges(features: DataFrame) -> DataFrame:
    """src < dst org pairs sharing features; votes = number of distinct shared features."""
    members = features.select(
        vertex_key(F.col("feature_type"), F.col("feature")).alias("g"), F.col("entity").alias("m")
    ).distinct()
    pairs = pairs_within_groups(members, "g", "m")
    return pairs.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.count(F.lit(1)).alias("votes"))


def community_graph(features: DataFrame) -> DataFrame:
    """kind, src, dst, weight, votes: org-feature edges and org-org edges."""
    of = features.groupBy(
        vertex_key(F.col("entity_type"), F.col("entity")).alias("src"),
        vertex_key(F.col("feature_type"), F.col("feature")).alias("dst"),
    ).agg(F.count(F.lit(1)).alias("weight"))
    of = of.select(F.lit("org_feature").alias("kind"), "src", "dst", "weight", F.lit(1).cast("long").alias("votes"))
    oo = shared_feature_edges(features).select(
        F.lit("org_org").alias("kind"),
        vertex_key(ORG, "src").alias("src"),
        vertex_key(ORG, "dst").alias("dst"),
        F.col("votes").alias("weight"),
        F.col("votes"),
    )
    return of.unionByName(oo)


def _best(votes: DataFrame, scope: Sequence[str]) -> DataFrame:
    summed = votes.groupBy(*scope, "id", "label").agg(F.sum("votes").alias("votes")).where(F.col("votes") > 0)
    pick = summed.groupBy(*scope, "id").agg(F.min(F.struct((-F.col("votes")).alias("nv"), F.col("label"))).alias("b"))
    return pick.select(*scope, "id", F.col("b.label").alias("new_label"))


def _renamed(rows: DataFrame, names: DataFrame, columns: Sequence[str], old: str, new: str) -> DataFrame:
    """``rows`` with ``columns`` turned from the column ``old`` of ``names`` into ``new``; null where it is not found."""
    for c in columns:
        others = [o for o in rows.columns if o != c]
        found = rows.join(names.select(F.col(old).alias(c), F.col(new).alias("_new")), c, "left")
        rows = found.select(*others, F.col("_new").alias(c))
    return rows


def label_propagation(
    vertices: DataFrame,
    inc: DataFrame,
    rounds: int = ROUNDS,
    scope: Sequence[str] = (),
    hot_members: int = HOT_MEMBERS,
) -> DataFrame:
    """id, entityType, label after ``rounds`` synchronous rounds.

    ``vertices`` holds (scope..., id, entityType); ``inc`` the distinct
    (scope..., org, f) incidences. Features with more than ``hot_members``
    orgs take the signature path described in the module notes. Labels are
    kept between rounds by :class:`~logsignal.runtime.RoundKeeper`.
    """
    keys = [*scope, "id"]
    vertices, inc = cut_lineage(vertices.select(*keys, "entityType")), cut_lineage(inc.select(*scope, "org", "f"))
    names = vertices.select("id").unionByName(inc.select(F.explode(F.array("org", "f")).alias("id"))).distinct()
    names = cut_lineage(number_rows(names, [F.col("id")], name="number"))
    numbered = _renamed(vertices, names, ["id"], "id", "number")
    labels = cut_lineage(numbered.select(*keys, "entityType", F.col("id").alias("label")))
    inc = _renamed(inc, names, ["org", "f"], "id", "number")
    members = inc.groupBy(*scope, "f").agg(F.count(F.lit(1)).alias("_m"))
    inc = cut_lineage(
        inc.select(*scope, "org", "f")
        .join(members, [*scope, "f"])
        .select(*scope, "org", "f", (F.col("_m") > F.lit(hot_members)).alias("hot"))
    )
    any_hot = inc.where(F.col("hot")).limit(1).count() > 0
    if any_hot:
        # Orgs with at least one hot feature, keyed by the sorted list of those features.
        org_sig = cut_lineage(
            inc.where(F.col("hot"))
            .groupBy(*scope, F.col("org").alias("id"))
            .agg(F.array_sort(F.collect_list("f")).alias("sig"))
        )
        sig_members = cut_lineage(
            org_sig.select(*scope, "sig").distinct().select(*scope, "sig", F.explode("sig").alias("f"))
        )
    keeper = RoundKeeper()
    for _ in range(rounds):
        lab = labels.select(*keys, "label")
        org_lab = inc.join(lab.withColumnRenamed("id", "org").withColumnRenamed("label", "org_label"), [*scope, "org"])
        f_lab = lab.withColumnRenamed("id", "f").withColumnRenamed("label", "f_label")
        # Each feature's label histogram over its orgs; also the votes the feature itself receives.
        hist = org_lab.groupBy(*scope, "f", "hot", F.col("org_label").alias("label")).agg(
            F.count(F.lit(1)).alias("votes")
        )
        feature_votes = hist.select(*scope, F.col("f").alias("id"), "label", "votes")
        # Votes an org gets locally: small features' histograms, its features' labels, minus its own label per feature.
        small = inc.where(~F.col("hot")).join(hist.where(~F.col("hot")).drop("hot"), [*scope, "f"])
        local = (
            small.select(*scope, F.col("org").alias("id"), "label", "votes")
            .unionByName(
                inc.join(f_lab, [*scope, "f"]).select(
                    *scope, F.col("org").alias("id"), F.col("f_label").alias("label"), F.lit(1).cast("long").alias("votes")
                )
            )
            .unionByName(
                org_lab.select(
                    *scope, F.col("org").alias("id"), F.col("org_label").alias("label"), F.lit(-1).cast("long").alias("votes")
                )
            )
        )
        if not any_hot:
            best = _best(feature_votes.unionByName(local), scope)
        else:
            cand = local.groupBy(*keys, "label").agg(F.sum("votes").alias("votes"))
            lists = ranked_lists(hist.where(F.col("hot")).drop("hot"), [*scope, "f"])
            hot_cand = cand.join(org_sig, keys)
            in_lists = (
                hot_cand.select(*keys, "label", F.explode("sig").alias("f"))
                .join(lists.select(*scope, "f", "label", "votes"), [*scope, "f", "label"])
                .select(*keys, "label", "votes")
            )
            exact = cand.unionByName(in_lists)
            need = hot_cand.groupBy(*keys, "sig").agg((F.count(F.lit(1)) + 1).alias("k"))
            head = top_sums(sig_members, need.groupBy(*scope, "sig").agg(F.max("k").alias("k")), lists, scope)
            outside = (
                need.select(*keys, "sig", F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"))).alias("r"))
                .join(head, [*scope, "sig", "r"])
                .join(cand.select(*keys, "label"), [*keys, "label"], "left_anti")
                .select(*keys, "label", "votes")
            )
            best = _best(feature_votes.unionByName(exact).unionByName(outside), scope)
        labels = keeper.keep(
            labels.join(best, keys, "left").select(
                *keys, "entityType", F.coalesce(F.col("new_label"), F.col("label")).alias("label")
            )
        )
    named = cut_lineage(_renamed(labels, names, ["id", "label"], "number", "id").select(*keys, "entityType", "label"))
    keeper.release()
    return named


def org_communities(labels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """entity (org without prefix), label for every org vertex."""
    return labels.where(F.col("entityType") == ORG).select(
        *scope, F.substring(F.col("id"), len(ORG) + 2, 1 << 30).alias("entity"), "label"
    )


def attach_communities(test_logins: DataFrame, communities: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct test logins of orgs that have a community, with that label."""
    comm = communities.select(*scope, F.col("entity").alias("orgId"), "label")
    return test_logins.distinct().join(comm, [*scope, "orgId"])


def browser_org_alerts(attached: DataFrame, browser: str = "Br", org: str = "orgId") -> DataFrame:
    """Per browser: its orgs sorted and joined with ';', and their number."""
    return attached.where(F.col(browser).isNotNull()).groupBy(browser).agg(
        F.array_join(F.array_sort(F.collect_set(org)), ";").alias("orgs"),
        F.count_distinct(org).alias("old_count"),
    )


def browser_community_alerts(attached: DataFrame, browser: str = "Br") -> DataFrame:
    """Per browser: its community labels sorted and joined with ';', and their number."""
    return attached.where(F.col(browser).isNotNull()).groupBy(browser).agg(
        F.array_join(F.array_sort(F.collect_set("label")), ";").alias("labels"),
        F.count_distinct("label").alias("new_count"),
    )


def compare_alerts(attached: DataFrame, browser: str = "Br", org: str = "orgId", scope: Sequence[str] = ()) -> DataFrame:
    """Per browser: old_count (distinct orgs) and new_count (distinct labels), one aggregation."""
    return attached.where(F.col(browser).isNotNull()).groupBy(*scope, browser).agg(
        F.count_distinct(org).alias("old_count"), F.count_distinct("label").alias("new_count")
    )


def alert_efficacy(compared: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """old_alerts, new_alerts, improved counted in one pass over the comparison."""
    return compared.groupBy(*scope).agg(
        F.count_if(F.col("old_count") > 1).alias("old_alerts"),
        F.count_if(F.col("new_count") > 1).alias("new_alerts"),
        F.count_if(F.col("old_count") > F.col("new_count")).alias("improved"),
    )


def top_communities(communities: DataFrame, k: int = 50) -> DataFrame:
    """label, count, rank of the ``k`` labels with most distinct orgs (ties by label)."""
    from logsignal.operators.ranking import top_k

    sizes = communities.groupBy("label").agg(F.count_distinct("entity").alias("count"))
    return top_k(sizes, [F.col("count").desc(), F.col("label").asc()], k).select("label", "count", "rank")
