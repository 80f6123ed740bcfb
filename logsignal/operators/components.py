"""Connected components of large undirected graphs, and entity resolution.

Components are found with the large-star / small-star rounds of Kiveris et al.
(*Connected Components in MapReduce and Beyond*, 2014). Each round is a few
aggregations and joins over the edge table; the number of rounds grows with
the logarithm of the component size rather than its diameter. Each round's
edges and the result are written to the shared folder, so lineage stays
one round long and a lost executor costs at most one round.

Vertices are strings and the component label is the smallest vertex name of
the component in byte order.

Entity resolution never materialises the pairs of entities sharing a link:
each entity of a link is joined to that link's smallest entity ("star edges"),
which gives the same components from ``m - 1`` edges per link instead of
``m(m-1)/2``.

Joins of edges with edges are always shuffled: a broadcast in each of many rounds
adds up in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.runtime import RoundKeeper, cut_lineage

MAX_ROUNDS = 64


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("v").alias("x"), F.col("u").alias("y")).unionByName(
        e.select(F.col("u").alias("x"), F.col("v").alias("y"))
    )
    mins = both.groupBy("x").agg(F.min("y").alias("my")).select(
        "x", F.least(F.col("x"), F.col("my")).alias("m")
    )
    out = both.where(F.col("y") > F.col("x")).join(mins.hint("merge"), "x").select(
        F.col("y").alias("v"), F.col("m").alias("u")
    )
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("v").agg(F.min("u").alias("m"))
    joined = e.join(mins.hint("merge"), "v")
    out = joined.select(
        F.explode(
            F.array(
                F.struct(F.col("u").alias("v"), F.col("m").alias("u")),
                F.struct(F.col("v").alias("v"), F.col("m").alias("u")),
            )
        ).alias("e")
    ).select("e.v", "e.u")
    return out.where(F.col("v") != F.col("u")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum of an edge set: unequal values prove two sets differ."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("v", "u").cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def _differs(a: DataFrame, b: DataFrame) -> bool:
    """Whether two sets of distinct edges differ, row by row."""
    return a.join(b.hint("merge"), ["v", "u"], "left_anti").limit(1).count() > 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """vertex, component for every vertex touched by an edge; direction is ignored.

    Vertices may be strings or numbers. The rounds stop when the edge set no
    longer changes: count and hash sum are compared after each round, and only
    when both agree does a join confirm it. Raises ``RuntimeError`` if the
    rounds have not converged after ``max_rounds``.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    e = cut_lineage(e.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    loops = e.where(F.col("v") == F.col("u")).select(F.col("v").alias("vertex"))
    e = e.where(F.col("v") != F.col("u"))
    keeper = RoundKeeper()
    before = _fingerprint(e)
    converged = before[0] == 0
    for _ in range(max_rounds):
        if converged:
            break
        nxt = keeper.keep(_small_star(_large_star(e)))
        after = _fingerprint(nxt)
        converged = after == before and not _differs(nxt, e)
        e, before = nxt, after
    if not converged:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At the fixed point every component is a star around its smallest vertex.
    pointers = e.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
    roots = e.select(F.col("u").alias("vertex")).unionByName(loops).distinct()
    alone = roots.join(pointers.hint("merge"), "vertex", "left_anti").select("vertex", F.col("vertex").alias("component"))
    labelled = cut_lineage(pointers.unionByName(alone))
    keeper.release()
    return labelled


def link_star_edges(members: DataFrame, group: str = "linkId", member: str = "entityId") -> DataFrame:
    """src, dst: every member of a group joined to the group's smallest member.

    ``members`` holds (group, member) rows; groups of one member give no edge.
    """
    distinct = members.select(group, member).where(F.col(member).isNotNull()).distinct()
    root = distinct.groupBy(group).agg(F.min(member).alias("_root"))
    return (
        distinct.join(root, group)
        .where(F.col(member) != F.col("_root"))
        .select(F.col(member).alias("src"), F.col("_root").alias("dst"))
        .distinct()
    )


def resolve_entities(obs: DataFrame, entity: str = "entityId", link: str = "linkId") -> DataFrame:
    """entity, representative for every entity sharing a link with another entity.

    The representative is the smallest entity name of the connected group.
    """
    star = link_star_edges(obs.select(F.col(link).alias("g"), F.col(entity).alias("m")), "g", "m")
    comps = connected_components(star)
    return comps.select(F.col("vertex").alias("entity"), F.col("component").alias("representative"))


def label_entities_and_links(obs: DataFrame, entity: str = "entityId", link: str = "linkId") -> DataFrame:
    """kind, name, component over the entity-to-link graph; every vertex appears.

    Components are computed among entities (star edges per link); an entity on
    no shared link is its own component, and a link takes the component of its
    entities.
    """
    members = obs.select(F.col(link).alias("g"), F.col(entity).alias("m")).distinct()
    comps = connected_components(link_star_edges(members, "g", "m"))
    ents = members.select(F.col("m").alias("vertex")).distinct()
    ent_comp = ents.join(comps, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
    link_root = members.groupBy("g").agg(F.min("m").alias("vertex"))
    link_comp = link_root.join(ent_comp, "vertex").select(F.col("g").alias("name"), "component")
    return ent_comp.select(F.lit("entity").alias("kind"), F.col("vertex").alias("name"), "component").unionByName(
        link_comp.select(F.lit("link").alias("kind"), "name", "component")
    )
