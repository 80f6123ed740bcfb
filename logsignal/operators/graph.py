"""Graphs as DataFrames: edge tables ``(src, dst, weight)`` and vertex tables.

No graph framework is needed; every operator is a few joins and aggregations.

The co-occurrence graph links two entities when they share a link. A link with
``m`` entities yields ``m(m-1)/2`` pairs, so one popular link could put a
quadratic amount of work into one task. :func:`pair_blocks` therefore cuts
groups into slices and joins every two slices apart, so a task's share is
bounded by the slice size and not by the group. Connectivity questions
do not need the pairs at all and use star edges instead (see
``components.link_star_edges``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.operators.ranking import number_rows, top_k_per_group

PAIR_CHUNK = 1024


def entity_link_edges(obs: DataFrame, entity: str = "entityId", link: str = "linkId") -> DataFrame:
    """src (entity), dst (link), weight: one edge per distinct pair, weighted by row count."""
    return obs.groupBy(F.col(entity).alias("src"), F.col(link).alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def graph_size(edges: DataFrame) -> DataFrame:
    """num_vertices, num_edges of an edge table (src, dst) with distinct rows per pair.

    Source and destination names count as one vertex set.
    """
    names = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    tagged = names.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    return tagged.agg(
        F.sum("v").cast("long").alias("num_vertices"), F.sum("e").cast("long").alias("num_edges")
    )


def pair_blocks(members: DataFrame, group: str, member: str, chunk: int = PAIR_CHUNK) -> tuple[DataFrame, DataFrame]:
    """The two sides of the pair join, keyed by (group, block i, block j), i <= j.

    A group is cut into slices of about ``chunk`` members, and every two slices
    meet in a block of their own. A block makes at most about ``chunk`` squared
    pairs, however large its group.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_m"))
    slices = F.ceil(F.col("_m") / F.lit(chunk)).cast("int")
    sized = members.join(sizes, group).select(
        group, member, slices.alias("_slices"), F.pmod(F.xxhash64(F.col(member)), slices).cast("int").alias("_slice")
    )
    left = sized.select(
        group, F.col(member).alias("_x"), F.col("_slice").alias("_i"), F.explode(F.sequence("_slice", F.col("_slices") - 1)).alias("_j")
    )
    right = sized.select(
        group, F.col(member).alias("_y"), F.col("_slice").alias("_j"), F.explode(F.sequence(F.lit(0), "_slice")).alias("_i")
    )
    return left, right


def pairs_within_groups(
    members: DataFrame, group: str, member: str, chunk: int = PAIR_CHUNK
) -> DataFrame:
    """(group, a, b) for every pair ``a < b`` of distinct members of each group.

    ``members`` must hold distinct (group, member) rows; see :func:`pair_blocks`
    for how the pairs of a large group spread over many tasks.
    """
    left, right = pair_blocks(members, group, member, chunk)
    met = left.join(right, [group, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y")))
    return met.select(group, F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))


def cooccurrence_edges(
    obs: DataFrame, entity: str = "entityId", link: str = "linkId", chunk: int = PAIR_CHUNK
) -> DataFrame:
    """src < dst entity pairs sharing a link; weight = number of distinct shared links."""
    members = obs.select(F.col(link).alias("g"), F.col(entity).alias("m")).distinct()
    pairs = pairs_within_groups(members, "g", "m", chunk)
    return pairs.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def in_degrees(edges: DataFrame, direction: str = "in") -> DataFrame:
    """name, in_degree for every end of ``edges``; in_degree counts edges pointing to it.

    With ``direction="both"`` outgoing edges count too, which gives a vertex's
    number of neighbours. One aggregation over both ends: each edge contributes
    1 to its destination and 0 (or 1) to its source, so sources without
    incoming edges are listed as well.
    """
    out = int(checked_direction(direction) == "both")
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("name"), F.lit(1).alias("i")),
                F.struct(F.col("src").alias("name"), F.lit(out).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.name").alias("name")).agg(F.sum("e.i").cast("long").alias("in_degree"))


def triplets(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Edges with the in-degrees of both ends."""
    s = degrees.select(F.col("name").alias("src"), F.col("in_degree").alias("src_in_degree"))
    d = degrees.select(F.col("name").alias("dst"), F.col("in_degree").alias("dst_in_degree"))
    return edges.join(s, "src").join(d, "dst").select(
        "src", "dst", "weight", "src_in_degree", "dst_in_degree"
    )


def hubs(degrees: DataFrame, above: int = 10) -> DataFrame:
    """Vertices whose in-degree exceeds ``above``."""
    return degrees.where(F.col("in_degree") > above).select("name")


def edges_within(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``vertices`` (name)."""
    v = vertices.select("name")
    return edges.join(v.withColumnRenamed("name", "src"), "src", "left_semi").join(
        v.withColumnRenamed("name", "dst"), "dst", "left_semi"
    )


def edges_avoiding(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges touching none of ``vertices`` (name)."""
    v = vertices.select("name")
    return edges.join(v.withColumnRenamed("name", "src"), "src", "left_anti").join(
        v.withColumnRenamed("name", "dst"), "dst", "left_anti"
    )


def hub_subgraph(edges: DataFrame, degrees: DataFrame, above: int = 10) -> DataFrame:
    """kind 'vertex' rows for every hub and kind 'edge' rows for hub-to-hub edges."""
    h = hubs(degrees, above)
    verts = h.select(
        F.lit("vertex").alias("kind"),
        F.col("name").alias("src"),
        F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("long").alias("weight"),
    )
    inner = edges_within(edges, h).select(F.lit("edge").alias("kind"), "src", "dst", "weight")
    return verts.unionByName(inner)


def remove_hubs(edges: DataFrame, degrees: DataFrame, above: int = 10) -> DataFrame:
    """Edges with neither end a hub, hubs counted on the whole graph."""
    return edges_avoiding(edges, hubs(degrees, above)).select("src", "dst", "weight")


def checked_direction(direction: str) -> str:
    if direction not in ("in", "both"):
        raise ValueError(f"direction is 'in' or 'both', not {direction!r}")
    return direction


def non_hub_pairs(
    obs: DataFrame,
    above: int = 10,
    entity: str = "entityId",
    link: str = "linkId",
    chunk: int = PAIR_CHUNK,
    direction: str = "in",
) -> tuple[DataFrame, DataFrame]:
    """(g, a, b) pairs that decide who is a hub, and the names of all entities that are none.

    Only a head of each link has to be paired, as its other members are hubs
    for certain. Counting smaller neighbours (``in``), the member at position
    ``p`` in name order has at least ``p - 1``, so the head is the first
    ``above + 1`` members. Counting all neighbours (``both``), every member of
    a link with more than ``above + 1`` members is a hub, so such a link has no
    head and others are all head. An entity in the head of all its links finds
    all its neighbours of that kind in those heads, and two such entities meet
    in every link they share, so the pairs give exact degrees and weights. At
    most ``(above + 1) * above / 2`` pairs are built per link, however large.
    """
    members = obs.select(F.col(link).alias("g"), F.col(entity).alias("m")).where(F.col("m").isNotNull()).distinct()
    if checked_direction(direction) == "in":
        head = top_k_per_group(members, ["g"], [F.col("m").asc()], above + 1, name="_pos").select("g", "m")
    else:
        small = members.groupBy("g").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= above + 1)
        head = members.join(small, "g", "left_semi")
    links = members.groupBy("m").agg(F.count(F.lit(1)).alias("_links"))
    heads = head.groupBy("m").agg(F.count(F.lit(1)).alias("_heads"))
    in_all_heads = links.join(heads, "m").where(F.col("_links") == F.col("_heads")).select("m")
    pairs = pairs_within_groups(head, "g", "m", chunk)
    counted = F.array("b") if direction == "in" else F.array("a", "b")
    near = pairs.select("a", "b").distinct().select(F.explode(counted).alias("m"))
    degrees = near.groupBy("m").agg(F.count(F.lit(1)).alias("_n"))
    keep = in_all_heads.join(degrees, "m", "left").where(F.coalesce(F.col("_n"), F.lit(0)) <= above)
    return pairs, keep.select(F.col("m").alias("name"))


def edges_without_hubs(
    obs: DataFrame,
    above: int = 10,
    entity: str = "entityId",
    link: str = "linkId",
    chunk: int = PAIR_CHUNK,
    direction: str = "in",
) -> DataFrame:
    """The co-occurrence edges of ``obs`` with neither end a hub, without building all pairs.

    Equal to ``edges_avoiding(edges, hubs(in_degrees(edges, direction), above))``
    for ``edges = cooccurrence_edges(obs)``.
    """
    pairs, keep = non_hub_pairs(obs, above, entity, link, chunk, direction)
    kept = pairs.join(keep.withColumnRenamed("name", "a"), "a", "left_semi").join(
        keep.withColumnRenamed("name", "b"), "b", "left_semi"
    )
    return kept.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def vertex_names(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("name")).distinct()


def dense_vertex_ids(names: DataFrame) -> DataFrame:
    """id 1..N following name in byte order; numbering is partition independent."""
    return number_rows(names.select("name").distinct(), [F.col("name")], name="id").select("id", "name")


def hashed_vertex_ids(names: DataFrame, hash_fn=F.xxhash64) -> DataFrame:
    """id = 64-bit hash of the name (xxhash64); the job fails if two names share an id.

    The check is part of the plan: a window counts names per id and
    ``raise_error`` fires in the task that meets a collision.
    """
    distinct = names.select("name").distinct()
    hashed = distinct.withColumn("id", hash_fn(F.col("name")).cast("long"))
    n = F.count(F.lit(1)).over(Window.partitionBy("id"))
    checked = hashed.withColumn(
        "id",
        F.when(n > 1, F.raise_error(F.concat(F.lit("vertex id collision on "), F.col("name")))).otherwise(
            F.col("id")
        ),
    )
    return checked.select(F.col("id").cast("long").alias("id"), "name")


def relabel(obs: DataFrame, mapping: DataFrame, entity: str = "entityId") -> DataFrame:
    """Replace ``entity`` by its representative where ``mapping`` (entity, representative) has one."""
    m = mapping.select(F.col("entity").alias("_e"), F.col("representative").alias("_r"))
    joined = obs.join(m, obs[entity] == m["_e"], "left")
    cols: list[Column] = [
        F.coalesce(F.col("_r"), F.col(entity)).alias(entity) if c == entity else F.col(c) for c in obs.columns
    ]
    return joined.select(*cols)
