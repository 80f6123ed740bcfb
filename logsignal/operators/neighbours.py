"""How many entities each entity shares a link with, without pairing the members of large links.

The neighbours of an entity are the other members of its links, each counted
once. Links of up to ``hot`` members are paired. Larger links are never: their
members are numbered in name order and every link becomes a set of bitmaps, one per
32,768 numbers. Entities on the same large links share one union of these
sets, and what an entity has in it follows from counting bits: all of them, or
those before its own. A pair from a small link counts only if the two do not
already meet in a large one.

The rows built for a link thus grow with its members, not with their square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.operators.graph import checked_direction, dense_vertex_ids, pairs_within_groups
from logsignal.runtime import cut_lineage

HOT_LINK = 256


def shared_members(obs: DataFrame, entity: str, link: str) -> DataFrame:
    """g, m, size: the distinct members of every link that has at least two."""
    members = obs.select(F.col(link).alias("g"), F.col(entity).alias("m")).where(F.col("m").isNotNull()).distinct()
    sizes = members.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes.where("size > 1"), "g")


def link_bitmaps(placed: DataFrame) -> DataFrame:
    """g, bucket, bits: each link's members as bitmaps over their numbers."""
    return placed.groupBy("g", "bucket").agg(F.bitmap_construct_agg("position").alias("bits"))


def bits_before(bits: Column, position: Column) -> Column:
    """Number of bits set at places below ``position``."""
    whole = F.floor(position / 8).cast("int")
    last = F.conv(F.hex(F.substring(bits, whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), (position % 8).cast("int")) - 1
    return F.bitmap_count(F.substring(bits, F.lit(1), whole)) + F.bit_count(last.bitwiseAND(below))


def hot_neighbours(members: DataFrame, direction: str) -> DataFrame:
    """m, links, n: an entity's large links and its neighbours in them; ``members`` holds (g, m) of large links."""
    ids = dense_vertex_ids(members.select(F.col("m").alias("name"))).withColumnRenamed("name", "m")
    number = members.join(ids, "m")
    placed = cut_lineage(
        number.select("g", "m", F.bitmap_bucket_number("id").alias("bucket"), F.bitmap_bit_position("id").alias("position"))
    )
    own = placed.groupBy("m", "bucket", "position").agg(F.array_sort(F.collect_list("g")).alias("links"))
    unions = (
        own.select("links").distinct().select("links", F.explode("links").alias("g"))
        .join(link_bitmaps(placed), "g")
        .groupBy("links", "bucket")
        .agg(F.bitmap_or_agg("bits").alias("bits"))
        .withColumn("n", F.bitmap_count("bits"))
    )
    same = Window.partitionBy("links")
    counted = unions.select("links", "bucket", "bits", F.sum("n").over(same).alias("all"), (F.sum("n").over(same.orderBy("bucket")) - F.col("n")).alias("before"))
    n = F.col("all") - 1 if direction == "both" else F.col("before") + bits_before(F.col("bits"), F.col("position"))
    return own.join(counted, ["links", "bucket"]).select("m", "links", n.alias("n"))


def neighbour_counts(obs: DataFrame, direction: str = "in", entity: str = "entityId", link: str = "linkId", hot: int = HOT_LINK) -> DataFrame:
    """name, in_degree for every entity that shares a link with another.

    ``in`` counts the neighbours with smaller names, ``both`` all of them. Equal
    to ``graph.in_degrees(graph.cooccurrence_edges(obs), direction)``.
    """
    members = cut_lineage(shared_members(obs, entity, link))
    large = cut_lineage(hot_neighbours(members.where(F.col("size") > hot).select("g", "m"), checked_direction(direction)))
    pairs = pairs_within_groups(members.where(F.col("size") <= hot).select("g", "m"), "g", "m").select("a", "b").distinct()
    links = large.select("m", "links")
    for side in "ab":
        pairs = pairs.join(links.select(F.col("m").alias(side), F.col("links").alias(f"links_{side}")), side, "left")
    apart = pairs.where(~F.coalesce(F.arrays_overlap("links_a", "links_b"), F.lit(False)))
    ends = apart.select(F.explode(F.array("b") if direction == "in" else F.array("a", "b")).alias("m"))
    counts = ends.groupBy("m").agg(F.count(F.lit(1)).alias("n")).unionByName(large.select("m", "n"))
    names = members.select("m", F.lit(0).cast("long").alias("n")).distinct()
    return names.unionByName(counts).groupBy(F.col("m").alias("name")).agg(F.sum("n").cast("long").alias("in_degree"))
