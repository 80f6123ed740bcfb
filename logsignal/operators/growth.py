"""Degree-growth detection: links that suddenly attract new entities.

A link's degree is its number of distinct entities. Comparing the baseline days
with baseline plus test, a link whose degree rises by at least a threshold is
flagged. Both degrees come from one pass: rows are tagged by role, reduced to
one row per (link, entity) remembering whether the pair occurs in the
baseline, then counted per link. The second aggregation combines partial
counts before its shuffle, so a link with a huge number of entities sends one
row per map task, not one per entity.

How growth depends on the length of history can be told from daily summaries
alone: a sketch of each link's entities per day. Sketches of several days can be
united and subtracted, so one day's new entities against any number of earlier
days need no second look at the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROWTH_THRESHOLD = 3
#: A sketch is exact up to 2 to this power entities; beyond, its standard error is 1.6%.
SKETCH_BITS = 12


def link_degrees(tagged: DataFrame, group: Sequence[str] = (), entity: str = "entityId", link: str = "linkId") -> DataFrame:
    """group..., linkId, deg_baseline, deg_combined from rows tagged ``in_baseline``."""
    keys = [*group, link]
    per_pair = tagged.groupBy(*keys, entity).agg(F.max(F.col("in_baseline").cast("int")).alias("_b"))
    return per_pair.groupBy(*keys).agg(
        F.sum("_b").cast("long").alias("deg_baseline"),
        F.count(F.lit(1)).alias("deg_combined"),
    )


def degree_growth_alerts(
    tagged: DataFrame,
    threshold: int = GROWTH_THRESHOLD,
    group: Sequence[str] = (),
    entity: str = "entityId",
    link: str = "linkId",
) -> DataFrame:
    """Links whose distinct-entity count grows by at least ``threshold``.

    ``tagged`` holds (group..., entity, link, in_baseline) rows covering the
    baseline and the test observations; repeated rows count once.
    """
    deg = link_degrees(tagged, group, entity, link)
    out = deg.withColumn("delta", F.col("deg_combined") - F.col("deg_baseline"))
    return out.where(F.col("delta") >= threshold).select(
        *group, link, "deg_baseline", "deg_combined", "delta"
    )


def tag_roles(baseline: DataFrame, test: DataFrame, entity: str = "entityId", link: str = "linkId") -> DataFrame:
    """Union of two observation tables with an ``in_baseline`` flag."""
    return baseline.select(entity, link, F.lit(True).alias("in_baseline")).unionByName(
        test.select(entity, link, F.lit(False).alias("in_baseline"))
    )


def daily_sketches(obs: DataFrame, day: str = "file_name", entity: str = "entityId", link: str = "linkId", bits: int = SKETCH_BITS) -> DataFrame:
    """day, linkId, entities: a Theta sketch of the distinct entities of every link and day."""
    return obs.groupBy(F.col(day).alias("day"), F.col(link).alias("linkId")).agg(F.theta_sketch_agg(entity, bits).alias("entities"))


def growth_by_history(sketches: DataFrame, days: Sequence[str], bits: int = SKETCH_BITS) -> DataFrame:
    """test_day, days, linkId, new_entities from :func:`daily_sketches` alone.

    Every day but the first of ``days``, which are in order, is a test day; for each
    of its links and each number of days before it, ``new_entities``
    estimates how many entities the link has on the test day but not on those. Up to
    2 ** ``bits`` entities in all, the estimate is exact.
    """
    order = sketches.sparkSession.createDataFrame(list(enumerate(days)), "number int, day string")
    numbered = sketches.join(F.broadcast(order), "day")
    tests = numbered.where("number > 0").select("number", "linkId", F.col("day").alias("test_day"), F.col("entities").alias("tested"))
    history = tests.select("*", F.explode(F.sequence(F.lit(1), "number")).alias("days"))
    past = numbered.select((F.col("number")).alias("_past"), F.col("linkId").alias("_link"), "entities")
    met = history.join(past, (F.col("linkId") == F.col("_link")) & (F.col("number") - F.col("days") == F.col("_past")), "left")
    longer = Window.partitionBy("test_day", "linkId").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    united = met.withColumn("known", F.theta_union_agg("entities", bits).over(longer))
    left = F.theta_sketch_estimate(F.coalesce(F.theta_difference("tested", "known"), F.col("tested")))
    return united.select("test_day", F.col("days").cast("long").alias("days"), "linkId", left.cast("long").alias("new_entities"))
