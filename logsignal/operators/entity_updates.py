"""An entity map that is kept current as daily link logs arrive.

The map names, for each entity that shares a link with another, the smallest
entity of its connected group. Adding a day needs the map and one member of every
link seen so far, never the logs of earlier days. Each group already known counts as
a single vertex, named by its representative, and only the day's links join
vertices; the components of this small graph tell which groups merge.

Layout under the store folder::

    days/<id>/changes/   entity, old_representative, representative, number: rows that the day added or changed
    days/<id>/links/     linkId, entity: one member of each link first seen that day
    added/               one row (day, number, folder) per day added, written last

Changes are only ever appended. The map is the newest row of each entity. A day
whose record is missing, because the job stopped halfway, is added again from the
days recorded before it; a recorded day is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators.components import connected_components
from logsignal.runtime import read_if_present, save_table

ADDED = "day string, number int, folder string"
CHANGES = "entity string, old_representative string, representative string, number int"
LINKS = "linkId string, entity string"


def added_days(spark: SparkSession, store: str) -> list:
    """The record of each day in the store, oldest first: day, number, folder. One row per day."""
    return sorted(read_if_present(spark, f"{store}/added", ADDED).collect(), key=lambda r: r["number"])


def _stored(spark: SparkSession, days: list, part: str, schema: str) -> DataFrame:
    """One part of all recorded days."""
    return spark.read.schema(schema).parquet(*[f"{d['folder']}/{part}" for d in days]) if days else spark.createDataFrame([], schema)


def current_map(spark: SparkSession, store: str, days: list | None = None) -> DataFrame:
    """entity, representative after all days added so far."""
    changes = _stored(spark, added_days(spark, store) if days is None else days, "changes", CHANGES)
    return changes.groupBy("entity").agg(F.max_by("representative", "number").alias("representative"))


def map_changes(obs: DataFrame, mapping: DataFrame, links: DataFrame) -> DataFrame:
    """entity, old_representative, representative for every row that ``obs`` adds to ``mapping`` or changes.

    ``obs`` holds distinct (entity, linkId) rows, ``mapping`` (entity,
    representative) and ``links`` one (linkId, entity) row per link known before.
    """
    old = mapping.withColumnRenamed("representative", "old")
    vertex = F.coalesce("old", "entity").alias("vertex")
    ends = obs.select("linkId", "entity").unionByName(links.join(obs.select("linkId").distinct().hint("merge"), "linkId", "left_semi").select("linkId", "entity"))
    groups = save_table(ends.join(old.hint("merge"), "entity", "left").select("linkId", vertex).distinct(), "touched-groups")
    roots = groups.groupBy("linkId").agg(F.min("vertex").alias("root"))
    edges = groups.join(roots.hint("merge"), "linkId").where(F.col("vertex") != F.col("root")).select(F.col("vertex").alias("src"), F.col("root").alias("dst"))
    merged = connected_components(edges.distinct())
    moved = mapping.join(merged.where("vertex <> component").hint("merge"), F.col("representative") == F.col("vertex"))
    new = merged.join(mapping.hint("merge"), F.col("vertex") == F.col("entity"), "left_anti")
    return moved.select("entity", F.col("representative").alias("old_representative"), F.col("component").alias("representative")).unionByName(
        new.select(F.col("vertex").alias("entity"), F.lit(None).cast("string").alias("old_representative"), F.col("component").alias("representative"))
    )


def add_day(spark: SparkSession, store: str, day: str, obs: DataFrame, entity: str = "entityId", link: str = "linkId") -> DataFrame:
    """Add one day's observations to the store; return the map rows it added or changed.

    A day already in the store is not added again, and its recorded changes are returned.
    """
    days = added_days(spark, store)
    folder = next((d["folder"] for d in days if d["day"] == day), None)
    if folder is None:
        seen = save_table(obs.select(F.col(entity).alias("entity"), F.col(link).alias("linkId")).distinct(), "day-links")
        links = _stored(spark, days, "links", LINKS)
        number = days[-1]["number"] + 1 if days else 1
        folder = f"{store}/days/{uuid.uuid4().hex}"
        changes = map_changes(seen, current_map(spark, store, days), links)
        changes.withColumn("number", F.lit(number)).write.parquet(f"{folder}/changes")
        first = seen.groupBy("linkId").agg(F.min("entity").alias("entity"))
        first.join(links.hint("merge"), "linkId", "left_anti").write.parquet(f"{folder}/links")
        spark.createDataFrame([(day, number, folder)], ADDED).coalesce(1).write.mode("append").parquet(f"{store}/added")
    return spark.read.schema(CHANGES).parquet(f"{folder}/changes").drop("number")
