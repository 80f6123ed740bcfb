"""Old and new browser alerts while test login lines stream in.

Org communities are built from the baseline logins before the stream starts
and saved. Streamed login lines of known orgs are joined to their community
(stream-static join). Each login becomes two (browser, kind, value) rows, its
org and its community; ``dropDuplicates`` keeps the first of each, with its
state spread over the partitions by the whole triple, and the aggregation per
browser only counts first sightings. A browser shared by a large share of all
orgs (a kiosk) therefore never holds the set of its orgs in one state row: per
browser the state is two counters. Each change appends the browser's counts
to the update log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.plans.community_jobs import communities
from logsignal.sources import login_log as lg
from logsignal.sources.tables import table_path
from logsignal.streaming.common import (
    append_updates,
    latest_rows,
    run_until_caught_up,
    saved_once,
    state_folder,
    stream_folder,
)

RESULT_SCHEMA = "Br string, old_count bigint, new_count bigint"


def stream_alerts(
    spark: SparkSession,
    source: str,
    comm: DataFrame,
    base: str,
    test_files: Sequence[str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    labels = saved_once(comm.select(F.col("entity").alias("orgId"), "label"), f"{base}/communities")
    schema = spark.read.parquet(source).schema
    lines = stream_folder(spark, source, schema, max_files)
    if test_files is not None:
        lines = lines.where(F.col("file_name").isin(list(test_files)))
    att = lg.logins(lines).join(labels, "orgId").where(F.col("Br").isNotNull())
    seen = att.select(
        "Br",
        F.explode(
            F.array(
                F.struct(F.lit("org").alias("kind"), F.col("orgId").alias("value")),
                F.struct(F.lit("label").alias("kind"), F.col("label").alias("value")),
            )
        ).alias("s"),
    ).select("Br", "s.kind", "s.value")
    per_browser = (
        seen.dropDuplicates(["Br", "kind", "value"])
        .groupBy("Br")
        .agg(
            F.count_if(F.col("kind") == "org").alias("old_count"),
            F.count_if(F.col("kind") == "label").alias("new_count"),
        )
    )
    counts = append_updates(f"{base}/updates")
    run_until_caught_up(per_browser.writeStream.outputMode("update").foreachBatch(counts), f"{base}/checkpoint")
    return latest_rows(spark, f"{base}/updates", ["Br"], RESULT_SCHEMA).where(F.col("old_count") > 1)


def stream_browser_alerts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Baseline communities first, then the test login files as a stream."""
    base = state_folder(spark, "stream-browser-alerts", state)
    _, test = lg.split_files(spark, tables_dir)
    comm = communities(spark, tables_dir)
    return stream_alerts(spark, table_path(tables_dir, "login_lines"), comm, base, test).select(
        "Br", "old_count", "new_count"
    )
