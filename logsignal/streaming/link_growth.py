"""Link degree-growth alerts while the test day's link-log lines stream in.

The baseline days are a fixed table: their distinct (link, entity) pairs and
each link's baseline degree. Streamed lines are parsed, and pairs already seen
in the baseline are removed with a stream-static anti join. ``dropDuplicates``
keeps the first sighting of each new (link, entity), with its state spread over
the partitions, and per link only their number is kept. Every change appends
the link's degrees to the update log, and a link enters the alert log once, in
the batch where it first reaches the threshold. Because new entities only
accumulate, an alert is never withdrawn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators.growth import GROWTH_THRESHOLD
from logsignal.plans.link_jobs import observations
from logsignal.runtime import read_if_present
from logsignal.sources import link_log as ll
from logsignal.sources.tables import table_path
from logsignal.streaming.common import latest_rows, run_until_caught_up, saved_once, state_folder, stream_folder

RESULT_SCHEMA = "linkId string, deg_baseline bigint, deg_combined bigint, delta bigint"


def alert_log(spark: SparkSession, base: str) -> DataFrame:
    """Every alert raised so far, with the degrees and the batch in which its link reached the threshold."""
    return read_if_present(spark, f"{base}/alerts", f"{RESULT_SCHEMA}, batch_id bigint")


def stream_growth(
    spark: SparkSession,
    source: str,
    header: str,
    baseline: DataFrame,
    base: str,
    test_files: Sequence[str] | None = None,
    threshold: int = GROWTH_THRESHOLD,
    max_files: int | None = None,
) -> DataFrame:
    pairs = saved_once(baseline.select("linkId", "entityId").distinct(), f"{base}/baseline_pairs")
    degrees = saved_once(pairs.groupBy("linkId").agg(F.count(F.lit(1)).alias("deg_baseline")), f"{base}/baseline_degrees")
    schema = spark.read.parquet(source).schema
    lines = stream_folder(spark, source, schema, max_files)
    if test_files is not None:
        lines = lines.where(F.col("file_name").isin(list(test_files)))
    obs = ll.link_observations(lines, header)
    new = obs.join(pairs, ["linkId", "entityId"], "left_anti").select("linkId", "entityId").dropDuplicates()
    per_link = new.groupBy("linkId").agg(F.count(F.lit(1)).alias("delta"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.join(degrees, "linkId", "left")
            .withColumn("deg_baseline", F.coalesce(F.col("deg_baseline"), F.lit(0)).cast("long"))
            .select("linkId", "deg_baseline", (F.col("deg_baseline") + F.col("delta")).alias("deg_combined"), "delta")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .persist()
        )
        rows.write.mode("append").parquet(f"{base}/updates")
        raised = alert_log(batch.sparkSession, base).select("linkId")
        first = rows.where(F.col("delta") >= threshold).join(raised, "linkId", "left_anti")
        first.write.mode("append").parquet(f"{base}/alerts")
        rows.unpersist()

    run_until_caught_up(per_link.writeStream.outputMode("update").foreachBatch(write), f"{base}/checkpoint")
    latest = latest_rows(spark, f"{base}/updates", ["linkId"], RESULT_SCHEMA)
    return latest.where(F.col("delta") >= threshold).select("linkId", "deg_baseline", "deg_combined", "delta")


def stream_link_degree_growth(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Growth alerts of the test day, streamed, against the fixed baseline days."""
    base = state_folder(spark, "stream-link-growth", state)
    header = ll.header_line(spark, tables_dir)
    baseline = observations(spark, tables_dir, ll.BASELINE_FILES)
    return stream_growth(
        spark, table_path(tables_dir, "link_log_lines"), header, baseline, base, ll.TEST_FILES
    )
