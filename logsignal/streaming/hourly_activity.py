"""Page events per tenant and hour of event time, as they stream in.

Windows are whole hours of ``ts``. A hit counts only if it arrives
(``received_at``) at most ``lateness`` after its window closes; the rule is
applied to each hit, so the result does not depend on arrival order or batch
sizes.

Each hit is turned into two sightings, one of its id and one of its user, and
``dropDuplicates`` keeps the first of each in a window. A window's state is two
counters; the sightings' state is spread over the partitions, however many
users a tenant has.

State is bounded by arrival time: the watermark follows ``received_at``, and a
window is dropped once it passes the window's deadline (its end plus the
lateness), since no hit that arrives later can count. A hit dated in the future
holds its own window open longer and no other one back. ``disorder`` is slack
for arrivals slightly out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.sources.tables import table_path
from logsignal.streaming.common import append_updates, latest_rows, run_until_caught_up, state_folder, stream_folder

LATENESS_HOURS = 2
# Slack for hits that arrive slightly out of received_at order.
DISORDER_HOURS = 1
RESULT_SCHEMA = "org_id string, window_start timestamp_ntz, hits bigint, users bigint"


def counted_hits(hits: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Hits with their window start and deadline, dropping those that arrive too late."""
    start = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    deadline = start + F.make_dt_interval(hours=F.lit(1 + lateness_hours))
    return (
        hits.withColumn("window_start", start)
        .withColumn("deadline", deadline)
        .where(F.col("received_at") <= F.col("deadline"))
    )


def stream_activity(
    spark: SparkSession,
    source: str,
    base: str,
    lateness_hours: int = LATENESS_HOURS,
    max_files: int | None = None,
    disorder_hours: int = DISORDER_HOURS,
) -> DataFrame:
    schema = spark.read.parquet(source).schema
    hits = counted_hits(stream_folder(spark, source, schema, max_files), lateness_hours)
    # Watermarks need an instant type; the cast from timestamp_ntz keeps the order.
    arrived = hits.withColumn("arrived", F.col("received_at").cast("timestamp")).withWatermark("arrived", f"{disorder_hours} hours")
    # The column property makes the deadline the time that state is dropped by.
    deadline = F.col("deadline").cast("timestamp").alias(
        "deadline", metadata={"spark.watermarkDelayMs": disorder_hours * 3_600_000}
    )
    sightings = F.array(
        F.struct(F.lit("hit").alias("kind"), F.col("hit_id").cast("string").alias("value")),
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value")),
    )
    seen = arrived.select("org_id", "window_start", deadline, F.explode(sightings).alias("s"))
    first = seen.select("org_id", "window_start", "deadline", "s.kind", "s.value").where("value is not null").dropDuplicates()
    per_window = first.groupBy("org_id", "window_start", "deadline").agg(
        F.count_if(F.col("kind") == "hit").alias("hits"), F.count_if(F.col("kind") == "user").alias("users")
    )
    counts = append_updates(f"{base}/updates", lambda b: b.drop("deadline"))
    run_until_caught_up(per_window.writeStream.outputMode("update").foreachBatch(counts), f"{base}/checkpoint")
    return latest_rows(spark, f"{base}/updates", ["org_id", "window_start"], RESULT_SCHEMA)


def stream_org_hourly_activity(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Hourly hit and user counts per tenant from the page event stream."""
    base = state_folder(spark, "stream-hourly-activity", state)
    return stream_activity(spark, table_path(tables_dir, "page_hits"), base).select(
        "org_id", "window_start", "hits", "users"
    )
