"""Continuous ingest of page events into a clean table, each event exactly once.

Repeated deliveries of a hit are exact copies with the same ``hit_id``; the
stream drops every id it has seen before (the seen ids live in the
checkpointed state store, spread over the shuffle partitions by ``hit_id``)
and appends the rest through the Parquet file sink, whose commit log makes the
appends exactly-once across restarts. Late events are kept however late they
come, which is why the seen-id state is not bounded by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.sources.tables import read_table, table_path
from logsignal.streaming.common import run_until_caught_up, state_folder, stream_folder


def ingest_hits(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append every not-yet-seen hit from the files under ``source`` to ``target``."""
    schema = spark.read.parquet(source).schema
    hits = stream_folder(spark, source, schema, max_files).dropDuplicates(["hit_id"])
    run_until_caught_up(hits.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(schema).parquet(target)


def stream_page_hit_ingest(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Stream the page events into a clean table and return the table."""
    base = state_folder(spark, "hit-ingest", state)
    source = table_path(tables_dir, "page_hits")
    columns = read_table(spark, tables_dir, "page_hits").columns
    return ingest_hits(spark, source, f"{base}/table", f"{base}/checkpoint").select(*columns)
