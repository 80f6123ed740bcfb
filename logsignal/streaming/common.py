"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files read with the file stream source, so new
files are picked up as they land; a checkpoint folder records which files and
batches are done, so a stopped job resumes where it left off.

Stateful results are kept with Spark's state store (update mode) and every
micro-batch's changed rows are appended, tagged with the batch id, to an update
log. Nothing is ever overwritten: a batch replayed after a failure appends the
same rows again, and :func:`latest_rows` keeps, per key, the row of the newest
batch. Reading the log therefore gives the current result at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from logsignal.runtime import read_if_present, work_path


def as_glob(path: str) -> str:
    """``a/b`` -> ``a/{b}``: a glob matching exactly that file or folder.

    The file stream source needs a folder or a glob; the glob form accepts both
    a single Parquet file and a folder that new files are added to.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    if any(ch in tail for ch in "*?[]{}"):
        return path
    return f"{head}/{{{tail}}}"


def stream_folder(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (one file, or a folder new files land in)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(as_glob(path))


def saved_once(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` under ``path`` unless an earlier run already did; return the saved copy.

    Inputs a stream is evaluated against (baseline tables, communities) are
    part of its state: a restarted stream reuses them instead of rebuilding.
    The rows go to a folder of their own, which is recorded once it is
    complete, so a run stopped halfway leaves nothing that a restart would trip
    over.
    """
    spark = df.sparkSession
    record = read_if_present(spark, f"{path}/saved", "folder string").orderBy("folder").first()
    if record is None:
        folder = f"{path}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{path}/saved")
        record = [folder]
    return spark.read.schema(df.schema).parquet(record[0])


def state_folder(spark: SparkSession, name: str, given: str | None) -> str:
    return given or work_path(spark, name)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_updates(log_path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's rows with its ``batch_id``.

    The batch is held while it is written, as ``prepare`` may read it twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = prepare(batch) if prepare else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_path)
        batch.unpersist()

    return write


def latest_rows(spark: SparkSession, log_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key, the row written by the newest batch (replays of a batch are identical).

    A log that does not exist yet has no rows; one that cannot be read is an error.
    """
    log = read_if_present(spark, log_path, f"{schema}, batch_id bigint")
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*keys, "batch_id"]).drop("batch_id").dropDuplicates(list(keys))
