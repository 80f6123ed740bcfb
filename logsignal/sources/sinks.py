"""Writers for the artefacts jobs hand to each other.

* the transition model: Parquet, at most 200 files, never over an existing path;
* ranked session scores: ``[key,score]`` text lines in ascending score order,
  at most 10 files. Range partitioning on ``(score, key)`` keeps the files in
  order, so no single task sorts everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_MAX_FILES = 200
SCORE_MAX_FILES = 10


def write_model(model: DataFrame, path: str, max_files: int = MODEL_MAX_FILES) -> None:
    """Save the model; fails if ``path`` already exists."""
    model.coalesce(max_files).write.mode("errorifexists").parquet(path)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_ranked_scores(
    scores: DataFrame, path: str, max_files: int = SCORE_MAX_FILES, key: str = "key"
) -> None:
    """Write ``[key,score]`` lines, ascending by score then key, in ``max_files`` files or fewer."""
    order = [F.col("score").asc(), F.col(key).asc()]
    lines = (
        scores.repartitionByRange(max_files, *order)
        .sortWithinPartitions(*order)
        .select(F.concat(F.lit("["), F.col(key), F.lit(","), F.col("score").cast("string"), F.lit("]")).alias("value"))
    )
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)
