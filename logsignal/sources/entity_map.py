"""Entity maps saved as ``(entity,representative)`` text lines.

Writing and reading are both distributed: each executor writes and reads its
own part files; nothing passes through the driver. Only a newline ends a line: ids may
hold carriage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.text import field, split_fields, strip_ends


def write_entity_map(mapping: DataFrame, path: str) -> None:
    line = F.concat(F.lit("("), F.col("entity"), F.lit(","), F.col("representative"), F.lit(")"))
    mapping.select(line.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def parse_entity_map(lines: DataFrame, column: str = "value") -> DataFrame:
    """entity, representative from lines: first and last character dropped, split on commas."""
    parts = split_fields(strip_ends(F.col(column)), ",")
    return lines.select(field(parts, 0).alias("entity"), field(parts, 1).alias("representative"))


def read_entity_map(spark: SparkSession, path: str) -> DataFrame:
    return parse_entity_map(spark.read.option("lineSep", "\n").text(path))
