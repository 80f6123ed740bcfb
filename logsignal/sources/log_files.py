"""Log files read by path.

Text files, plain or gzip-compressed, become tables of lines. Only a newline
ends a line, so a carriage return stays part of its line. Files are listed and
read by Spark, so paths may lie in any store it can reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.runtime import read_if_present
from logsignal.sources import link_log, login_log

OBSERVATIONS = "file_name string, linkId string, entityId string"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """path, line_id, line of every text line; line_id is null, as lines in files have no number."""
    lines = spark.read.option("lineSep", "\n").text(list(paths))
    return lines.select(
        F.url_decode("_metadata.file_path").alias("path"), F.lit(None).cast("long").alias("line_id"), F.col("value").alias("line")
    )


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def load_link_logs(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Append the observations of daily link logs to ``table``, each file once, and return the table.

    A file is known by its name: loading it again, from wherever, adds nothing.
    Every line gives a row, as :func:`link_log.scan_link_log` reads it.
    """
    loaded = {r[0] for r in read_if_present(spark, table, OBSERVATIONS).select("file_name").distinct().collect()}
    fresh = {base_name(p): p for p in paths if base_name(p) not in loaded}
    if fresh:
        lines = read_lines(spark, list(fresh.values())).withColumn("file_name", F.substring_index("path", "/", -1))
        link_log.scan_link_log(lines).select("file_name", "linkId", "entityId").write.mode("append").parquet(table)
    return read_if_present(spark, table, OBSERVATIONS)


def list_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of all files below ``root``, relative to it. Only names are read, not contents."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return [r[0] for r in found.select(_below(root, F.col("path"))).collect()]


def _below(root: str, path):
    """A path column relative to ``root``, which may be given with or without its scheme."""
    plain = root.rstrip("/").split(":", 1)[-1].replace("//", "/").rstrip("/")
    return F.substring_index(path, f"{plain}/", -1)


def load_logins(spark: SparkSession, root: str, duration: int = login_log.DEFAULT_DURATION) -> DataFrame:
    """file_name, role and the five login fields of every line of the log files below ``root``.

    The files are those of the baseline and testing folders and the seed file;
    their roles follow from their positions, as in :func:`login_log.file_roles`.
    """
    roles = {name: role for name, _, role in login_log.file_roles(list_files(spark, root), duration)}
    lines = read_lines(spark, [f"{root.rstrip('/')}/{name}" for name in roles]).withColumn("file_name", _below(root, F.col("path")))
    baseline = [name for name, role in roles.items() if role == "baseline"]
    role = F.when(F.col("file_name").isin(baseline), "baseline").otherwise("test").alias("role")
    return login_log.scan_login_log(lines).select("file_name", role, *login_log.FIELDS)
