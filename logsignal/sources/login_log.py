"""Login logs: backtick-delimited text lines ``orgId`userId`IP`Br`chad``.

``login_lines`` holds ``line_id``, ``file_name`` and ``line``. Files are a seed
file ``baseline.df``, daily ``baseline/...`` files and daily ``testing/...``
files. A run's baseline is the seed plus the first ``duration`` files of the
sorted listing (baseline files first, then testing files); the rest is the test
set. The file list is small (one entry per file), so it is read to the driver
and the chosen names become a filter that Parquet pushes into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.text import field, split_fields
from logsignal.sources.tables import read_table

FIELDS = ("orgId", "userId", "IP", "Br", "chad")
SEED_FILE = "baseline.df"
BASELINE_PREFIX = "baseline/"
TESTING_PREFIX = "testing/"
DEFAULT_DURATION = 5
SEP = "`"


def read_lines(spark: SparkSession, tables_dir: str, files: list[str] | None = None) -> DataFrame:
    lines = read_table(spark, tables_dir, "login_lines").select("line_id", "file_name", "line")
    return lines if files is None else lines.where(F.col("file_name").isin(files))


def scan_login_log(lines: DataFrame) -> DataFrame:
    """line_id, file_name and the five fields exactly as written; missing fields null."""
    f = split_fields(F.col("line"), SEP)
    return lines.select("line_id", "file_name", *[field(f, i).alias(n) for i, n in enumerate(FIELDS)])


def logins(lines: DataFrame) -> DataFrame:
    """Lines with at least five fields, cut into the five fields; empty values become null."""
    f = split_fields(F.col("line"), SEP)
    kept = lines.where(F.size(f) >= len(FIELDS))
    return kept.select(
        "file_name", *[F.nullif(field(f, i), F.lit("")).alias(n) for i, n in enumerate(FIELDS)]
    )


def validate_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """line_id, file_name, ``keep``, n_fields, status (empty, short, blank_field, extra or ok)."""
    f = split_fields(F.col("line"), SEP)
    n = F.size(f)
    blank = (field(f, 0) == "") | (field(f, 2) == "") | (field(f, 3) == "")
    status = (
        F.when(F.col("line") == "", "empty")
        .when(n < len(FIELDS), "short")
        .when(blank, "blank_field")
        .when(n > len(FIELDS), "extra")
        .otherwise("ok")
    )
    return lines.select("line_id", "file_name", *keep, n.cast("long").alias("n_fields"), status.alias("status"))


def ordered_files(file_names: list[str]) -> list[str]:
    """Non-seed files: baseline ones sorted by path, then testing ones sorted by path."""
    base = sorted(f for f in file_names if f.startswith(BASELINE_PREFIX))
    test = sorted(f for f in file_names if f.startswith(TESTING_PREFIX))
    return base + test


def file_roles(file_names: list[str], duration: int = DEFAULT_DURATION) -> list[tuple[str, int, str]]:
    """(file_name, position, role) for the seed (position 0) and every listed file."""
    out = []
    if SEED_FILE in file_names:
        out.append((SEED_FILE, 0, "baseline"))
    for i, name in enumerate(ordered_files(file_names), start=1):
        out.append((name, i, "baseline" if i <= duration else "test"))
    return out


def list_files(spark: SparkSession, tables_dir: str) -> list[str]:
    rows = read_lines(spark, tables_dir).select("file_name").distinct().collect()
    return [r["file_name"] for r in rows]


def split_files(spark: SparkSession, tables_dir: str, duration: int = DEFAULT_DURATION) -> tuple[list[str], list[str]]:
    roles = file_roles(list_files(spark, tables_dir), duration)
    return [f for f, _, r in roles if r == "baseline"], [f for f, _, r in roles if r == "test"]
