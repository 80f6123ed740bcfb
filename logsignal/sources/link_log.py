"""Daily link logs: raw CSV text lines with the field names in a separate header.

``link_log_lines`` holds ``line_id``, ``file_name`` (a daily file such as
``applog-02-25.csv.gz``) and ``line``. ``link_log_header`` holds the one header
line naming the fields.

Two parsers are offered:

* :func:`scan_link_log` reproduces the historical reading - delete every double
  quote, split on every comma, take fields by position - so a quoted comma
  shifts the later fields;
* :func:`read_by_header` parses real CSV and finds positions by name.

:func:`link_observations` is the cleaned ``(line_id, file_name, entityId,
linkId)`` table the graph jobs use. File selection is a filter on
``file_name`` and is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.text import csv_fields, field, naive_fields
from logsignal.sources.tables import read_table

LINK_FIELD = "linkId"
ENTITY_FIELD = "entityId"
HEADER_FIELDS = ("linkId", "eventTime", "channel", "entityId", "region", "device")

# The daily files of the standard detection run: four baseline days and the test day.
BASELINE_FILES = (
    "applog-02-25.csv.gz",
    "applog-02-26.csv.gz",
    "applog-02-27.csv.gz",
    "applog-02-28.csv.gz",
)
TEST_FILES = ("applog-02-23.csv.gz",)


def read_lines(spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    lines = read_table(spark, tables_dir, "link_log_lines").select("line_id", "file_name", "line")
    return lines if files is None else lines.where(F.col("file_name").isin(list(files)))


def header_line(spark: SparkSession, tables_dir: str) -> str:
    """The header text. The header table is one fixed row, so it is fetched to the driver."""
    rows = read_table(spark, tables_dir, "link_log_header").select("header_line").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one header line, found {len(rows)}")
    return rows[0]["header_line"]


def field_positions(header: str, names: Sequence[str]) -> dict[str, int]:
    """Zero-based positions of ``names`` in the comma-separated header; missing is an error."""
    fields = header.split(",")
    missing = [n for n in names if n not in fields]
    if missing:
        raise KeyError(f"field(s) {missing} not in header {fields}")
    return {n: fields.index(n) for n in names}


def scan_link_log(lines: DataFrame, link_idx: int = 0, entity_idx: int = 3) -> DataFrame:
    """line_id, file_name, linkId, entityId by the quote-deleting split; nothing skipped."""
    f = naive_fields(F.col("line"))
    return lines.select(
        "line_id",
        "file_name",
        field(f, link_idx).alias(LINK_FIELD),
        field(f, entity_idx).alias(ENTITY_FIELD),
    )


def link_observations(
    lines: DataFrame, header: str, link_idx: int | None = None, entity_idx: int | None = None
) -> DataFrame:
    """Parsed observations: line_id, file_name, entityId, linkId.

    Positions default to those of ``linkId`` and ``entityId`` in ``header``.
    Lines too short to hold both fields, with an empty id, or equal to the
    header are skipped. Ids are kept byte for byte.
    """
    if link_idx is None or entity_idx is None:
        pos = field_positions(header, [LINK_FIELD, ENTITY_FIELD])
        link_idx = pos[LINK_FIELD] if link_idx is None else link_idx
        entity_idx = pos[ENTITY_FIELD] if entity_idx is None else entity_idx
    f = naive_fields(F.col("line"))
    parsed = lines.where(F.col("line") != F.lit(header)).select(
        "line_id",
        "file_name",
        field(f, entity_idx).alias(ENTITY_FIELD),
        field(f, link_idx).alias(LINK_FIELD),
        F.size(f).alias("_n"),
    )
    return parsed.where(
        (F.col("_n") > max(link_idx, entity_idx))
        & (F.length(ENTITY_FIELD) > 0)
        & (F.length(LINK_FIELD) > 0)
    ).drop("_n")


def read_by_header(lines: DataFrame, header: str, names: Sequence[str] = HEADER_FIELDS) -> DataFrame:
    """Real CSV parse, fields picked by name; empty and header lines dropped.

    Asking for a name the header lacks raises ``KeyError`` before any job runs.
    """
    pos = field_positions(header, names)
    f = csv_fields(F.col("line"))
    kept = lines.where((F.col("line") != F.lit("")) & (F.col("line") != F.lit(header)))
    return kept.select("line_id", "file_name", *[field(f, pos[n]).alias(n) for n in names])


def validate_lines(
    lines: DataFrame, header: str, link_idx: int = 0, entity_idx: int = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """line_id, file_name, ``keep``, status: the first problem found, or ``ok``.

    ``empty``, ``header``, ``short`` (under four CSV fields), ``shifted`` (the
    quote-deleting split disagrees with CSV on the link or entity field),
    ``bad_id`` (an empty link or entity), else ``ok``.
    """
    naive = naive_fields(F.col("line"))
    csv = csv_fields(F.col("line"))
    need = max(link_idx, entity_idx) + 1
    status = (
        F.when(F.col("line") == "", "empty")
        .when(F.col("line") == F.lit(header), "header")
        .when(F.size(csv) < need, "short")
        .when(
            ~field(naive, link_idx).eqNullSafe(field(csv, link_idx))
            | ~field(naive, entity_idx).eqNullSafe(field(csv, entity_idx)),
            "shifted",
        )
        .when((field(csv, link_idx) == "") | (field(csv, entity_idx) == ""), "bad_id")
        .otherwise("ok")
    )
    return lines.select("line_id", "file_name", *keep, status.alias("status"))


def with_role(obs: DataFrame, baseline_files: Sequence[str], test_files: Sequence[str]) -> DataFrame:
    """Keep baseline and test files only, tagging each row ``in_baseline``."""
    files = list(baseline_files) + list(test_files)
    return obs.where(F.col("file_name").isin(files)).withColumn(
        "in_baseline", F.col("file_name").isin(list(baseline_files))
    )
