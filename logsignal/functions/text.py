"""Field splitting for raw text lines, as JVM expressions.

Two ways to cut a comma-separated line:

* :func:`naive_fields` deletes every double quote and splits on every comma,
  so a quoted comma moves later fields one place to the right;
* :func:`csv_fields` follows CSV quoting: a field wrapped in double quotes may
  hold commas, the wrapping quotes are removed and a doubled quote stands for
  one quote.

Both return ``array<string>``; :func:`field` takes an element by zero-based
position and gives null past the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field followed by its separator: a quoted field (doubled quotes
# allowed inside) or any run of non-comma characters. The possessive quantifiers
# keep the matcher from backing up, whose stack a long quoted field would exhaust.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*),'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naive_fields(line: Column | str, sep: str = ",") -> Column:
    return F.split(F.replace(_col(line), F.lit('"'), F.lit("")), _escape(sep), -1)


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on every occurrence of ``sep``, with no quoting; empty fields kept."""
    return F.split(_col(line), _escape(sep), -1)


def csv_fields(line: Column | str) -> Column:
    raw = F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based element, null past the end of the array."""
    return F.get(fields, index)


def strip_ends(text: Column | str) -> Column:
    """Drop the first and the last character (``(a,b)`` -> ``a,b``)."""
    t = _col(text)
    return F.substring(t, 2, F.greatest(F.length(t) - 2, F.lit(0)))


def _escape(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
