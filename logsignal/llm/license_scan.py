"""Licences recognised by the digest of their normalised text.

Two copies of a licence differ in case, punctuation, line breaks, title, the lines
that name the copyright holder, and British or American spelling. Once these are
normalised the texts are equal, so whole texts are looked up by digest in the
table of known licences, with a hash join instead of any comparison of texts.

A document is looked up as a whole, which recognises licence files, and line by
line, which recognises notices such as "Released under the MIT License.". The
standard headers of source files are looked for anywhere, however they are wrapped.
Everything runs as built-in column functions; only digests leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm.license_texts import HEADERS, LICENSES, NOTICES

#: A line that only states who holds the copyright, since when, and "all rights reserved".
HOLDER_LINE = r"(?m)^[^\p{L}\n]*(?:copyright[ \t]*(?:\(c\)|©|[0-9]{4}|\[yyyy\]|by\b)|©|\(c\)[ \t]*[0-9]{4}|all rights reserved)[^\n]*$"
_TITLE_WORD = r"(?:(?:the|mit|isc|expat|zlib|0?bsd|new|modified|simplified|revised|zero|two|three|clause|apache|mozilla|gnu|lesser|library|general|public|version|v?[0-9.]+)\b[^\p{L}\p{N}\n]*)"
#: Lines at the start of a text that only say which licence follows. Repeats are possessive: others need stack for every line.
TITLE = rf"\A(?:[^\p{{L}}\p{{N}}]*{_TITLE_WORD}*+licen[sc]e\b[^\p{{L}}\p{{N}}\n]*{_TITLE_WORD}*+(?:\n|\z))++"
#: Where the Free Software Foundation is or was to be reached, which differs between copies of its licences.
ADDRESS = r"(?:51 franklin st|59 temple pl|675 mass ave)[^>]{0,80}?\busa\b|<https?://(?:www\.)?fsf\.org/?>"
#: The terms of a licence end here; what follows tells how to apply it and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Equivalent spellings. Both sides of a comparison are rewritten, so a rule may also rewrite words it was not made for.
SPELLINGS = (
    (r"licenc", "licens"),
    (r"is(e|ed|es|ing|ation|ations)\b", "iz$1"),
    (r"our(s|ed|able)?\b", "or$1"),
    (r"\b(?:copyright owner)", "copyright holder"),
    (r"dgement", "dgment"),
    (r"https?://(?:www\.)?", ""),
)


def normalised_lines(text: Column) -> Column:
    """Lower-case text without title and with holder lines emptied, spellings unified and every run of other characters as one space; lines stay."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), HOLDER_LINE, "")
    out = F.regexp_replace(F.regexp_replace(out, TITLE, ""), ADDRESS, "")
    for pattern, replacement in SPELLINGS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def joined(lines: Column) -> Column:
    """Normalised text as one line."""
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def digest(lines: Column) -> Column:
    """Digest of normalised text, whatever its line breaks."""
    return F.sha2(joined(lines), 256)


def times(text: Column, part: Column) -> Column:
    """How often ``part`` occurs in ``text``."""
    return ((F.char_length(text) - F.char_length(F.replace(text, part, F.lit("")))) / F.char_length(part)).cast("int")


def known_licenses(spark: SparkSession, licenses: dict[str, str] = LICENSES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """digest, license: one row per known text. Its size is fixed by the given texts."""
    rows = [(text, name) for name, text in licenses.items()] + list(notices.items())
    for name, text in licenses.items():
        terms, end, _ = text.partition(END_OF_TERMS)
        rows += [(terms, name), (terms + end, name)] if end else []
    table = F.array(*[F.struct(F.lit(text).alias("text"), F.lit(name).alias("license")) for text, name in rows])
    return spark.range(1).select(F.inline(table)).select(digest(normalised_lines(F.col("text"))).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per doc_id: doc_id, license, notices, n_notices.

    ``license`` is the known text that the whole document equals, or null;
    ``notices`` lists, in order of name, the licences that its lines and standard
    headers name and ``n_notices`` counts these lines and headers. Headers inside
    a known text do not count. Null and empty texts match nothing. Rows repeated under one id are
    one row, as are all rows without an id.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), normalised_lines(F.col(text)).alias("lines"))
    lines = lines.withColumn("joined", joined(F.col("lines")))
    unit = lambda whole, digest, named: F.struct(F.lit(whole).alias("whole"), digest.alias("digest"), named.alias("named"))
    nothing = F.lit(None).cast("string")
    whole = unit(True, F.sha2("joined", 256), nothing)
    each = F.transform(F.split("lines", "\n"), lambda line: unit(False, F.sha2(F.trim(line), 256), nothing))
    headers = [
        F.array_repeat(unit(False, nothing, F.lit(name)), times(F.col("joined"), joined(normalised_lines(F.lit(header)))))
        for header, name in HEADERS.items()
    ]
    units = lines.select("doc_id", F.inline(F.concat(F.array(whole), each, *headers)))
    found = units.join(F.broadcast(known), "digest", "left")
    in_line = F.when(~F.col("whole"), F.col("license"))
    seen = found.groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.collect_set(in_line).alias("by_line"),
        F.count(in_line).alias("n_lines"),
        F.collect_set("named").alias("by_header"),
        F.count("named").alias("n_headers"),
    )
    # A licence may show its own header as an example.
    other = F.col("license").isNull()
    return seen.select(
        "doc_id",
        "license",
        F.sort_array(F.when(other, F.array_union("by_line", "by_header")).otherwise(F.col("by_line"))).alias("notices"),
        (F.col("n_lines") + F.when(other, F.col("n_headers")).otherwise(F.lit(0))).alias("n_notices"),
    )
