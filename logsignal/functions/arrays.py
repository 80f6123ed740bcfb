"""Array expressions over token sequences, evaluated inside the JVM.

They use Spark's higher-order functions (``transform``, ``filter``) so the work
stays in generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_FIELDS = ("pos", "unigram", "next")


def adjacent_pairs(tokens: Column | str) -> Column:
    """``array<struct<pos bigint, unigram string, next string>>`` of adjacent tokens.

    Element ``i`` pairs ``tokens[i]`` with ``tokens[i + 1]``; ``pos`` is the
    zero-based index of the first token. A null or short array yields no pair,
    and pairs with a null element are dropped (their positions are kept for the
    remaining pairs).
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    n_pairs = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.transform(
        F.slice(t, 1, n_pairs),
        lambda x, i: F.struct(
            i.cast("long").alias("pos"),
            x.alias("unigram"),
            F.get(t, i + 1).alias("next"),
        ),
    )
    return F.filter(pairs, lambda p: p["unigram"].isNotNull() & p["next"].isNotNull())


def bigram_text(unigram: Column, nxt: Column) -> Column:
    """The pair written as one string: first token, one space, second token."""
    return F.concat_ws(" ", unigram, nxt)


def collapse_runs(tokens: Column | str) -> Column:
    """Replace every run of equal adjacent elements by one element.

    Equality is null-safe, so adjacent nulls collapse to one null. A null array
    stays null and an empty array stays empty.
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(t, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(t, i - 1)))
