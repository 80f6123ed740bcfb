"""The best labels by total votes over several ranked lists, without adding up the lists.

Many sets of lists can share the same few lists (all orgs behind one address and
one browser, say). Adding up whole lists for every set costs the number of sets
times their length. The threshold algorithm (Fagin et al., *Optimal Aggregation
Algorithms for Middleware*, 2003) reads only the heads: every label seen in one
of a set's heads gets its exact total from all its lists, and no other label can
have more than the votes at the ends of the heads together. Once enough seen labels
come before that bound, they are the result; until then the heads get longer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.operators.ranking import number_rows
from logsignal.runtime import cut_lineage

#: Length of the first heads, in multiples of the number of labels wanted, and the growth from round to round.
FIRST, GROWTH = 2, 8


def ranked_lists(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``votes`` (keys..., label, votes) with ``pos``: the place from 1 in its list, most votes first, then by label."""
    numbered = number_rows(votes, [*map(F.col, keys), -F.col("votes"), F.col("label")], name="_n")
    starts = numbered.groupBy(*keys).agg(F.min("_n").alias("_first"))
    return cut_lineage(numbered.join(starts, [*keys]).select(*keys, "label", "votes", (F.col("_n") - F.col("_first") + 1).alias("pos")))


def _search(wanted: DataFrame, lists: DataFrame, scope: Sequence[str], factor: int) -> tuple[DataFrame, DataFrame]:
    """(sig, r, label, votes) of the sets whose heads suffice, and the sets that are settled."""
    keys, of_list = [*scope, "sig"], [*scope, "f"]
    depth = F.col("k") * factor
    heads = cut_lineage(wanted.join(lists, of_list).where(F.col("pos") <= depth))
    ends = heads.groupBy(*keys, "f", "k").agg(F.max(F.struct("pos", "votes", "label")).alias("end"))
    # A list shorter than its head holds no unseen label.
    going = F.col("end.pos") == depth
    bounds = ends.groupBy(*keys).agg(F.sum(F.when(going, F.col("end.votes")).otherwise(0)).alias("bound"), F.max(F.when(going, F.col("end.label"))).alias("last"))
    seen = heads.select(*keys, "k", "label").distinct().join(wanted.select(*keys, "f"), keys).join(lists, [*of_list, "label"])
    totals = seen.groupBy(*keys, "k", "label").agg(F.sum("votes").alias("votes"))
    by_votes = Window.partitionBy(*keys).orderBy(F.col("votes").desc(), "label")
    best = cut_lineage(totals.withColumn("r", F.row_number().over(by_votes).cast("long")).where(F.col("r") <= F.col("k")).join(bounds, keys))
    # An unseen label with exactly the bound's votes comes after the last label of every head.
    first = (F.col("votes") > F.col("bound")) | (F.col("votes") == F.col("bound")) & (F.col("label") <= F.col("last"))
    settled = best.groupBy(*keys, "k", "bound").agg(F.count_if(first).alias("n")).where((F.col("bound") == 0) | (F.col("n") == F.col("k")))
    settled = settled.select(*keys)
    return best.join(settled, keys, "left_semi").select(*keys, "r", "label", "votes"), settled


def top_sums(sets: DataFrame, heads: DataFrame, lists: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """scope..., sig, r, label, votes: the first ``k`` labels of each set by votes over all its lists, then by label.

    ``sets`` names the lists f of each set (scope..., sig, f), ``heads`` how many
    labels each set wants (scope..., sig, k), and ``lists`` comes from :func:`ranked_lists`.
    """
    keys = [*scope, "sig"]
    wanted = cut_lineage(sets.join(heads, keys).select(*keys, "f", "k"))
    found, factor = None, FIRST
    while found is None or wanted.limit(1).count():
        rows, settled = _search(wanted, lists, scope, factor)
        found = rows if found is None else found.unionByName(rows)
        wanted = cut_lineage(wanted.join(settled, keys, "left_anti"))
        factor *= GROWTH
    return found
