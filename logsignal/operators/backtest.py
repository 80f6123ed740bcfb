"""What refitting the transition model every day would have changed.

A model refitted before a day knows the token pairs of all earlier days. No model
is fitted anew: pairs are counted per day once, and running totals over the days give
every day's model. A pair that occurs on a day has a row for that day, so its
running total up to the day before is the very count the refitted model has for
it, and looking it up is part of the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.arrays import adjacent_pairs
from logsignal.operators.sequences import UNSEEN_FLOOR


def counts_before(daily: DataFrame, keys: list[str], count: str, split: Column, name: str) -> DataFrame:
    """``daily`` with ``refit_<name>``, the sum of ``count`` over earlier days, and ``fixed_<name>``, over days before ``split``."""
    same = Window.partitionBy(*keys)
    day_number = F.unix_date("day")
    earlier = F.sum(count).over(same.orderBy(day_number).rangeBetween(Window.unboundedPreceding, -1))
    first = F.sum(F.when(F.col("day") < split, F.col(count))).over(same)
    return daily.withColumns({f"refit_{name}": F.coalesce(earlier, F.lit(0)), f"fixed_{name}": F.coalesce(first, F.lit(0))})


def pair_models(pairs: DataFrame, split: Column) -> DataFrame:
    """day, unigram, next, fixed_cp, refit_cp for every pair and day from ``split`` on; null where the model never saw the pair.

    ``pairs`` holds day, unigram, next and n, the number of times.
    """
    daily = pairs.groupBy("day", "unigram", "next").agg(F.sum("n").alias("n"))
    totals = daily.groupBy("day", "unigram").agg(F.sum("n").alias("total"))
    of_pair = counts_before(daily, ["unigram", "next"], "n", split, "n").where(F.col("day") >= split)
    of_first = counts_before(totals, ["unigram"], "total", split, "total").where(F.col("day") >= split)
    share = lambda model: F.when(F.col(f"{model}_n") > 0, F.col(f"{model}_n") / F.col(f"{model}_total")).alias(f"{model}_cp")
    return of_pair.join(of_first, ["day", "unigram"]).select("day", "unigram", "next", share("fixed"), share("refit"))


def refit_backtest(sessions: DataFrame, split: str, floor: float = UNSEEN_FLOOR) -> DataFrame:
    """day, n_sessions, fixed_score, refit_score, fixed_unseen, refit_unseen for each day from ``split`` on.

    ``sessions`` holds key (unique), day and token. The fixed model is fitted on all days before
    ``split``, the refitted one on all days before the day in question. Scores are means over the
    day's sessions with at least one token pair; ``..._unseen`` is the share of the day's
    pairs, repeats counted, that the model never saw.
    """
    at = F.lit(split).cast("date")
    one = sessions.select("key", "day", F.inline(adjacent_pairs("token"))).groupBy("key", "day", "unigram", "next").agg(F.count(F.lit(1)).alias("n"))
    known = one.where(F.col("day") >= at).join(pair_models(one, at), ["day", "unigram", "next"])
    n = F.sum("n")
    score = lambda model: F.pow(F.lit(2.0), F.sum(F.col("n") * F.log2(F.coalesce(f"{model}_cp", F.lit(floor)))) / n).alias(f"{model}_score")
    unseen = lambda model: F.sum(F.when(F.col(f"{model}_cp").isNull(), F.col("n")).otherwise(0)).alias(f"{model}_unseen")
    scored = known.groupBy("day", "key").agg(n.alias("n"), *(f(model) for f in (score, unseen) for model in ("fixed", "refit")))
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("fixed_score").alias("fixed_score"),
        F.avg("refit_score").alias("refit_score"),
        (F.sum("fixed_unseen") / F.sum("n")).alias("fixed_unseen"),
        (F.sum("refit_unseen") / F.sum("n")).alias("refit_unseen"),
    )
