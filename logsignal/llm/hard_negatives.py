"""Hard negatives for contrastive training, by threshold joins on an inverted index.

An anchor's positives are its nearest vectors of the same label. For each of
them, hard negatives are the nearest vectors of other labels that are not too
near: their score lies in a window below the positive's.

Anchors and vectors are cut into blocks and slices, and each block meets each slice
in a task of its own. There a threshold join finds all pairs from a score on:

* The index lists, per dimension, the vectors with a part there. A vector's
  leading dimensions stay out of it as long as their norm times the longest
  anchor's cannot reach the threshold.
* Scores accumulate from the last dimensions to the first. A pair is given up
  once the norms of what remains cannot lift it to the threshold.
* The pairs left are scored exactly, in whole numbers.

The threshold starts near the top of an anchor's windows and is lowered until
each has enough vectors or has been searched to its end. Each slice thus gives
the first few vectors of every window, and the first few of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.runtime import save_table, shuffle_partitions

#: Vector components of a slice and of a block of anchors at most, and vectors of a slice at least.
SLICE_VALUES, BLOCK_VALUES, LEAST_SLICE = 1 << 22, 1 << 20, 512
#: Anchors and vectors scored at a time.
STRIP, WIDTH = 256, 8192
#: Thresholds in turn, as shares of the way from the highest score that counts to the lowest.
STEPS = (0.1, 0.25, 0.375, 0.5, 1.0)
#: Dimensions accumulated between two looks at the remaining norms, as a share of all.
QUARTER = 4
#: Pairs scored one by one at a time, and the share of a strip from which on scoring it whole is cheaper.
GATHER, DENSE = 1 << 15, 1 / 16
WHOLE = 1 << 53


class SliceIndex:
    """Vectors of a slice, indexed by dimension for scores of at least ``least`` with anchors up to ``longest`` long."""

    def __init__(self, rows: np.ndarray, longest: float, least: float):
        # Weak dimensions lead, so that many of them can stay out of the index.
        self.order = np.argsort((rows.astype(float) ** 2).sum(axis=0), kind="stable")
        x = rows[:, self.order].astype(float)
        self.norms = np.sqrt(np.pad(np.cumsum(x * x, axis=1), ((0, 0), (1, 0))))
        left_out = (self.norms[:, 1:] * longest < least).sum(axis=1)
        self.place = np.argsort(left_out, kind="stable")
        self.left_out = left_out[self.place]
        self.norms = self.norms[self.place]
        x = x[self.place]
        x[np.arange(x.shape[1]) < self.left_out[:, None]] = 0
        #: Dimension k lists the first ``listed[k]`` vectors; the others have left it out.
        self.listed = np.searchsorted(self.left_out, np.arange(x.shape[1]), side="right")
        self.lists = np.ascontiguousarray(x.T)

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, vector) places of all pairs that may score ``least`` (per anchor), and few others."""
        a = anchors[:, self.order].astype(float)
        norms = np.sqrt(np.pad(np.cumsum(a * a, axis=1), ((0, 0), (1, 0))))
        slack = 1e-9 * (1 + norms[:, -1] * self.norms[:, -1].max(initial=0))
        dims, n = len(self.lists), len(self.left_out)
        part, alive = np.zeros((len(a), n)), np.ones((len(a), n), bool)
        for stop in range(dims, 0, -max(1, dims // QUARTER)):
            start = max(0, stop - max(1, dims // QUARTER))
            listed = self.listed[stop - 1]
            part[:, :listed] += a[:, start:stop] @ self.lists[start:stop, :listed]
            # A vector's dimensions before ``start`` and those it left out can still add up to this.
            ahead = np.maximum(start, self.left_out)
            alive = part + norms[:, ahead] * self.norms[np.arange(n), ahead] >= (least - slack)[:, None]
            if alive.mean() < DENSE:
                break
        i, j = np.nonzero(alive)
        return i, self.place[j]


def scores(anchors: np.ndarray, rows: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of the pairs (i, j) of whole-number vectors."""
    if len(i) > DENSE * len(anchors) * len(rows):
        a, x = anchors.astype(float), rows.astype(float)
        if (a * a).sum(axis=1).max() * (x * x).sum(axis=1).max() < float(WHOLE) ** 2:
            return (a @ x.T)[i, j].astype(np.int64)
    out = np.empty(len(i), np.int64)
    for k in range(0, len(i), GATHER):
        out[k : k + GATHER] = (anchors[i[k : k + GATHER]] * rows[j[k : k + GATHER]]).sum(axis=1)
    return out


def _first(i: np.ndarray, s: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of each anchor's first ``n`` entries by score, then id."""
    order = np.lexsort((ids, -s, i))
    ranked = i[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < n]


def fill_windows(anchors: pd.DataFrame, rows: pd.DataFrame, low: np.ndarray, high: np.ndarray, wanted: int, same: bool) -> Iterator[pd.DataFrame]:
    """The first ``wanted`` vectors in every window of every anchor: anchor, window, row (places) and score.

    Both tables hold vec_id, label and v, all of one length. Window w of an
    anchor takes scores from ``low`` to ``high`` [anchor, w] and vectors of the
    anchor's label, other than itself, if ``same``, else of other labels.
    """
    a, x = np.stack(anchors["v"].to_numpy()).astype(np.int64), np.stack(rows["v"].to_numpy()).astype(np.int64)
    ids, labels, own, own_label = (t[c].to_numpy() for t in (rows, anchors) for c in ("vec_id", "label"))
    longest = np.sqrt((x.astype(float) ** 2).sum(axis=1)).max()
    reach = np.sqrt((a.astype(float) ** 2).sum(axis=1)) * longest + 1
    used = low <= high
    top = np.minimum(np.where(used, high, -reach[:, None]).max(axis=1), reach)
    bottom = np.maximum(np.where(used, low, reach[:, None]).min(axis=1), -reach)
    left = np.flatnonzero(used.any(axis=1) & (top >= bottom))
    for step in STEPS:
        if not len(left):
            break
        least = top[left] - step * (top[left] - bottom[left])
        index = SliceIndex(x, float(np.sqrt((a[left].astype(float) ** 2).sum(axis=1)).max()), float(least.min()))
        i, j = index.candidates(a[left], least)
        fits = (own_label[left[i]] == labels[j]) == same
        if same:
            fits &= own[left[i]] != ids[j]
        i, j = i[fits], j[fits]
        s = scores(a[left], x, i, j)
        full, found = np.ones(len(left), bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((s >= np.maximum(low[left[i], w], least[i])) & (s <= high[left[i], w]))
            inside = inside[_first(i[inside], s[inside], ids[j[inside]], wanted)]
            full &= (np.bincount(i[inside], minlength=len(left)) >= wanted) | (least <= low[left, w]) | ~used[left, w]
            found.append((w, inside))
        full |= step == 1.0
        for w, inside in found:
            inside = inside[full[i[inside]]]
            yield pd.DataFrame({"anchor": left[i[inside]], "window": w, "row": j[inside], "score": s[inside]})
        left = left[~full]


def _strips(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Parts of both tables small enough to be scored together, with vectors of one length."""
    for _, a in anchors.groupby(anchors["v"].map(len), sort=False):
        x = rows[rows["v"].map(len) == len(a["v"].iloc[0])]
        for i in range(0, len(a), STRIP):
            for j in range(0, len(x), WIDTH):
                yield a.iloc[i : i + STRIP], x.iloc[j : j + WIDTH]


def comparable(vectors: DataFrame, resolution: int, vec_id: str, embedding: str, label: str) -> DataFrame:
    """vec_id, label, v of the rows that take part; components x become floor(resolution * x)."""
    v = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), v.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = rows.withColumn("v", F.transform("v", lambda x: F.floor(F.lit(float(resolution)) * x)))
    return whole.groupBy("vec_id").agg(F.min(F.struct("v", "label")).alias("row")).select("vec_id", "row.label", "row.v")


def _meet(anchors: DataFrame, rows: DataFrame, blocks: int, slices: int):
    """Every block of anchors with every slice of vectors, ready for one task each."""
    dealt = lambda n: F.pmod(F.xxhash64(F.lit(n), "vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", dealt(blocks)).withColumn("slice", each(slices))
    right = rows.withColumn("slice", dealt(slices)).withColumn("block", each(blocks))
    return left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    resolution: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the vectors after their components x became
    floor(``resolution`` * x), and must fit a long; ties go to the smaller vec_id. ``is_anchor`` is a
    condition on vec_id. An anchor's positives are its first ``positives`` other
    vectors of the same label. Each positive's negatives are the first
    ``negatives`` vectors of other labels whose score is from ``low_percent`` to
    ``high_percent`` percent of the positive's, numbered from 1 by ``rank``.

    Vectors without an id or label, null vectors and those with null or
    non-finite components take no part. Of rows with one id the smallest vector
    counts. Only vectors of equal length are compared. Positives with a
    negative score have no negatives.
    """
    spark = vectors.sparkSession
    rows = save_table(comparable(vectors, resolution, vec_id, embedding, label), "whole-vectors")
    anchors = rows.where(is_anchor)
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    size = min(max(LEAST_SLICE, n // (2 * shuffle_partitions(spark))), max(1, SLICE_VALUES // width))
    slices, blocks = max(1, -(-n // size)), max(1, -(-n_anchors * width // BLOCK_VALUES))

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "other": [], "score": []})]
        for a, x in _strips(left, right):
            wide = np.full((len(a), 1), np.iinfo(np.int64).max)
            for part in fill_windows(a, x, -wide, wide, positives, same=True):
                found.append(pd.DataFrame({"vec_id": a["vec_id"].to_numpy()[part["anchor"]], "other": x["vec_id"].to_numpy()[part["row"]], "score": part["score"]}))
        return pd.concat(found, ignore_index=True)

    id_type = rows.schema["vec_id"].dataType.simpleString()
    near = _meet(anchors, rows, blocks, slices).applyInPandas(nearest, f"vec_id {id_type}, other {id_type}, score long")
    by_anchor = Window.partitionBy("vec_id").orderBy(F.desc("score"), "other")
    first = near.withColumn("rank", F.row_number().over(by_anchor)).where(F.col("rank") <= positives)
    listed = first.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("rank", "other", "score"))).alias("p"))
    asked = save_table(
        anchors.join(listed, "vec_id").select("vec_id", "label", "v", F.col("p.other").alias("positive"), F.col("p.score").alias("score")), "anchors"
    )

    def below(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: [] for c in ("vec_id", "positive", "positive_score", "other", "score")})]
        for a, x in _strips(left, right):
            score = np.full((len(a), positives), -1, np.int64)  # a window below it holds nothing
            positive = np.zeros((len(a), positives), a["vec_id"].to_numpy().dtype)
            for k, (ids, s) in enumerate(zip(a["positive"], a["score"])):
                positive[k, : len(ids)], score[k, : len(s)] = ids, s
            low, high = -(-low_percent * score // 100), high_percent * score // 100
            low[score < 0], high[score < 0] = 1, 0
            for part in fill_windows(a, x, low, high, negatives, same=False):
                at = (part["anchor"].to_numpy(), part["window"].to_numpy())
                found.append(
                    pd.DataFrame(
                        {"vec_id": a["vec_id"].to_numpy()[at[0]], "positive": positive[at], "positive_score": score[at]}
                        | {"other": x["vec_id"].to_numpy()[part["row"]], "score": part["score"].to_numpy()}
                    )
                )
        return pd.concat(found, ignore_index=True)

    schema = f"vec_id {id_type}, positive {id_type}, positive_score long, other {id_type}, score long"
    hard = _meet(asked, rows, blocks, slices).applyInPandas(below, schema)
    by_positive = Window.partitionBy("vec_id", "positive").orderBy(F.desc("score"), "other")
    ranked = hard.withColumn("rank", F.row_number().over(by_positive).cast("long")).where(F.col("rank") <= negatives)
    return ranked.select(
        F.col("vec_id").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
