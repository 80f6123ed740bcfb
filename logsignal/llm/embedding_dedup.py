"""Near-duplicate embeddings by sorted passes over random hashes.

In each pass every vector gets a few random hashes, and the vectors of a label
are sorted by them, one after the other. Vectors that point the same way often
have equal hashes and come to stand close together, so each is compared with its
neighbours in the sorted order alone. Pairs of enough cosine are links; those of all
passes are united. A hash names the random direction closest to the
vector (Andoni et al., *Practical and optimal LSH for angular distance*, 2015),
after the label's mean has been taken off: what all vectors of a label have in
common would give them all the same hashes.

The work grows with the number of vectors, not with its square. A link that no
pass brings within the window is missed. For 300,000 vectors of one label with 64
dimensions and pairs of cosine 0.983, the default settings bring together all
pairs where other vectors are unrelated, 99.8% where their typical cosine is 0.8, and
98% where it is 0.9. A label with no more vectors than the window is nearly always
compared as a whole. ``exact=True`` compares all vectors of a label in blocks
instead, at a cost that grows with the square of a label.

Equal vectors are one row before anything is compared. The links of each vector
are counted afterwards, among the members of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from logsignal.operators.components import connected_components
from logsignal.operators.ranking import number_rows
from logsignal.runtime import save_table, shuffle_partitions

SEED = 17
#: Vectors of a slice at most, and at least where there are so many.
BLOCK, LEAST_BLOCK = 8192, 256
#: Rows of a matrix product computed at a time.
STRIP = 1024
#: Sorted passes, and neighbours that a vector is compared with at least on each side.
PASSES, WINDOW = 12, 1024
#: Hashes a pass sorts by, and random directions that each of them chooses from.
HASHES, DIRECTIONS = 3, 64
#: What a cosine in single precision may be off by.
ROUNDING = 1e-4


def unit(vectors) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def comparable(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """vec_id, v, label, dim, h1, h2 of the vectors that can be linked: a label, and finite components that are not all zero.

    Of several vectors under one id the smallest is taken. h1 and h2 together tell different vectors apart.
    """
    v = F.col(embedding)
    if vectors.schema[embedding].dataType.elementType != FloatType():
        v = v.cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.struct(F.col(label).alias("label"), v.alias("v")).alias("r"))
    usable = F.col("r.label").isNotNull() & F.exists("r.v", lambda x: x != 0) & ~F.exists("r.v", bad)
    one = rows.where(usable & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.v", "r.label")
    return one.select("*", F.size("v").alias("dim"), F.xxhash64("label", "v").alias("h1"), F.xxhash64(F.lit(SEED), "v", "label").alias("h2"))


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the vectors, scaled to length 1, of each label and length in a batch, and their number."""
    for batch in batches:
        for dim, rows in batch.groupby("dim"):
            codes, labels = pd.factorize(rows["label"])
            order = np.argsort(codes, kind="stable")
            starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
            total = np.add.reduceat(unit(rows["v"])[order], starts)
            yield pd.DataFrame({"dim": dim, "label": labels, "n": np.bincount(codes), "total": list(total)})


def label_means(vectors: DataFrame) -> DataFrame:
    """dim, label, mean: the mean of each label's vectors of one length, scaled to length 1."""
    label = vectors.schema["label"].dataType.simpleString()
    sums = vectors.select("dim", "label", "v").mapInPandas(_sums, f"dim int, label {label}, n long, total array<double>")
    parts = sums.select("dim", "label", "n", F.posexplode("total").alias("k", "x"))
    means = parts.groupBy("dim", "label", "k").agg((F.sum("x") / F.sum("n")).alias("x"))
    ordered = F.array_sort(F.collect_list(F.struct("k", "x")))
    return means.groupBy("dim", "label").agg(F.transform(ordered, lambda p: p["x"]).alias("mean"))


def sort_keys(x: np.ndarray, turn: int) -> np.ndarray:
    """Key of each row in a pass: its hashes, then its place along one more direction."""
    rng = np.random.default_rng([SEED, turn, x.shape[1]])
    key = np.zeros(len(x), np.int64)
    for _ in range(HASHES):
        along = x @ rng.standard_normal((x.shape[1], DIRECTIONS)).astype(x.dtype)
        closest = np.abs(along).argmax(axis=1)
        key = key * 2 * DIRECTIONS + 2 * closest + (along[np.arange(len(x)), closest] > 0)
    place = x @ unit([rng.standard_normal(x.shape[1])])[0]  # within -2 and 2, as both vector and mean are within length 1
    return (key << 32) + ((place + 2) * (1 << 29)).astype(np.int64)


def _hash(passes: int):
    def keys(vectors: pd.Series, means: pd.Series) -> pd.Series:
        out, dims = np.empty((len(vectors), passes), np.int64), vectors.map(len).to_numpy()
        for dim in np.unique(dims):
            at = np.flatnonzero(dims == dim)
            x = (unit(vectors.iloc[at]) - np.stack(means.iloc[at])).astype(np.float32)
            out[at] = np.stack([sort_keys(x, turn) for turn in range(passes)], axis=1)
        return pd.Series(list(out))

    return F.pandas_udf(keys, "array<long>")


def _neighbours(least: float, window: int):
    """Links among sorted rows, each compared with at least ``window`` rows before and after it."""

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        x, ids, run = unit(rows["v"]), rows["vec_id"].to_numpy(), rows["run"].to_numpy()
        rough = x.astype(np.float32)
        for k in range(0, len(x), window):
            here, there = slice(k, k + window), slice(k, k + 2 * window)
            near = (rough[here] @ rough[there].T >= least - ROUNDING) & (run[here, None] == run[there])
            np.fill_diagonal(near, False)
            at = np.flatnonzero(near.any(axis=1))
            if len(at):
                near = near[at] & (x[here][at] @ x[there].T >= least)
                heads, other_heads = _heads(near, ids[here][at], ids[there])
                yield pd.DataFrame({"vec_id": np.append(ids[here][at], ids[there]), "head": np.append(heads, other_heads)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            rows["run"] = rows.groupby(["turn", "dim", "label"]).ngroup()
            for _, same_length in rows.groupby("dim"):
                for found in links(same_length):
                    yield found[found["vec_id"] != found["head"]]
            held = rows.tail(window).drop(columns="run")

    return compare


def neighbour_links(vectors: DataFrame, least: float, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """vec_id, head: pairs that connect the vectors (vec_id, v, label, dim) linked within the window of any pass.

    Rows on both sides of a border between two tasks do not meet in that pass.
    """
    keyed = vectors.join(label_means(vectors), ["dim", "label"]).withColumn("keys", _hash(passes)("v", "mean"))
    turns = keyed.select("vec_id", "v", "label", "dim", F.posexplode("keys").alias("turn", "key"))
    order = ["turn", "dim", "label", "key", "vec_id"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("turn", "dim", "label", "vec_id", "v").mapInPandas(_neighbours(least, window), "vec_id long, head long").distinct()


def _place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Place of each vector, scaled to length 1, along a direction that all vectors of its length share."""
    for batch in batches:
        out, dims = np.empty(len(batch)), batch.map(len).to_numpy()
        for dim in np.unique(dims):
            at = np.flatnonzero(dims == dim)
            out[at] = unit(batch.iloc[at]) @ unit([np.random.default_rng([SEED, dim]).standard_normal(dim)])[0]
        yield pd.Series(out)


def _heads(near: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix that has links, the id of the first row it is connected with."""
    left, right = left_ids.copy(), right_ids.copy()
    open_left, open_right = near.any(axis=1), near.any(axis=0)
    for start in range(len(left)):
        if not open_left[start]:
            continue
        rows = np.array([start])
        while len(rows):
            left[rows], open_left[rows] = left_ids[start], False
            columns = np.flatnonzero(near[rows].any(axis=0) & open_right)
            right[columns], open_right[columns] = left_ids[start], False
            rows = np.flatnonzero(near[:, columns].any(axis=1) & open_left)
    return left, right


def _compare(least: float):
    def links(left: pd.DataFrame, right: pd.DataFrame | None) -> Iterator[pd.DataFrame]:
        x, ids, copies = unit(left["v"]), left["vec_id"].to_numpy(), left["copies"].to_numpy()
        y, others, more = (x, ids, copies) if right is None else (unit(right["v"]), right["vec_id"].to_numpy(), right["copies"].to_numpy())
        near = np.concatenate([x[k : k + STRIP] @ y.T >= least for k in range(0, len(x), STRIP)])
        if right is None:
            near |= near.T
            np.fill_diagonal(near, False)
        heads, other_heads = _heads(near, ids, others)
        yield pd.DataFrame({"vec_id": ids, "n": near @ more, "head": heads})
        # Within one slice these rows only complete the connections.
        yield pd.DataFrame({"vec_id": others, "n": copies @ near * (right is not None), "head": other_heads})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "n": [], "head": []}, dtype="int64")]
        rows = rows[rows.groupby(["dim", "label"], dropna=False)["vec_id"].transform("size") > 1]
        for _, run in rows.groupby(["dim", "label"], sort=False, dropna=False):
            left, right = run[run["side"] == 0], run[run["side"] == 1]
            found += links(left, None if run["i"].iloc[0] == run["j"].iloc[0] else right)
        out = pd.concat(found, ignore_index=True)
        return out[(out["n"] > 0) | (out["vec_id"] != out["head"])]

    return compare


def link_counts(vectors: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """vec_id, n, head: links of each vector (vec_id, v, label, dim, copies) in each comparison of two slices that has any.

    Vectors are sorted by length, label and their place along one direction, and
    cut into slices of bounded size. Linked vectors of length 1 are close to each
    other, so a slice is compared with itself and with those of the same label
    within that reach, every two in a task of their own. No link is missed.

    A vector with ``copies`` counts as so many links. A vector's ``n`` add up to its number of links, and the pairs of vec_id and
    ``head`` connect exactly the vectors that links connect.
    """
    size = min(block, max(LEAST_BLOCK, vectors.count() // (2 * shuffle_partitions(vectors.sparkSession))))
    placed = vectors.withColumn("place", F.pandas_udf(_place, "double")("v"))
    numbered = number_rows(placed, [F.col(c) for c in ("dim", "label", "place", "vec_id")], "number", start=0)
    rows = numbered.withColumn("slice", F.floor(F.col("number") / size)).select("vec_id", "v", "label", "dim", "copies", "place", "slice")
    run = rows.groupBy("dim", "label", "slice").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    before = run.select("dim", "label", F.col("slice").alias("i"), "high")
    after = run.select("dim", "label", F.col("slice").alias("j"), "low")
    # Unit vectors of this cosine are so far apart; the rest covers rounding.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6
    pairs = before.join(after, ["dim", "label"]).where((F.col("i") < F.col("j")) & (F.col("low") - F.col("high") <= reach))
    sides = F.inline(F.array(*[F.struct(F.col(c).alias("slice"), F.lit(k).alias("side")) for k, c in enumerate("ij")]))
    apart = rows.join(pairs.select("dim", "label", "i", "j", sides), ["dim", "label", "slice"])
    within = rows.select("*", F.col("slice").alias("i"), F.col("slice").alias("j"), F.lit(0).alias("side"))
    columns = ["vec_id", "v", "label", "dim", "copies", "i", "j", "side"]
    both = within.select(columns).unionByName(apart.select(columns))
    return both.groupBy("i", "j").applyInPandas(_compare(least), "vec_id long, n long, head long")


def near_duplicates(
    vectors: DataFrame,
    least: float = 0.98,
    exact: bool = False,
    passes: int = PASSES,
    window: int = WINDOW,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of equal label and length are linked if their cosine is at least
    ``least``. component_id is the smallest vec_id reachable over links; the
    vector that bears it is kept. Vectors without a label, with null or
    non-finite components or of length zero link with nothing, as do vectors
    without an id, whose component_id is null. ``vec_id`` is expected to be
    unique; rows repeated under one id count as one vector, the smallest of
    them by label and components.

    Links are found by ``passes`` sorted passes with ``window`` neighbours on each
    side, or with ``exact`` by comparing all vectors of a label.
    """
    usable = save_table(comparable(vectors, vec_id, embedding, label), "vectors")
    heads = save_table(usable.groupBy("h1", "h2").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "copies")
    distinct = save_table(usable.drop("h1", "h2").join(heads.select("vec_id", "copies"), "vec_id"), "distinct-vectors")
    if exact:
        links = save_table(link_counts(distinct, least), "links")
        groups = connected_components(links, "vec_id", "head")
    else:
        groups = connected_components(neighbour_links(distinct, least, passes, window), "vec_id", "head")
        members = distinct.drop("label").join(groups.select(F.col("vertex").alias("vec_id"), F.col("component").alias("label")), "vec_id")
        links = link_counts(save_table(members, "grouped-vectors"), least)
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    described = heads.join(groups.withColumnRenamed("vertex", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
    n_links = F.coalesce("n", F.lit(0)) + F.col("copies") - 1
    described = described.select("h1", "h2", n_links.alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    found = usable.select(F.col("vec_id").alias("_id"), "h1", "h2").join(described, ["h1", "h2"])
    ids = vectors.select(F.col(vec_id).alias("vec_id"))
    component = F.coalesce("component", "vec_id")
    return ids.join(found, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
