"""Consecutive numbering and top-k without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`number_rows` instead range-partitions and sorts the rows, numbers them where
they stand and adds the sizes of the partitions before theirs, with one shuffle.
The numbered rows are saved first, so the numbers and the partition sizes come
from the same cut even if a task is retried. Only one count per
partition (a few hundred numbers at most) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.runtime import cut_lineage, shuffle_partitions


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ascending ``order``.

    ``order`` holds plain expressions (negate a number for descending order).

    ``order`` must be a total order on the rows (end it with a unique key);
    otherwise tied rows are numbered in an arbitrary but gap-free way.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    sort_exprs = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order))]
    keyed = df.select("*", *[c.alias(f"_o{i}") for i, c in enumerate(order)])
    # In a sorted partition this id is the partition's number, then the row's place in it.
    ranged = keyed.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)
    placed = cut_lineage(ranged.withColumn("_id", F.monotonically_increasing_id()))
    local = placed.select(
        "*", F.shiftright("_id", 33).alias("_part"), (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local")
    ).drop("_id")
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long")
    )
    return out.drop("_part", "_local", "_offset", *[f"_o{i}" for i in range(len(order))])


def group_quantiles(values: DataFrame, group: Sequence[str], value: str, share: float, name: str = "quantile") -> DataFrame:
    """group..., ``name``: per group, the smallest value that at least ``share`` of its values do not exceed.

    Distributed selection: equal values become one row with their number, the
    rows are range-partitioned by group and value, and each partition reports
    how many values of each group it holds. These sums tell which partition
    holds the wanted rank, and only that part of the group is searched. However many
    values a group has, no task receives more of them than one partition holds.
    """
    tallies = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = tallies.repartitionByRange(shuffle_partitions(values.sparkSession), *group, value)
    # Saved, so that the partitions stay the same for both looks at them.
    stored = cut_lineage(ranged.withColumn("_part", F.shiftright(F.monotonically_increasing_id(), 33)))
    held = stored.groupBy(*group, "_part").agg(F.sum("_n").alias("_held"))
    whole = Window.partitionBy(*group)
    upto = F.sum("_held").over(whole.orderBy("_part"))
    placed = held.select(*group, "_part", (upto - F.col("_held")).alias("_before"), upto.alias("_upto"), (F.lit(share) * F.sum("_held").over(whole)).alias("_rank"))
    wanted = placed.where((F.col("_before") < F.col("_rank")) & (F.col("_upto") >= F.col("_rank")))
    within = Window.partitionBy(*group, "_part").orderBy(value)
    searched = stored.join(wanted, [*group, "_part"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    return searched.where(F.col("_upto") >= F.col("_rank")).groupBy(*group).agg(F.min(value).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (sort expressions), numbered from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so only ``k`` rows meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 within the group.

    Spark plans a rank filter on a partitioned window with a group limit before
    the shuffle, so a huge group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)
