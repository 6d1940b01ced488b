"""Ordering helpers that never funnel a whole table or group into one task.

Numbering rows in a total order is done the distributed way: range-partition
and sort, materialize the sorted rows once in the shared checkpoint folder,
count rows per partition (one small row per partition), and add each
partition's offset to the row's index within it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.operators.joins import attach
from dockstat.session import checkpoint_root


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken arbitrarily
    unless ``order`` is total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is tiny whatever the table size.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + local_index + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "rank",
                       per_group: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """1-based rank of each row within its group under a total ``order``.

    Equivalent to ``row_number()`` over ``partitionBy(groups).orderBy(order)``,
    but a group holding a third of the rows is spread over many tasks.

    ``per_group`` may add columns to the table of groups, which has each group's
    number of rows as ``group_rows``. Every row gets those of its group by the join
    that ranks it, which saves shuffling all rows again for another one.
    """
    pos = with_global_position(df, [*groups, *order], "_gpos")
    firsts = pos.groupBy(*groups).agg(F.min("_gpos").alias("_first"), F.count(F.lit(1)).alias("group_rows"))
    if per_group:
        firsts = per_group(firsts)
    cond = None
    r = firsts.drop("group_rows").withColumnsRenamed({g: f"_g_{g}" for g in groups})
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        cond = c if cond is None else cond & c
    joined = attach(pos, r, cond, "inner")
    return joined.withColumn(name, F.col("_gpos") - F.col("_first") + F.lit(1)).drop(
        "_gpos", "_first", *[f"_g_{g}" for g in groups]
    )


def near_top(df: DataFrame, group: str, value: str, key: str, k: int, classes: int = 1024) -> DataFrame:
    """Rows that can be among the ``k`` keys of their group with the smallest ``value``.

    Keys are dealt into ``classes`` by hash. The smallest values of different
    classes belong to different keys, so the k-th of them is no smaller than the
    k-th value of the whole group, and every row above it can go. That takes one
    small aggregation and no sorting of the rows; slightly more than ``k`` keys a
    group are left, copies of their rows included.
    """
    dealt = df.groupBy(group, F.pmod(F.xxhash64(key), F.lit(classes)).alias("_class"))
    least = F.sort_array(F.collect_list("_least"))
    bars = dealt.agg(F.min(value).alias("_least")).groupBy(F.col(group).alias("_group")).agg(
        F.get(least, F.lit(k - 1)).alias("_bar"))
    # One row per group.
    return df.join(F.broadcast(bars), F.col(group) == F.col("_group")).where(
        F.col("_bar").isNull() | (F.col(value) <= F.col("_bar"))).drop("_group", "_bar")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    salt_key: str, name: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered 1..k.

    Two steps: each group is split into ``salt_buckets`` sub-groups by a hash
    of ``salt_key``, each keeping its own first ``k``; the final ranking then
    sees at most ``salt_buckets x k`` rows per group. A group holding a third
    of all rows is thus spread over many tasks, and the result equals ranking
    the whole group at once.
    """
    salted = df.withColumn("_salt", F.abs(F.xxhash64(F.col(salt_key))) % F.lit(salt_buckets))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    final = pre.withColumn(name, F.row_number().over(w2).cast("long"))
    return final.where(F.col(name) <= k).drop("_salt", "_r")
