"""Connected components of a graph kept in tables, however large or long its components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.session import checkpoint_root, stored

EDGES_PER_TASK = 250_000


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    With ``larger`` only neighbours above the node are relinked, otherwise the
    node and its neighbours below it. Alternating the two shrinks every
    component to a star around its smallest node.
    """
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger:
        moved = both.where(F.col("b") > F.col("a")).join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            centre.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for nodes with an edge.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops don't
    matter, rows with a NULL are ignored. Each round is checkpointed, and rounds
    go on until nothing changes. Tasks get edges enough to be worth starting, so
    the many rounds of a small graph don't leave thousands of tiny files.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(
        ).transform(stored)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = state(now)
    while before[0]:
        tasks = -(-before[0] // EDGES_PER_TASK)
        wide = _star(now.coalesce(tasks), larger=True).coalesce(tasks).distinct().coalesce(tasks)
        now = _star(wide, larger=False).coalesce(tasks).distinct().coalesce(tasks).transform(stored)
        after = state(now)
        if after == before:
            break
        before = after
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def as_links(components: DataFrame) -> DataFrame:
    """Links (a, b) from each node to its component, which stand for all links that it came from."""
    return components.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a != b")
