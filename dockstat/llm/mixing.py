"""Mix sources to target weights with a curriculum that changes over training.

Each source has a weight at the start and at the end of training, linear in
between. Its mean weight sets how many tokens the mix takes from it; the ramp
sets when. Integrating the weight gives the source's cumulative demand over
training time. A document sits at some cumulative token count of its shuffled
source, and inverting the demand at that count gives its training position in
[0, 1]. Sorting all documents by position by range yields the training order.

Shuffled order and running counts are kept in hash buckets: totals per (source,
bucket) are summed first, and only then does each bucket add up its own rows, so
a source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm.text import group_key


def source_targets(sizes: DataFrame, weights: Column, max_passes: int = 3) -> DataFrame:
    """Tokens to take from each source so that all targets add up to all tokens.

    ``sizes`` has one row per source with its ``source_size``; ``weights`` is an
    expression over its columns. A target never exceeds ``max_passes`` times its
    source; the excess is shared among the others by weight until none is above.
    Adds ``target`` (double). Empty sources get 0. One row per source is all
    that these windows see.
    """
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_key")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    levels = (
        sizes.withColumn("_weight", weights.cast("double"))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("_level", (F.sum("source_size").over(everything)
                               - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                    / F.sum("_weight").over(onward))
    )
    # Sources in order of room per weight: all before the first that can hold
    # its share at the current level are full, the rest share at that level.
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap") * (1 + 1e-12), F.struct(
        (F.col("_cap") / F.col("_weight")).alias("room"), "source_key", F.col("_level").alias("level")))
    return (
        levels.withColumn("_level", F.min(fits).over(everything)["level"])
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
        .drop("_level", "_cap", "_weight")
    )


def position_at(share: Column, ramp: Column) -> Column:
    """Training time in [0, 1] by which a source has delivered ``share`` of its target.

    With a weight proportional to ``1 + ramp * (2t - 1)``, demand by time t is
    ``t + ramp * (t^2 - t)``; this is its inverse. ``ramp`` lies in [-1, 1]: -1
    fades the source out, 0 spreads it evenly, 1 fades it in.
    """
    rest = 1 - ramp
    root = F.sqrt(rest * rest + 4 * ramp * share)
    return F.when(share > 0, 2 * share / (rest + root)).otherwise(0.0)


def mix_sources(docs: DataFrame, size: Column, weights: Column, ramps: Column, doc_id: str = "doc_id",
                source: str = "source", max_passes: int = 3, seed: int = 0,
                buckets: int = 1024) -> DataFrame:
    """Every row of ``docs`` with what the mix takes from it, and when.

    ``weights`` and ``ramps`` are expressions over ``source_rank`` (1-based, by
    code point, NULL last) and ``source_size``. Adds ``size``, ``source_size``
    (long), ``target`` (double) and ``uses``: one struct (``position``,
    ``tokens``) for each pass that reaches the document. The last document of a
    source gives only the tokens that its target still needs, so totals meet
    targets to the token. Sizes of 0 and documents beyond the target have no
    uses. Rows alike in ``doc_id`` are separate documents; columns of ``docs``
    with the added names are replaced. Draws depend on ``doc_id`` and ``seed``
    alone, so reruns agree.
    """
    draw = F.xxhash64(F.lit(seed), F.col(doc_id))
    sized = docs.withColumns({
        "size": size, "source_key": group_key(F.col(source)),
        "_draw": draw, "_bucket": F.pmod(draw, F.lit(buckets)),
    })
    per_bucket = sized.groupBy("source_key", "_bucket").agg(
        F.sum("size").alias("_held"), F.first(source).alias("_name"))
    earlier = Window.partitionBy("source_key").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
    totals = per_bucket.groupBy("source_key").agg(
        F.sum("_held").alias("source_size"), F.first("_name").alias("_name"))
    ranked = totals.withColumn("source_rank", F.row_number().over(
        Window.orderBy(F.col("_name").asc_nulls_last())))
    plan = source_targets(ranked, weights, max_passes).withColumn("_ramp", ramps.cast("double"))
    places = starts.drop("_held", "_name").join(plan.drop("_name", "source_rank"), "source_key")

    within = Window.partitionBy("source_key", "_bucket").orderBy("_draw", doc_id).rowsBetween(
        Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    passes = F.ceil(F.try_divide(budget, "source_size")).cast("int")
    taken = F.least(F.col("size"), budget - F.col("_start"))

    def use(k: Column) -> Column:
        start = F.col("_start") + k * F.col("source_size")
        tokens = F.least(F.col("size"), budget - start)
        return F.struct(position_at((start + tokens / 2) / budget, F.col("_ramp")).alias("position"),
                        tokens.alias("tokens"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), passes - 1), use), lambda u: u["tokens"] > 0)
    none = F.array().cast("array<struct<position:double,tokens:bigint>>")
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "uses")]
    return (
        sized.drop("source_size", "target", "uses").join(places, ["source_key", "_bucket"])
        .withColumn("_start", F.col("_before") + F.sum("size").over(within) - F.col("size"))
        .withColumn("uses", F.when((taken > 0) | (passes > 1), uses).otherwise(none))
        .select(*kept, "size", "source_size", "target", "uses")
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use with its ``position`` and ``tokens``, in training order."""
    return (
        mixed.drop("position", "tokens").withColumn("_use", F.explode("uses"))
        .select("*", "_use.position", "_use.tokens").drop("_use", "uses")
        .orderBy("position")
    )
