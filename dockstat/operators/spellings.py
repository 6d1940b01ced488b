"""Known sellers that unmatched seller ids were probably meant to be.

Bookings whose seller id is not in the lookup drop out of every seller report.
Many such ids are one slip away from a known one. Comparing all pairs is out of
the question for large lookups, so both sides are listed under every spelling
that is left when one letter is deleted. Ids that are one insertion, deletion,
replacement or swap of neighbours apart share such a spelling, and an ordinary
join on it finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.functions import text as TX


def _places(text: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))


def shortened_spellings(text: Column) -> Column:
    """The text itself and every text left when one of its letters is deleted."""
    shorter = F.transform(_places(text), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def edits(a: Column, b: Column) -> Column:
    """0 for equal texts, 1 if one edit or a swap of neighbours makes them equal, else NULL."""
    swapped = F.exists(_places(a), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return F.when(a == b, 0).when((F.levenshtein(a, b) == 1) | swapped, 1)


def seller_id_suggestions(ops: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each seller id without a seller, its bookings and the known id it most likely stands for.

    Ids are compared without regard to case and surrounding space. ``candidates``
    counts the known ids at the smallest distance, ``edits`` (0 or 1); only a
    single candidate is suggested, since a guess between several would credit
    the wrong seller. Ids further from all known ones have none. NULL ids are
    left out.
    """
    known = sellers.select("seller_id").where("seller_id IS NOT NULL").distinct()
    unmatched = ops.where("seller_id IS NOT NULL").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("operations")).join(known, "seller_id", "left_anti")

    def listed(ids: DataFrame, name: str) -> DataFrame:
        plain = ids.select(F.col("seller_id").alias(name), F.upper(TX.strip_space("seller_id")).alias(f"_{name}"))
        return plain.withColumn("_spelling", F.explode(shortened_spellings(F.col(f"_{name}"))))

    near = (
        listed(unmatched, "seller_id").join(listed(known, "known_id"), "_spelling")
        .select("seller_id", "known_id", edits(F.col("_seller_id"), F.col("_known_id")).alias("edits"))
        .where("edits IS NOT NULL").distinct()
        .groupBy("seller_id", "edits").agg(F.count(F.lit(1)).alias("candidates"), F.min("known_id").alias("known_id"))
        .groupBy("seller_id").agg(F.min(F.struct("edits", "candidates", "known_id")).alias("best"))
    )
    return unmatched.join(near, "seller_id", "left").select(
        "seller_id", "operations",
        F.when(F.col("best.candidates") == 1, F.col("best.known_id")).alias("suggested_seller_id"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.col("best.edits").alias("edits"),
    )
