"""Seller punctuality with the effects of sites and hours taken out.

The on-time flag is modelled as a constant plus one effect per seller, site and
hour, with a ridge penalty on the effects. Sellers are many, sites and hours few.
For given other effects a seller's own effect has a closed form, so sellers drop
out of the equations. What is left is one small system over sites and hours,
summed up on Spark from each seller's counts and solved exactly; there is nothing
to iterate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDGE = 10.0


def adjusted_seller_punctuality(staged: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """seller_id, eligible (rows), on_time_rate and adjusted_rate, expected at average sites and hours.

    Rows without an on-time flag, seller, site or hour are left out.
    """
    judged = staged.where("is_on_time IS NOT NULL AND seller_id IS NOT NULL AND site_id IS NOT NULL "
                          "AND appointment_hour IS NOT NULL")
    cells = judged.groupBy("seller_id", "site_id", "appointment_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_on_time").alias("on_time")).checkpoint()
    # A level is one site or one hour; the empty level is the constant.
    level = F.explode(F.array(F.lit(""), F.concat(F.lit("s"), "site_id"), F.concat(F.lit("h"), "appointment_hour")))
    by_level = cells.select("seller_id", level.alias("level"), "n", "on_time").groupBy("seller_id", "level").agg(
        F.sum("n").alias("n"), F.sum("on_time").alias("on_time")).checkpoint()
    sellers = by_level.where("level = ''").select(
        "seller_id", F.col("n").alias("eligible"), F.col("on_time").alias("_on_time"))

    # Sums over pairs of levels: as many rows as sites and hours squared.
    share = by_level.join(sellers, "seller_id").select(
        "seller_id", "level", "n", (F.col("n") / (F.col("eligible") + ridge)).alias("part"), "_on_time", "on_time")
    other = by_level.select("seller_id", F.col("level").alias("other"), F.col("n").alias("m"))
    taken = share.join(other, "seller_id").groupBy("level", "other").agg(F.sum(F.col("part") * F.col("m")).alias("x"))
    both = cells.select(F.concat(F.lit("s"), "site_id").alias("level"),
                        F.concat(F.lit("h"), "appointment_hour").alias("other"), "n").groupBy("level", "other").agg(
        F.sum("n").alias("x"))
    right = share.groupBy("level").agg(
        F.sum("n").alias("n"), F.sum(F.col("on_time") - F.col("part") * F.col("_on_time")).alias("y"))

    sums = {r.level: r for r in right.collect()}
    if not sums:
        return sellers.select("seller_id", "eligible", *[F.lit(0.0).alias(c) for c in ("on_time_rate", "adjusted_rate")])
    at = {name: i for i, name in enumerate(sorted(sums))}
    counts = np.array([float(sums[name].n) for name in at])
    matrix = np.diag(counts + ridge)
    matrix[0, :] = matrix[:, 0] = counts  # the constant, which has no penalty
    for r in both.collect():
        matrix[at[r.level], at[r.other]] = matrix[at[r.other], at[r.level]] = r.x
    for r in taken.collect():
        matrix[at[r.level], at[r.other]] -= r.x
    effects = np.linalg.solve(matrix, np.array([sums[name].y for name in at]))

    known = cells.sparkSession.createDataFrame([(n, float(e)) for n, e in zip(at, effects)], "level string, effect double")
    constant, total = float(effects[0]), counts[0]
    average = float(effects[1:] @ counts[1:] / total)  # of site and hour effects over all rows
    expected = by_level.join(F.broadcast(known), "level").groupBy("seller_id").agg(
        F.sum(F.col("n") * F.col("effect")).alias("_others"))
    own = (F.col("_on_time") - F.col("_others")) / (F.col("eligible") + ridge)
    return sellers.join(expected, "seller_id").select(
        "seller_id", "eligible", (F.col("_on_time") / F.col("eligible")).alias("on_time_rate"),
        (own + F.lit(constant + average)).alias("adjusted_rate"))
