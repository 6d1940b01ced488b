"""Demand of coming dates by slot, site and in total, with levels that add up.

Every series, from one site's hour to the total, is forecast as its mean on that
weekday times a trend. Small series show their trend badly, so it is pulled
towards none by a prior; the total hardly notices it. The levels then disagree and
are reconciled: among all forecasts that add up, the one nearest to the given ones
is taken, each difference weighted by how far off that level was on the last
learned dates. On a tree this least-squares problem is solved by one pass up and
one pass down, both of them groupings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators.forecast import calendar_dates, hourly_demand
from dockstat.operators.staging import filter_demand_rows
from dockstat.session import checkpoint_root

LEVELS = {"slot": ["site_id", "appointment_hour"], "site": ["site_id"], "all": []}
USUAL_TREND = 0.02  # a week; the prior's standard deviation
CHECKED = 14  # last learned dates on which the levels are judged


def _calendar(spark: SparkSession, first: dt.date, last: dt.date, middle: Column) -> DataFrame:
    """Dates with their weekday and weeks since the ``middle`` of the learned period."""
    dates = spark.range(1).select(F.explode(calendar_dates(F.lit(first), F.lit(last))).alias("appointment_date"))
    return dates.select("appointment_date", F.weekday("appointment_date").alias("day"),
                        (F.date_diff("appointment_date", middle) / 7).alias("weeks"))


def level_forecast(hourly: DataFrame, keys: list[str], learned: tuple[dt.date, dt.date],
                   wanted: tuple[dt.date, dt.date]) -> DataFrame:
    """``keys``, appointment_date and forecast for every series with demand in the learned dates."""
    spark, middle = hourly.sparkSession, F.lit(learned[0] + (learned[1] - learned[0]) / 2)
    past = _calendar(spark, *learned, middle)
    days = past.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum("weeks").alias("x"),
                                   F.sum(F.col("weeks") ** 2).alias("xx"))
    by_day = hourly.join(F.broadcast(past), "appointment_date").groupBy(*keys, "day").agg(
        F.sum("demand").alias("y"), F.sum(F.col("weeks") * F.col("demand")).alias("xy"))
    means = by_day.join(F.broadcast(days), "day").withColumn("mean", F.col("y") / F.col("n"))
    # Counts vary as their mean does, so squares are divided by it.
    trend = F.sum(F.col("xy") - F.col("mean") * F.col("x")) / (F.sum(F.col("mean") * F.col("xx")) + USUAL_TREND ** -2)
    series = means.groupBy(*keys).agg(trend.alias("trend"), F.map_from_entries(
        F.collect_list(F.struct("day", "mean"))).alias("means"))
    growth = F.greatest(F.lit(0.0), 1 + F.col("trend") * F.col("weeks"))
    return series.crossJoin(F.broadcast(_calendar(spark, *wanted, middle))).select(
        *keys, "appointment_date", (F.coalesce(F.col("means")[F.col("day")], F.lit(0.0)) * growth).alias("forecast"))


def level_errors(hourly: DataFrame, first: dt.date, last: dt.date) -> dict[str, float]:
    """Squared error of each level's total on the last learned dates, as a share of demand."""
    cut = last - dt.timedelta(days=CHECKED)
    actual = hourly.where(F.col("appointment_date") > F.lit(cut)).groupBy("appointment_date").agg(
        F.sum("demand").alias("demand"))
    out = {}
    for level, keys in LEVELS.items():
        total = level_forecast(hourly, keys, (first, cut), (cut + dt.timedelta(days=1), last)).groupBy(
            "appointment_date").agg(F.sum("forecast").alias("forecast"))
        row = total.join(actual, "appointment_date").agg(
            F.sum((F.col("forecast") - F.col("demand")) ** 2).alias("error"), F.sum("demand").alias("demand")).first()
        out[level] = max(row.error / row.demand, 1e-6) if row.demand else 1.0
    return out


def reconcile(slots: DataFrame, sites: DataFrame, total: DataFrame, errors: dict[str, float]) -> DataFrame:
    """level, site_id, appointment_date, appointment_hour and predicted_demand, adding up on each date.

    The inputs have their keys, appointment_date and forecast. A forecast's variance
    is its level's error times its size, which also keeps every result at 0 or above.
    """
    def merged(a: Column, var_a: Column, b: Column, var_b: Column) -> Column:
        """Two estimates of one number, each weighted by the other's variance."""
        return F.coalesce(F.try_divide(a * var_b + b * var_a, var_a + var_b), a)

    forecast = F.col("forecast")
    own = sites.select("site_id", "appointment_date", forecast.alias("own"))
    up = slots.groupBy("site_id", "appointment_date").agg(F.sum("forecast").alias("below")).join(
        own, ["site_id", "appointment_date"]).withColumns(
        {"var_below": errors["slot"] * F.col("below"), "var_own": errors["site"] * F.col("own")})
    up = up.select(
        "site_id", "appointment_date", "below",
        merged(F.col("below"), F.col("var_below"), F.col("own"), F.col("var_own")).alias("site"),
        F.coalesce(F.try_divide(F.col("var_below") * F.col("var_own"), F.col("var_below") + F.col("var_own")),
                   F.lit(0.0)).alias("var"))
    top = up.groupBy("appointment_date").agg(F.sum("site").alias("sum"), F.sum("var").alias("sum_var")).join(
        total.select("appointment_date", forecast.alias("own")), "appointment_date").select(
        "appointment_date", "sum", "sum_var",
        F.when(F.col("sum_var") > 0, merged(F.col("sum"), F.col("sum_var"), F.col("own"), errors["all"] * F.col("own")))
        .otherwise(F.col("sum")).alias("all"))
    # On the way down, each level shares out the difference by variance.
    down = up.join(top, "appointment_date").withColumn("site", F.col("site") + F.coalesce(
        F.try_divide((F.col("all") - F.col("sum")) * F.col("var"), F.col("sum_var")), F.lit(0.0)))
    leaves = slots.join(down, ["site_id", "appointment_date"]).select(
        "site_id", "appointment_date", "appointment_hour",
        F.coalesce(forecast * F.try_divide("site", "below"), F.lit(0.0)).alias("predicted_demand"))

    def at(level: str, df: DataFrame, value: str) -> DataFrame:
        keys = LEVELS[level]
        return df.select(
            F.lit(level).alias("level"), (F.col("site_id") if "site_id" in keys else F.lit(None).cast("string")).alias("site_id"),
            "appointment_date",
            (F.col("appointment_hour") if level == "slot" else F.lit(None).cast("long")).alias("appointment_hour"),
            F.col(value).alias("predicted_demand"))

    return at("slot", leaves, "predicted_demand").unionByName(at("site", down, "site")).unionByName(at("all", top, "all"))


def dated_demand_forecast(staged: DataFrame, first: dt.date, last: dt.date, days: int = 14) -> DataFrame:
    """Forecasts for the ``days`` dates after ``last``, learned from ``first`` to ``last``."""
    checkpoint_root(staged.sparkSession)
    hourly = hourly_demand(filter_demand_rows(staged).where(
        F.col("site_id").isNotNull() & F.col("appointment_date").between(F.lit(first), F.lit(last)))).checkpoint()
    wanted = (last + dt.timedelta(days=1), last + dt.timedelta(days=days))
    levels = {level: level_forecast(hourly, keys, (first, last), wanted) for level, keys in LEVELS.items()}
    return reconcile(levels["slot"], levels["site"], levels["all"], level_errors(hourly, first, last))
