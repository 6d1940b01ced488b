"""Delay percentiles for any period from small stored summaries, one per site and date.

Each summary is a KLL quantile sketch. Sketches of dates merge into that of a
period with the same relative error, however many dates there are, so dashboards
never go through the appointments again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# With 2,000 retained values ranks are off by 0.2 % of all values at most, nearly always.
SKETCH_SIZE = 2000


def daily_delay_summaries(staged: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """site_id, appointment_date, n and ``delays`` (a sketch) over rows with a delay, a site and a date."""
    known = staged.where("delay_minutes IS NOT NULL AND site_id IS NOT NULL AND appointment_date IS NOT NULL")
    return known.groupBy("site_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("delay_minutes", F.lit(size)).alias("delays"))


def weekly_periods(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every run of whole weeks, Monday to Sunday, from ``first`` to ``last``."""
    bounds = spark.range(1).select(F.lit(first).alias("first"), F.lit(last).alias("last"))
    monday = F.date_add(F.next_day(F.date_sub("first", 1), "Mon"), 0)
    weeks = F.greatest(F.floor((F.date_diff("last", monday) + 1) / 7), F.lit(0)).cast("int")
    starts = bounds.select(monday.alias("monday"), weeks.alias("weeks")).where("weeks > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("start"))
    ends = starts.select("*", F.explode(F.sequence("start", F.col("weeks") - 1)).alias("end"))
    return ends.select(F.expr("date_add(monday, 7 * start)").alias("first_date"),
                       F.expr("date_add(monday, 7 * end + 6)").alias("last_date"))


def delay_percentiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """n, p50 and p90 per site and period (first_date, last_date) that holds a summary.

    Summaries are merged by week first, since periods share most of their weeks;
    other periods than whole weeks are answered from the dates themselves.
    """
    whole = F.expr("weekday(first_date) = 0 AND weekday(last_date) = 6")
    week = F.date_trunc("week", "appointment_date").cast("date")
    weekly = _merged(summaries.withColumn("date", week), ["site_id", "date"])
    daily = summaries.withColumnRenamed("appointment_date", "date").select(*weekly.columns)
    inside = F.col("date").between(F.col("first_date"), F.col("last_date"))
    parts = weekly.join(periods.where(whole), inside).unionByName(daily.join(periods.where(~whole), inside))
    merged = _merged(parts, ["site_id", "first_date", "last_date"])
    return merged.select("site_id", "first_date", "last_date", "n", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("delays").alias("delays"))
