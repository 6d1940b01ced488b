"""How many late deliveries each site waits for at once.

An appointment raises its site's number when its booked time passes and lowers it
on arrival. The running sum is split by date: net changes per date give each
date's opening number, and moments are then added up within their date. Long
waits thus cost two events, whatever they span, and a busy site is spread over
its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat import constants as C
from dockstat.operators.staging import filter_facility_types
from dockstat.operators.versions import latest_operation_versions

SITE_DATE = ["site_id", "overdue_date"]


def late_appointments(ops: DataFrame, facilities: DataFrame) -> DataFrame:
    """Site, booked time and arrival of the latest version of each late appointment."""
    sites = filter_facility_types(facilities).groupBy("facility_id").agg(F.min("site_id").alias("site_id"))
    late = latest_operation_versions(ops).where(
        F.col("status").isin(*C.ARRIVED_STATUSES) & (F.col("arrival_ts") > F.col("appointment_ts")))
    return late.join(sites.where("site_id IS NOT NULL"), "facility_id").select("site_id", "appointment_ts", "arrival_ts")


def overdue_by_date(late: DataFrame) -> DataFrame:
    """Peak number overdue at once, when it began, and hours overdue, per site and date.

    ``late`` has site_id, appointment_ts (inclusive) and arrival_ts (exclusive).
    """
    change = F.explode(F.array(F.struct(F.col("appointment_ts").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("arrival_ts").alias("at"), F.lit(-1).alias("change"))))
    moments = late.select("site_id", change.alias("e")).groupBy("site_id", F.col("e.at").alias("at")).agg(
        F.sum("e.change").alias("change")).withColumn("overdue_date", F.to_date("at"))

    # One row per site and date with a change: bounded by the calendar.
    by_date = Window.partitionBy("site_id").orderBy("overdue_date")
    days = moments.groupBy(*SITE_DATE).agg(F.sum("change").alias("net")).select(
        *SITE_DATE, (F.sum("net").over(by_date) - F.col("net")).alias("opening"),
        F.sum("net").over(by_date).alias("closing"), F.lead("overdue_date").over(by_date).alias("next"))
    # Dates on which nothing changes while appointments stay overdue.
    waiting = days.where((F.col("closing") > 0) & (F.date_diff("next", "overdue_date") > 1)).select(
        "site_id", F.explode(F.sequence(F.date_add("overdue_date", 1), F.date_sub("next", 1))).alias("overdue_date"),
        F.col("closing").alias("opening"))
    midnights = days.select(*SITE_DATE, "opening").unionByName(waiting).select(
        *SITE_DATE, F.col("overdue_date").cast("timestamp_ntz").alias("at"), F.col("opening").alias("change"))

    in_date = Window.partitionBy(*SITE_DATE).orderBy("at")
    tomorrow = F.date_add("overdue_date", 1).cast("timestamp_ntz")
    levels = moments.select(*midnights.columns).unionByName(midnights).groupBy(*SITE_DATE, "at").agg(
        F.sum("change").alias("change")).select(
        *SITE_DATE, "at", F.sum("change").over(in_date).alias("overdue"),
        F.coalesce(F.lead("at").over(in_date), tomorrow).alias("until"))
    micros = F.call_function("div", F.col("until") - F.col("at"), F.expr("INTERVAL '0.000001' SECOND"))
    return levels.groupBy(*SITE_DATE).agg(
        F.max("overdue").alias("peak_overdue"), F.min_by("at", F.struct(-F.col("overdue"), "at")).alias("peak_from"),
        (F.sum(F.col("overdue") * micros) / 3.6e9).alias("overdue_hours")).where("peak_overdue > 0")


def peak_overdue_appointments(ops: DataFrame, facilities: DataFrame) -> DataFrame:
    """Peak number of late deliveries each site waited for on each date."""
    return overdue_by_date(late_appointments(ops, facilities))
