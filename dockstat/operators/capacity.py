"""Booked demand against dock capacity: alerts, resource plans and replanned bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat import constants as C
from dockstat.functions import expressions as X
from dockstat.operators.forecast import _with_staged, hourly_demand, seasonal_mean
from dockstat.operators.joins import attach
from dockstat.operators.ordering import rank_within_groups
from dockstat.operators.staging import filter_demand_rows, filter_facility_types
from dockstat.operators.versions import latest_operation_versions


def half_hour(ts: str) -> Column:
    """Number of the half hour of the day, from 0, that contains a time."""
    return (F.hour(ts) * 2 + F.floor(F.minute(ts) / 30)).cast("int")


def _capacities(site_capacities: DataFrame) -> DataFrame:
    return site_capacities.where(F.col("slot_capacity").isNotNull()).select("site_id", "slot_capacity")


def site_capacity_alerts(staged: DataFrame, site_capacities: DataFrame) -> DataFrame:
    """Site-days with more bookings in some half hour than the docks can take.

    Sites without a known capacity give no row. Of equally full half hours the
    earliest is named as the peak.
    """
    demand = filter_demand_rows(staged).groupBy(
        "site_id", "appointment_date", half_hour("appointment_ts").alias("slot")
    ).agg(F.count(F.lit(1)).alias("demand"))
    over = attach(demand, _capacities(site_capacities), "site_id", "inner").where("demand > slot_capacity")
    days = over.groupBy("site_id", "appointment_date", "slot_capacity").agg(
        F.count(F.lit(1)).alias("slots_over"), F.max(F.struct("demand", -F.col("slot"))).alias("peak"))
    slot = -F.col("peak.col2")
    return days.select(
        "site_id", "appointment_date", "slot_capacity", "slots_over",
        F.format_string("%02d:%02d", F.floor(slot / 2), slot % 2 * 30).alias("peak_slot"),
        F.col("peak.demand").alias("peak_demand"))


def forecast_resource_plan(staged: DataFrame, site_capacities: DataFrame) -> DataFrame:
    """Expected demand per site, weekday and hour beside the docks' hourly capacity.

    ``shortfall`` is the demand above capacity; both are NULL for sites whose
    capacity is unknown.
    """
    expected = seasonal_mean(hourly_demand(filter_demand_rows(staged))).where(F.col("site_id").isNotNull())
    hourly = 2 * F.col("slot_capacity")
    above = F.col("forecasted_demand") - hourly
    return attach(expected, _capacities(site_capacities), "site_id", "left").select(
        "site_id", "weekday_num", "appointment_hour", "forecasted_demand", hourly.alias("hourly_capacity"),
        F.when(above > 0, above).when(above <= 0, 0.0).alias("shortfall"))


def _first_places(slots: DataFrame) -> DataFrame:
    """Add ``start``, the dock place of the first booking in each half hour that has bookings."""
    so_far = Window.partitionBy("site_id", "day").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    before = slots.withColumn("before", F.sum("group_rows").over(so_far) - F.col("group_rows"))
    return before.withColumn("start", F.col("before") + F.max(
        F.col("slot") * F.col("slot_capacity") - F.col("before")).over(so_far)).drop("before")


def reschedule_overbooked_slots(ops: DataFrame, facilities: DataFrame, site_capacities: DataFrame) -> DataFrame:
    """Each booking with the earliest free slot of its day, first booked first served.

    Latest versions that are not cancelled count as bookings. Number a day's
    dock places so that slot s holds places s * capacity to (s + 1) * capacity - 1.
    A booking takes the place after its predecessor's, or the first place of its
    own half hour if that is later. Summed up per half hour, this is a running
    maximum over the few half hours of a day; a booking then only needs its rank
    within its half hour, which is found without gathering a busy half hour in
    one task. ``planned_ts`` is NULL when the day has no free slot left.
    """
    sites = filter_facility_types(facilities).groupBy("facility_id").agg(F.min("site_id").alias("site_id"))
    booked = latest_operation_versions(ops).where(
        (F.col("status") != "cancelled") & F.col("appointment_ts").isNotNull()
    ).select("inventory_id", "facility_id", "appointment_ts")
    first = C.SLOT_FIRST_MINUTE // C.SLOT_STEP_MINUTES
    placed = attach(attach(booked, sites, "facility_id", "inner"), _capacities(site_capacities), "site_id", "inner")
    day = X.appointment_date("appointment_ts")
    # A site has one capacity, so it tells no half hours apart; their table needs it.
    ranked = rank_within_groups(
        placed.select("inventory_id", "site_id", "appointment_ts", "slot_capacity", day.alias("day"),
                      F.greatest(half_hour("appointment_ts") - first, F.lit(0)).alias("slot")),
        ["site_id", "slot_capacity", "day", "slot"], ["appointment_ts", "inventory_id"], per_group=_first_places)
    place = F.col("start") + F.col("rank") - 1
    free = place < C.SLOT_COUNT * F.col("slot_capacity")
    minutes = C.SLOT_FIRST_MINUTE + C.SLOT_STEP_MINUTES * F.floor(F.try_divide(place, F.col("slot_capacity")))
    return ranked.select(
        "inventory_id", "site_id", "appointment_ts",
        F.when(free, X.add_minutes(F.col("day").cast("timestamp_ntz"), minutes)).alias("planned_ts"))


# DuckDB statements of the alerts and the plan, used by the tests.
SITE_CAPACITY_ALERTS_SQL = _with_staged("""
demand AS (SELECT site_id, appointment_date, time_bucket(INTERVAL 30 MINUTE, appointment_ts) AS slot, COUNT(*) AS n
           FROM staged WHERE status <> 'cancelled' AND appointment_ts IS NOT NULL GROUP BY ALL)
SELECT site_id, appointment_date, slot_capacity, COUNT(*) AS slots_over,
       strftime(first(slot ORDER BY n DESC, slot), '%H:%M') AS peak_slot, MAX(n) AS peak_demand
FROM demand JOIN site_capacities USING (site_id) WHERE n > slot_capacity GROUP BY ALL
""")

FORECAST_RESOURCE_PLAN_SQL = _with_staged("""
hourly AS (SELECT site_id, appointment_date, weekday_num, appointment_hour, COUNT(*) AS n
           FROM staged WHERE status <> 'cancelled' AND appointment_ts IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL),
expected AS (SELECT site_id, weekday_num, appointment_hour, AVG(n) AS forecasted_demand FROM hourly GROUP BY ALL)
SELECT e.*, 2 * slot_capacity AS hourly_capacity,
       CASE WHEN slot_capacity IS NOT NULL THEN greatest(forecasted_demand - 2 * slot_capacity, 0) END AS shortfall
FROM expected e LEFT JOIN site_capacities USING (site_id)
""")
