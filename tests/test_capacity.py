"""Replanned bookings against placing them one by one, and marts that include uploads."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from dockstat import jobs, schemas
from dockstat.operators.capacity import reschedule_overbooked_slots
from dockstat.sources.tables import InputTables
from tests.helpers import assert_same_rows, spark_rows


def one_by_one(bookings, capacity):
    """(inventory_id, site_id, appointment_ts, planned_ts) for (inventory_id, site_id, appointment_ts)."""
    used = Counter()
    for inventory, site, ts in sorted(bookings, key=lambda b: (b[2], b[0].encode())):
        opening = dt.datetime.combine(ts.date(), dt.time(8))
        slots = [opening + dt.timedelta(minutes=30 * k) for k in range(17)]
        free = (s for s in slots if s + dt.timedelta(minutes=30) > ts and used[site, s] < capacity[site])
        planned = next(free, None)
        used[site, planned] += 1
        yield inventory, site, ts, planned


def test_crowded_day_moves_to_later_slots(spark):
    day = dt.datetime(2024, 1, 8)
    minutes = [0, 479, 480, 480, 485, 510, 555, 556, 557, 558, 559, 900, 930, 959, 960, 960, 961, 989, 990, 1439]
    rows = [("S1", place, f"INV{place}{k}", day + dt.timedelta(minutes=m), None, "scheduled", day)
            for place in ("A", "B", "C") for k, m in enumerate(minutes)]
    sites = {"A": "X1", "B": "X2", "C": "X3"}
    capacity = {"X1": 2, "X2": 0, "X3": 1}
    got = reschedule_overbooked_slots(
        spark.createDataFrame(rows, schemas.OPERATIONS),
        spark.createDataFrame([(f, "warehouse", s) for f, s in sites.items()], schemas.FACILITIES),
        spark.createDataFrame(list(capacity.items()), schemas.SITE_CAPACITIES))
    assert_same_rows(spark_rows(got), one_by_one([(r[2], sites[r[1]], r[3]) for r in rows], capacity))


def test_bookings_are_joined_to_their_half_hour_once(spark):
    day = dt.datetime(2024, 1, 8, 9)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reschedule_overbooked_slots(
            spark.createDataFrame([("S1", "A", "INV1", day, None, "scheduled", day)], schemas.OPERATIONS),
            spark.createDataFrame([("A", "warehouse", "X1")], schemas.FACILITIES),
            spark.createDataFrame([("X1", 1)], schemas.SITE_CAPACITIES))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Two joins give positions, for the bookings and for the table of half hours; one joins the two.
    assert plan.count("Join Inner") == 3


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_replanned_tables_match_one_by_one(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = InputTables(spark, path)
    capacity = {r.site_id: r.slot_capacity for r in t.site_capacities.collect() if r.slot_capacity is not None}
    sites = defaultdict(list)
    for r in t.facilities.collect():
        if r.site_id is not None and r.facility_type in ("warehouse", "receiving_center"):
            sites[r.facility_id].append(r.site_id)
    bookings = [(r.inventory_id, min(sites[r.facility_id]), r.appointment_ts)
                for r in jobs.latest_operation_versions(spark, path).collect()
                if r.appointment_ts and r.status not in (None, "cancelled") and r.facility_id in sites]
    expected = one_by_one([b for b in bookings if b[1] in capacity], capacity)
    assert_same_rows(spark_rows(jobs.reschedule_overbooked_slots(spark, path)), expected)
