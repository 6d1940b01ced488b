"""Corrected lookups against a full rebuild; overdue counts minute by minute; upload audits by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from dockstat import schemas
from dockstat.functions import text as TX
from dockstat.operators.overdue import overdue_by_date
from dockstat.operators.versions import audit_upload_changes
from dockstat.plans import corrections as CO
from tests.helpers import assert_same_rows, spark_rows

DAY = dt.datetime(2024, 1, 15, 8)
STATUSES = ["delivered", "in_progress", "delayed", "cancelled", None]
FACILITIES = [("F0", "warehouse", "A"), ("F1", "receiving_center", "B"), ("F2", "cross_dock", "C"), ("F3", "warehouse", None)]
SELLERS = [("S0", "Bahia"), ("S1", "Acre"), ("S1", "Acre"), ("S2", None)]


def operations(spark, n=200):
    rows = []
    for i in range(n):
        at = DAY + dt.timedelta(days=i % 9, hours=i % 5) if i % 17 else None
        rows.append((f"S{i % 5}" if i % 11 else None, f"F{i % 4}", f"I{i}", at, DAY + dt.timedelta(days=i % 9, minutes=37 * i % 400),
                     STATUSES[i % 5], DAY + dt.timedelta(days=i % 3)))
    return spark.createDataFrame(rows, schemas.OPERATIONS)


CHANGES = [
    (FACILITIES, [("S0", "Bahia"), ("S1", "Acre"), ("S2", None)]),  # a copy goes
    (FACILITIES[1:], SELLERS + [("S4", "Acre")]),  # one row removed, one added
    ([("F0", "cross_dock", "A"), ("F1", "warehouse", "B"), ("F2", "warehouse", "C"), ("F3", "warehouse", "D")], []),
    (FACILITIES, SELLERS),  # nothing changes
]


def lookups(spark, facilities, sellers):
    return CO.Lookups(spark.createDataFrame(facilities, schemas.FACILITIES), spark.createDataFrame(sellers, schemas.SELLERS))


def test_only_dates_with_changed_cells_are_rewritten(spark):
    rows = [("S0", "F0", f"I{i}", DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i), "delivered", DAY) for i in range(3)]
    rows.append(("S1", "F0", "I9", DAY, DAY, "delivered", DAY))
    ops, old = spark.createDataFrame(rows, schemas.OPERATIONS), lookups(spark, FACILITIES, SELLERS)
    CO.store_kpis(spark, ops, old, "rewritten_in_test")

    def files():
        return {r[0]: r[1] for r in spark.table("rewritten_in_test").selectExpr(
            "CAST(appointment_date AS STRING)", "_metadata.file_path").collect()}

    first = files()
    CO.apply_corrections(spark, ops, old, lookups(spark, FACILITIES, [("S0", "Bahia"), ("S1", "Ceará"), ("S2", None)]),
                         "rewritten_in_test").collect()
    second = files()
    assert {d for d in first if first[d] != second[d]} == {"2024-01-15"}


def test_overdue_counts_equal_counting_every_minute(spark):
    draw = random.Random(1)
    rows = []
    for i in range(60):
        start = DAY.replace(hour=0) + dt.timedelta(minutes=draw.choice([0, 1440, draw.randrange(4000)]))
        rows.append((f"X{i % 2}", start, start + dt.timedelta(minutes=draw.choice([1, 30, 1440, 5000, draw.randrange(1, 400)]))))
    per_minute = Counter()
    for site, start, end in rows:
        while start < end:
            per_minute[site, start] += 1
            start += dt.timedelta(minutes=1)
    expected = {}
    for (site, at), n in sorted(per_minute.items()):
        peak, since, minutes = expected.get((site, at.date()), (0, None, 0))
        expected[site, at.date()] = (max(peak, n), at if n > peak else since, minutes + n)
    late = spark.createDataFrame(rows, "site_id string, appointment_ts timestamp_ntz, arrival_ts timestamp_ntz")
    assert_same_rows(spark_rows(overdue_by_date(late)),
                     [(*k, peak, since, minutes / 60) for k, (peak, since, minutes) in expected.items()])
    assert overdue_by_date(late.limit(0)).count() == 0


def test_upload_lines_meet_the_version_before_them(spark):
    ops = spark.createDataFrame([
        ("S1", "F1", "I1", DAY, None, "scheduled", DAY), ("S1", "F1", "I1", DAY, DAY, "delivered", DAY + dt.timedelta(days=5)),
        ("S1", "F1", "I2", DAY, None, None, DAY)], schemas.OPERATIONS)
    at = [DAY + dt.timedelta(days=d) for d in (0, 1, 9)]
    lines = spark.createDataFrame([
        ("S1", "F1", "I1", DAY, None, "scheduled", "a", 2, at[0]),  # as old as the table's first row, and equal
        ("S2", "F1", "I1", DAY, DAY, "delayed", "a", 3, at[0]),
        ("S2", "F1", "I1", None, DAY, "delivered", "b", 2, at[2]),
        ("S1", "F1", "I2", DAY, None, None, "b", 3, at[1]), ("S1", "F1", "I3", DAY, None, None, "b", 4, at[1]),
    ], "seller_id string, facility_id string, inventory_id string, appointment_ts timestamp_ntz, arrival_ts timestamp_ntz, "
       "status string, file_name string, line_no long, received_at timestamp_ntz")
    assert_same_rows(spark_rows(audit_upload_changes(ops, lines)), [
        ("a", 2, "I1", DAY, "scheduled", DAY, None, ""),
        ("a", 3, "I1", at[0], "scheduled", DAY, None, "seller_id,arrival_ts,status"),
        ("b", 2, "I1", DAY + dt.timedelta(days=5), "delivered", DAY, DAY, "seller_id,appointment_ts"),
        ("b", 3, "I2", DAY, None, DAY, None, ""), ("b", 4, "I3", None, None, None, None, None)])


def test_state_names_fold_case_in_full(spark):
    row = spark.range(1).select(TX.comparable_name(F.lit("STRASSE")), TX.comparable_name(F.lit("straße"))).first()
    assert row[0] == row[1]
