"""Results do not depend on the session time zone, daylight-saving gaps included."""

from __future__ import annotations

import pytest

from dockstat import jobs
from tests.helpers import assert_same_rows, spark_rows

ZONE_SENSITIVE = [
    "stage_operations",
    "render_operation_timestamps",
    "late_loaded_operations",
    "assign_appointment_slot",
    "draw_arrival_offsets",
    "weekly_site_volume_trend",
    "appointment_slot_grid",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_any_zone(spark, odd_dir, name):
    job = getattr(jobs, name)
    utc = spark_rows(job(spark, odd_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = spark_rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(local, utc)


def test_upload_times_parse_without_zone_shift(spark):
    import datetime as dt

    from dockstat import schemas
    from dockstat.sources import file_lines as FL

    # A made-up upload whose booking falls in a daylight-saving gap in New York.
    lines = spark.createDataFrame([
        ("f.csv", 1, "CUS_CUST_ID,WAREHOUSE_ID,INVENTORY_ID,MIN_APPOINTMENT_DATETIME_TZ,"
                     "MIN_ARRIVAL_DATETIME_TZ,LAST_INB_STATUS", dt.datetime(2024, 3, 11)),
        ("f.csv", 2, "S1,WH01,INV1,2024-03-10 02:30:00,2024-03-10 02:45:00,delivered", dt.datetime(2024, 3, 11)),
    ], schemas.FILE_LINES)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = FL.valid_operation_lines(lines).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.appointment_ts == dt.datetime(2024, 3, 10, 2, 30)
