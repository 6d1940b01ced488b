"""Upload-file parsing: header order, byte-order marks, carriage returns, quoting and reasons.

The file contents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from dockstat import schemas
from dockstat.sources import file_lines as FL

RECEIVED = dt.datetime(2024, 4, 1, 6, 0)
HEADER_A = "﻿CUS_CUST_ID,WAREHOUSE_ID,INVENTORY_ID,MIN_APPOINTMENT_DATETIME_TZ,MIN_ARRIVAL_DATETIME_TZ,LAST_INB_STATUS"
HEADER_B = "INVENTORY_ID,LAST_INB_STATUS,CUS_CUST_ID,WAREHOUSE_ID,MIN_APPOINTMENT_DATETIME_TZ,MIN_ARRIVAL_DATETIME_TZ\r"
FILE_A = [
    HEADER_A,
    "S001,WH01,INV1,2024-01-15 08:00:00,2024-01-15 08:10:00,delivered",
    "S002,WH02,INV2,2024-01-15 08:30:00,,scheduled",
    "",
    HEADER_A.lstrip("﻿"),
    'S003,WH03,INV3,2024-01-15 09:00:00,2024-01-15 09:05:00,"delivered, late note"',
    "S004,WH04,INV4,2024-02-30 08:00:00,,delivered",
    "S005,WH05,INV5,2024-01-15 08:00:00,n/a,delivered",
    "S006,WH06,,2024-01-15 08:00:00,,delivered",
    "S007,WH07,INV7,2024-01-15 08:00:00,,delivered,extra",
    "S008,WH08,INV8,15/01/2024 08:00,,delivered",
    " s009 ,WH09,INV9,2024-01-15 08:00:00,, Delivered ",
]
FILE_B = [
    HEADER_B,
    "INV10,in_progress,S010,WH10,2024-01-16 10:00:00,2024-01-16 10:20:00\r",
    "INV11,delayed,S011,WH11\r",
    "   \r",
]


def lines_df(spark):
    rows = [("a.csv", i + 1, line, RECEIVED) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line, RECEIVED) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, schemas.FILE_LINES)


def test_valid_rows(spark):
    got = {r.inventory_id: r for r in FL.valid_operation_lines(lines_df(spark)).collect()}
    assert sorted(got) == ["INV1", "INV10", "INV2", "INV3", "INV9"]
    assert got["INV3"].status == "delivered, late note"
    assert got["INV2"].arrival_ts is None
    assert got["INV10"].seller_id == "S010" and got["INV10"].status == "in_progress"
    assert got["INV10"].arrival_ts == dt.datetime(2024, 1, 16, 10, 20)
    assert got["INV9"].seller_id == " s009 " and got["INV9"].status == " Delivered "
    assert (got["INV1"].file_name, got["INV1"].line_no) == ("a.csv", 2)


def test_quarantine_reasons(spark):
    got = {(r.file_name, r.line_no): r.reason for r in FL.quarantined_operation_lines(lines_df(spark)).collect()}
    assert got == {
        ("a.csv", 7): "bad_appointment_ts",
        ("a.csv", 8): "bad_arrival_ts",
        ("a.csv", 9): "missing_inventory_id",
        ("a.csv", 10): "field_count",
        ("a.csv", 11): "bad_appointment_ts",
        ("b.csv", 3): "field_count",
    }


def test_every_data_line_in_exactly_one_output(spark):
    df = lines_df(spark)
    valid = {(r.file_name, r.line_no) for r in FL.valid_operation_lines(df).collect()}
    bad = {(r.file_name, r.line_no) for r in FL.quarantined_operation_lines(df).collect()}
    assert not valid & bad
    skipped = {("a.csv", 4), ("a.csv", 5), ("b.csv", 4)}
    data_lines = {(f, n) for f, n, *_ in df.collect() if n > 1} - skipped
    assert valid | bad == data_lines
