"""The forecast from recent dates forgets demand from before them."""

from __future__ import annotations

import datetime as dt

from dockstat.operators.forecast import recent_slot_forecast

STAGED = "site_id string, status string, appointment_date date, appointment_hour int"


def test_only_the_last_dates_count(spark):
    monday = dt.date(2024, 1, 1)
    rows = [("A", "scheduled", monday + dt.timedelta(weeks=w), 9) for w in range(6) for _ in range(9 if w < 2 else 2)]
    rows += [("A", "cancelled", monday + dt.timedelta(weeks=20), 9), ("B", "scheduled", monday, 9),
             ("A", "scheduled", None, 9), (None, "scheduled", monday + dt.timedelta(weeks=5), 7)]
    rows.append(("A", "scheduled", dt.date(2042, 1, 1), 9))  # a mistyped year
    last = monday + dt.timedelta(weeks=5)
    got = recent_slot_forecast(spark.createDataFrame(rows, STAGED), last).collect()
    assert [(r.site_id, r.appointment_hour, r.weekday_num, r.forecasted_demand) for r in got] == [
        (None, 7, 2, 1.0), ("A", 9, 2, 2.0)]
    assert recent_slot_forecast(spark.createDataFrame([], STAGED), last).count() == 0
