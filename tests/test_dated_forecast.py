"""Forecast levels add up, equal the least-squares solution and follow a trend."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from dockstat.operators.dated_forecast import dated_demand_forecast, reconcile

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 3, 17)


def test_reconciled_levels_are_the_nearest_that_add_up(spark):
    slots = [("A", 8, 2.0), ("A", 9, 5.0), ("B", 8, 4.0), ("C", 8, 0.0)]
    sites, total = {"A": 9.0, "B": 3.0, "C": 0.0}, 14.0
    errors = {"slot": 3.0, "site": 2.0, "all": 0.5}
    got = reconcile(
        spark.createDataFrame([(s, h, FIRST, x) for s, h, x in slots],
                              "site_id string, appointment_hour long, appointment_date date, forecast double"),
        spark.createDataFrame([(s, FIRST, x) for s, x in sites.items()], "site_id string, appointment_date date, forecast double"),
        spark.createDataFrame([(FIRST, total)], "appointment_date date, forecast double"), errors).collect()
    live = slots[:3]  # a forecast of 0 has no variance and stays
    sums = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 1, 1]], float)
    base = np.array([x for *_, x in live] + [9.0, 3.0, 14.0])
    weight = 1 / np.sqrt(base * np.array([3, 3, 3, 2, 2, 0.5]))
    nearest = sums @ np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
    found = {(r.level, r.site_id, r.appointment_hour): r.predicted_demand for r in got}
    keys = [("slot", s, h) for s, h, _ in live] + [("site", "A", None), ("site", "B", None), ("all", None, None)]
    assert [found[k] for k in keys] == pytest.approx(nearest.tolist())
    assert found["slot", "C", 8] == found["site", "C", None] == 0


def test_growing_demand_is_forecast_better_than_by_its_mean(spark):
    draw, rows, demand = random.Random(1), [], Counter()
    for i in range(91):
        day = FIRST + dt.timedelta(days=i)
        for site, mean in (("A", 20), ("B", 6)):
            for hour in (8, 12):
                n = int(random.Random(i * 97 + hour + mean).gauss(1, 0.1) * mean * (1 + 0.01 * i) * (day.weekday() < 5))
                demand[site, hour, day] = n
                rows += [(site, hour, day, "delivered")] * n
    rows += [(None, 8, FIRST, "delivered"), ("D", 8, dt.date(2024, 3, 20), "delivered"), ("A", 8, None, "delivered")]
    draw.shuffle(rows)
    staged = spark.createDataFrame(rows, "site_id string, appointment_hour long, appointment_date date, status string")
    got = {tuple(r)[:4]: r.predicted_demand for r in dated_demand_forecast(staged, FIRST, LAST).collect()}
    assert len(got) == 14 * (4 + 2 + 1) and min(got.values()) >= 0
    error = usual = 0.0
    for k in range(14):
        day = LAST + dt.timedelta(days=1 + k)
        for site in "AB":
            assert got["site", site, day, None] == pytest.approx(sum(got["slot", site, day, h] for h in (8, 12)))
        assert got["all", None, day, None] == pytest.approx(sum(got["site", s, day, None] for s in "AB"))
        actual = sum(n for (_, _, d), n in demand.items() if d == day)
        same = [sum(n for (_, _, d), n in demand.items() if d == day - dt.timedelta(weeks=w)) for w in range(1, 14)]
        same = [n for w, n in enumerate(same, 1) if FIRST <= day - dt.timedelta(weeks=w) <= LAST]
        error += abs(got["all", None, day, None] - actual)
        usual += abs(sum(same) / len(same) - actual)
    assert error < usual / 3 and math.isfinite(error)


def test_forecast_of_an_empty_table(spark):
    staged = spark.createDataFrame([], "site_id string, appointment_hour long, appointment_date date, status string")
    assert dated_demand_forecast(staged, FIRST, LAST).count() == 0
