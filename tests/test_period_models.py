"""Delay summaries, demand shifts and adjusted punctuality against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from dockstat.operators.adjusted import adjusted_seller_punctuality
from dockstat.operators.delay_summaries import daily_delay_summaries, delay_percentiles, weekly_periods
from dockstat.operators.shifts import best_split, demand_shift_dates

MONDAY = dt.date(2024, 1, 1)


def test_percentiles_of_periods_stay_within_the_error(spark):
    draw = random.Random(1)
    rows = [("A" if i % 4 else "B", MONDAY + dt.timedelta(days=draw.randrange(28)), int(draw.gauss(10, 200)))
            for i in range(60_000)] + [("C", MONDAY, 5), (None, MONDAY, 5), ("C", None, 7), ("C", MONDAY, None)]
    staged = spark.createDataFrame(rows, "site_id string, appointment_date date, delay_minutes long")
    periods = weekly_periods(spark, MONDAY - dt.timedelta(days=3), MONDAY + dt.timedelta(days=30))
    days = spark.createDataFrame([(MONDAY + dt.timedelta(days=2), MONDAY + dt.timedelta(days=3))], periods.schema)
    assert periods.count() == 10
    got = delay_percentiles(daily_delay_summaries(staged), periods.unionByName(days)).collect()
    assert len(got) == 2 * 11 + 4
    for r in got:
        inside = sorted(m for s, d, m in rows if s == r.site_id and d and m is not None and r.first_date <= d <= r.last_date)
        assert r.n == len(inside)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, m in enumerate(inside) if m == value]
            assert min(abs(i - q * r.n) for i in ranks) <= max(0.01 * r.n, 1)


def split_by_trying_all(demand: list[int], shortest: int, penalty: float) -> list[int]:
    """Every split, in floating-point arithmetic."""
    days = len(demand)
    apart = [(a - b) ** 2 for a, b in zip(demand, demand[7:])]
    each = penalty * sum(apart) / len(apart) / 2 * math.log(days)

    def error(a: int, b: int) -> float:
        by_day = defaultdict(list)
        for i in range(a, b):
            by_day[i % 7].append(demand[i])
        return sum((x - sum(own) / len(own)) ** 2 for own in by_day.values() for x in own)

    options = []
    for k in range(days // shortest):
        for cuts in combinations(range(1, days), k):
            edges = [0, *cuts, days]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(error(a, b) for a, b in zip(edges, edges[1:])) + each * (k + 1)
                options.append((round(cost, 6), k, edges[:-1]))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(12))
def test_split_equals_trying_every_split(seed):
    draw = random.Random(seed)
    level = [draw.choice([3, 9, 30]) for _ in range(4)]
    demand = [max(0, level[i // 10] + (i % 7) + draw.randint(-2, 2) * (seed % 3)) for i in range(36)]
    assert best_split(demand, 8, 0.5) == split_by_trying_all(demand, 8, 0.5)
    assert best_split([5] * 40) == [0]


def test_segments_cover_the_period(spark):
    rows = [("A", "delivered", MONDAY + dt.timedelta(days=i)) for i in range(60) for _ in range(30 if i >= 30 else 4)]
    rows += [("B", "cancelled", MONDAY), (None, "delivered", MONDAY), ("C", "delivered", dt.date(2020, 1, 1))]
    staged = spark.createDataFrame(rows, "site_id string, status string, appointment_date date")
    got = demand_shift_dates(staged, MONDAY, MONDAY + dt.timedelta(days=59)).orderBy("first_date").collect()
    assert [tuple(r) for r in got] == [
        ("A", MONDAY, MONDAY + dt.timedelta(days=29), 4.0),
        ("A", MONDAY + dt.timedelta(days=30), MONDAY + dt.timedelta(days=59), 30.0)]


def test_adjusted_rates_equal_the_whole_regression(spark):
    draw = random.Random(2)
    rows = [(f"S{int(draw.paretovariate(1)) % 30}", f"X{draw.randrange(4)}", draw.randrange(8, 12)) for _ in range(900)]
    rows = [(*r, int(draw.random() < 0.4 + 0.1 * int(r[1][1]))) for r in rows]
    staged = spark.createDataFrame(rows + [(None, "X1", 8, 1), ("S1", None, 8, 1), ("S1", "X1", 8, None)],
                                   "seller_id string, site_id string, appointment_hour long, is_on_time long")
    names = sorted({("seller", r[0]) for r in rows} | {("site", r[1]) for r in rows} | {("hour", r[2]) for r in rows}, key=str)
    x = np.array([[1.0] + [float(n in (("seller", s), ("site", f), ("hour", h))) for n in names] for s, f, h, _ in rows])
    y = np.array([r[3] for r in rows])
    penalty = 10 * np.eye(x.shape[1])
    penalty[0, 0] = 0
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    seller = {n[1]: e for n, e in zip(names, effects[1:]) if n[0] == "seller"}
    others = sum(x[:, i + 1].mean() * effects[i + 1] for i, n in enumerate(names) if n[0] != "seller")
    got = adjusted_seller_punctuality(staged).collect()
    assert len(got) == len(seller)
    for r in got:
        own = [v for s, _, _, v in rows if s == r.seller_id]
        assert (r.eligible, r.on_time_rate) == (len(own), pytest.approx(sum(own) / len(own)))
        assert r.adjusted_rate == pytest.approx(effects[0] + seller[r.seller_id] + others, abs=1e-9)
    assert sum(r.eligible * r.adjusted_rate for r in got) / len(rows) == pytest.approx(y.mean())
    assert adjusted_seller_punctuality(staged.limit(0)).count() == 0
