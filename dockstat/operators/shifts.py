"""Dates on which a site's level of demand shifted.

Spark counts the demand of each site and date. A site's dates are then one short
series, as long as the calendar whatever the number of appointments, and are
split in the best of all possible ways by dynamic programming.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.operators.forecast import calendar_dates
from dockstat.operators.staging import filter_demand_rows

SHORTEST = 14  # days of a segment, at least
PENALTY = 8.0


def daily_demand(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """site_id, appointment_date and demand for all dates of the period, 0 included, of sites with any."""
    period = F.col("appointment_date").between(F.lit(first), F.lit(last))
    counted = filter_demand_rows(staged).where(period & F.col("site_id").isNotNull()).groupBy(
        "site_id", "appointment_date").agg(F.count(F.lit(1)).alias("demand"))
    every = counted.select("site_id").distinct().select(
        "site_id", F.explode(calendar_dates(F.lit(first), F.lit(last))).alias("appointment_date"))
    return every.join(counted, ["site_id", "appointment_date"], "left").fillna(0, ["demand"])


def best_split(demand: list[int], shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the segments of the cheapest split begin.

    A segment costs the squared differences between its days and its mean on
    their weekday, plus a penalty that grows with the series' noise. Costs are
    whole numbers in units of 1 / ``unit``, so ties are true ties: fewest segments
    win, then the earlier start.
    """
    days = len(demand)
    unit = math.lcm(*range(1, days // 7 + 2))
    apart = [(a - b) ** 2 for a, b in zip(demand, demand[7:])]
    noise = sum(apart) / len(apart) / 2 if apart else 0.0

    @cache
    def ends(start: int) -> dict[int, int]:
        """Error of the segment from ``start`` to each end."""
        n, total, error, out = [0] * 7, [0] * 7, 0, {}
        squares, means = 0, [0] * 7  # means: total^2 / n of each weekday, in units
        for at in range(start, days):
            day = at % 7
            n[day] += 1
            total[day] += demand[at]
            squares += demand[at] ** 2
            means[day] = total[day] ** 2 * unit // n[day]
            error = squares * unit - sum(means)
            out[at + 1] = error
        return out

    @cache
    def cheapest(start: int, segments: int) -> tuple[int, int] | None:
        """Least error of the days from ``start`` in so many segments, and where the second begins."""
        if segments == 1:
            return (ends(start)[days], days) if days - start >= shortest else None
        options = [(ends(start)[cut] + rest[0], cut) for cut in range(start + shortest, days - shortest + 1)
                   if (rest := cheapest(cut, segments - 1))]
        return min(options, default=None)

    splits = {k: found for k in range(1, max(days // shortest, 1) + 1) if (found := cheapest(0, k))}
    if not splits:
        return [0]  # too short to split
    best = min(splits, key=lambda k: (splits[k][0] / unit + k * penalty * noise * math.log(days), k))
    starts = [0]
    for left in range(best, 1, -1):
        starts.append(cheapest(starts[-1], left)[1])
    return starts


def demand_shift_dates(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per site and segment of the period: first and last date, and mean demand per day."""

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("appointment_date")
        dates, demand = table["appointment_date"].to_pylist(), table["demand"].to_pylist()
        starts = best_split(demand)
        edges = list(zip(starts, [*starts[1:], len(demand)]))
        return pa.table({
            "site_id": [table["site_id"][0].as_py()] * len(edges), "first_date": [dates[a] for a, _ in edges],
            "last_date": [dates[b - 1] for _, b in edges], "mean_demand": [sum(demand[a:b]) / (b - a) for a, b in edges]})

    return daily_demand(staged, first, last).groupBy("site_id").applyInArrow(
        split, "site_id string, first_date date, last_date date, mean_demand double")
