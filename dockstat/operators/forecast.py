"""Demand per weekday-hour slot: the seasonal-mean forecast and its relatives.

The forecast counts non-cancelled appointments per site, date and hour, then
averages those counts per site, hour and weekday. The first aggregation is
combined map-side, so only one row per (site, date, hour) and task crosses the
network; the second works on that small result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.functions import expressions as X
from dockstat.operators.staging import filter_demand_rows, filter_not_cancelled
from dockstat.session import checkpoint_root

SLOT_ORDER = ("site_id", "weekday_num", "appointment_hour")


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; right-side keys get an ``r_`` prefix."""
    r = right.select(*[F.col(c).alias(f"r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def date_bounds(staged: DataFrame) -> DataFrame:
    """Earliest and latest appointment date over all rows; always exactly one row."""
    return staged.agg(
        F.min("appointment_date").alias("min_date"), F.max("appointment_date").alias("max_date")
    )


def within_date_bounds(staged: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows whose appointment date lies inside a one-row table of inclusive bounds.

    The bounds side is a single row, so broadcasting it is free at any scale.
    """
    b = F.broadcast(bounds.select("min_date", "max_date").limit(1))
    return staged.join(
        b, F.col("appointment_date").between(F.col("min_date"), F.col("max_date")), "inner"
    ).drop("min_date", "max_date")


def hourly_demand(kept: DataFrame) -> DataFrame:
    """Rows per site, date and hour; a NULL site is a group of its own."""
    return kept.groupBy("site_id", "appointment_date", "appointment_hour").agg(
        F.count(F.lit(1)).alias("demand")
    )


def _stored_hourly_demand(staged: DataFrame) -> DataFrame:
    """Hourly demand worked out once, for results that need it several times.

    It has one row per site, date and hour, however many appointments there are.
    """
    checkpoint_root(staged.sparkSession)
    return hourly_demand(filter_demand_rows(staged)).checkpoint()


def seasonal_mean(hourly: DataFrame) -> DataFrame:
    """Mean hourly count per site, hour and weekday over the dates that had demand."""
    return hourly.groupBy(
        "site_id", "appointment_hour", X.weekday_num("appointment_date").alias("weekday_num")
    ).agg(F.avg("demand").alias("forecasted_demand"))


def _label_forecast(df: DataFrame, value: str = "forecasted_demand") -> DataFrame:
    return df.select(
        "site_id",
        "appointment_hour",
        "weekday_num",
        X.weekday_label("weekday_num").alias("weekday_label"),
        F.col(value).cast("double").alias("forecasted_demand"),
        X.demand_level(value).alias("demand_level"),
    )


def order_forecast(df: DataFrame) -> DataFrame:
    """Site (NULL first), weekday number, hour -- all ascending."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in SLOT_ORDER])


def slot_forecast(staged: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Expected appointments per site, hour and weekday, in slot order.

    Comparing each date with the table's own minimum and maximum removes only
    NULL dates, so by default that filter is applied directly; explicit
    ``bounds`` restrict the dates through a one-row range join instead.
    """
    kept = filter_not_cancelled(staged)
    if bounds is None:
        kept = kept.where(F.col("appointment_date").isNotNull())
    else:
        kept = within_date_bounds(kept, bounds)
    return order_forecast(_label_forecast(seasonal_mean(hourly_demand(kept))))


def recent_slot_forecast(staged: DataFrame, last: dt.date, days: int = 28) -> DataFrame:
    """Slot forecast from the ``days`` dates up to ``last``, so that it follows new levels of demand.

    Whole weeks give every weekday the same number of dates. ``last`` is given
    because a single mistyped booking in the far future would move it.
    """
    bounds = staged.sparkSession.range(1).select(
        F.lit(last - dt.timedelta(days=days - 1)).alias("min_date"), F.lit(last).alias("max_date"))
    return slot_forecast(staged, bounds)


def calendar_dates(lo: Column, hi: Column) -> Column:
    """Array of every date from ``lo`` to ``hi`` inclusive; empty when either is NULL or ``lo`` is later."""
    dates = F.when(lo <= hi, F.sequence(lo, F.greatest(lo, hi), F.expr("INTERVAL 1 DAY")))
    return F.coalesce(dates, F.array().cast("array<date>"))


def slot_forecast_zero_filled(staged: DataFrame) -> DataFrame:
    """Slot forecast that counts dates without demand as zero.

    For each slot and weekday the mean runs over every date of that weekday in
    the data's date range. Dates per weekday come from the range itself (at
    most seven rows), so nothing grows with the row count except the counts.
    """
    hourly = _stored_hourly_demand(staged)
    bounds = hourly.agg(F.min("appointment_date").alias("lo"), F.max("appointment_date").alias("hi"))
    weekdays = (
        bounds.select(F.explode(calendar_dates(F.col("lo"), F.col("hi"))).alias("d"))
        .groupBy(X.weekday_num("d").alias("weekday_num"))
        .agg(F.count(F.lit(1)).alias("n_dates"))
    )
    sums = hourly.groupBy(
        "site_id", "appointment_hour", X.weekday_num("appointment_date").alias("weekday_num")
    ).agg(F.sum("demand").alias("total"))
    slots = hourly.select("site_id", "appointment_hour").distinct()
    slot_days = slots.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(7)).cast("array<bigint>")).alias("weekday_num")
    ).join(F.broadcast(weekdays), "weekday_num", "inner")
    joined = _null_safe_join(
        slot_days, sums, ["site_id", "appointment_hour", "weekday_num"], "left"
    ).select(
        "site_id",
        "appointment_hour",
        "weekday_num",
        (F.coalesce(F.col("total"), F.lit(0)) / F.col("n_dates")).alias("forecasted_demand"),
    )
    return order_forecast(_label_forecast(joined))


def forecast_backtest(staged: DataFrame, cutoff: str = "2024-03-18") -> DataFrame:
    """Error of the seasonal-mean forecast on dates from ``cutoff`` on, per site.

    The forecast is fitted on earlier dates only. A test cell is a (site, date,
    hour) after the cutoff with demand, or with a forecast for its weekday;
    whichever side is missing counts as zero.
    """
    cut = F.to_date(F.lit(cutoff))
    hourly = _stored_hourly_demand(staged)
    fitted = seasonal_mean(hourly.where(F.col("appointment_date") < cut))
    actual = hourly.where(F.col("appointment_date") >= cut)
    last = hourly.agg(F.max("appointment_date").alias("hi"))
    test_dates = last.select(F.explode(calendar_dates(cut, F.col("hi"))).alias("appointment_date"))
    test_dates = test_dates.where(F.col("appointment_date") >= cut).withColumn(
        "weekday_num", X.weekday_num("appointment_date")
    )
    # The test dates span the calendar after the cutoff, not the rows, so they
    # stay a few dozen rows however large the table is.
    predicted = fitted.join(F.broadcast(test_dates), "weekday_num", "inner")
    keys = ["site_id", "appointment_date", "appointment_hour"]
    cells = _null_safe_join(predicted, actual, keys, "full_outer").select(
        F.when(
            F.col("forecasted_demand").isNotNull() | F.col("weekday_num").isNotNull(),
            F.col("site_id"),
        ).otherwise(F.col("r_site_id")).alias("site_id"),
        F.coalesce(F.col("forecasted_demand"), F.lit(0.0)).alias("f"),
        F.coalesce(F.col("demand"), F.lit(0)).cast("double").alias("a"),
    )
    return cells.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"),
        F.avg(F.col("f") - F.col("a")).alias("bias"),
    )


def demand_anomaly_days(staged: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Site-days whose demand lies more than ``threshold`` standard deviations from the
    site's mean for that weekday (over its dates with demand)."""
    daily = (
        filter_demand_rows(staged)
        .where(F.col("site_id").isNotNull())
        .groupBy("site_id", "appointment_date")
        .agg(F.count(F.lit(1)).alias("demand"))
        .withColumn("_wd", X.weekday_num("appointment_date"))
    )
    w = Window.partitionBy("site_id", "_wd")
    scored = daily.select(
        "site_id",
        "appointment_date",
        "demand",
        F.avg("demand").over(w).alias("mean_demand"),
        F.stddev_pop("demand").over(w).alias("_s"),
    )
    z = (F.col("demand") - F.col("mean_demand")) / F.col("_s")
    return scored.where((F.col("_s") > 0) & (F.abs(z) > threshold)).select(
        "site_id", "appointment_date", "demand", "mean_demand", z.alias("z")
    )


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(c, ((F.dayofweek(c) + F.lit(5)) % F.lit(7)).cast("int"))


def weekly_site_volume_trend(staged: DataFrame) -> DataFrame:
    """Booked demand per site and week, with the change from the previous week."""
    weekly = (
        filter_demand_rows(staged)
        .groupBy("site_id", week_start("appointment_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("demand"))
    )
    w = Window.partitionBy("site_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub(F.col("week_start"), 7), F.lag("demand").over(w))
    out = weekly.select("site_id", "week_start", "demand", prev.cast("long").alias("prev_demand"))
    return out.withColumn("change", (F.col("demand") - F.col("prev_demand")).cast("long"))


def appointment_slot_grid(ops: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every bookable half-hour slot for each accepted site and each date in range.

    The date range comes from scalar subqueries over the operations, so the
    grid is generated from the site list alone, with no join.
    """
    from dockstat.operators.staging import filter_facility_types

    sites = filter_facility_types(facilities).where(F.col("site_id").isNotNull()).select(
        "site_id"
    ).distinct()
    dated = ops.where(F.col("appointment_ts").isNotNull()).select(
        X.appointment_date("appointment_ts").alias("d")
    )
    lo = dated.agg(F.min("d")).scalar()
    hi = dated.agg(F.max("d")).scalar()
    grid = sites.select(
        "site_id",
        F.explode(calendar_dates(lo, hi)).alias("slot_date"),
    ).select("site_id", "slot_date", F.explode(X.slot_times()).alias("slot_time"))
    return grid.withColumn("slot_ts", X.slot_timestamp("slot_date", "slot_time"))


# DuckDB statement of the seasonal-mean slot forecast, used by the tests.
def _slot_forecast_sql() -> str:
    from dockstat.operators.staging import STAGED_OPERATIONS_SQL

    return f"""
WITH staged AS ({STAGED_OPERATIONS_SQL}),
hourly AS (
    SELECT site_id, appointment_date, appointment_hour, COUNT(*) AS demand
    FROM staged
    WHERE status <> 'cancelled' AND appointment_date IS NOT NULL
    GROUP BY site_id, appointment_date, appointment_hour
),
slots AS (
    SELECT site_id, appointment_hour, CAST(dayofweek(appointment_date) + 1 AS BIGINT) AS weekday_num,
           CAST(AVG(demand) AS DOUBLE) AS forecasted_demand
    FROM hourly GROUP BY 1, 2, 3
)
SELECT site_id, appointment_hour, weekday_num,
       CASE weekday_num WHEN 1 THEN '1-Sunday' WHEN 2 THEN '2-Monday' WHEN 3 THEN '3-Tuesday'
            WHEN 4 THEN '4-Wednesday' WHEN 5 THEN '5-Thursday' WHEN 6 THEN '6-Friday'
            WHEN 7 THEN '7-Saturday' END AS weekday_label,
       forecasted_demand,
       CASE WHEN forecasted_demand > 8 THEN 'CRITICAL' WHEN forecasted_demand > 5 THEN 'HIGH'
            ELSE 'NORMAL' END AS demand_level
FROM slots
ORDER BY site_id NULLS FIRST, weekday_num, appointment_hour
"""


SLOT_FORECAST_SQL = _slot_forecast_sql()


def _with_staged(body: str) -> str:
    from dockstat.operators.staging import STAGED_OPERATIONS_SQL

    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return f"WITH staged AS ({STAGED_OPERATIONS_SQL}){sep}" + body


_KEPT = """kept AS (SELECT * FROM staged WHERE status <> 'cancelled' AND appointment_date IS NOT NULL),
hourly AS (SELECT site_id, appointment_date, appointment_hour, COUNT(*) AS demand
           FROM kept GROUP BY 1, 2, 3)"""

_LABEL = """CASE weekday_num WHEN 1 THEN '1-Sunday' WHEN 2 THEN '2-Monday' WHEN 3 THEN '3-Tuesday'
            WHEN 4 THEN '4-Wednesday' WHEN 5 THEN '5-Thursday' WHEN 6 THEN '6-Friday'
            WHEN 7 THEN '7-Saturday' END"""

_LEVEL = """CASE WHEN forecasted_demand > 8 THEN 'CRITICAL' WHEN forecasted_demand > 5 THEN 'HIGH'
            ELSE 'NORMAL' END"""

# DuckDB statements of the forecast relatives, used by the tests.
SLOT_FORECAST_ZERO_FILLED_SQL = _with_staged(_KEPT + f""",
d AS (SELECT CAST(range AS DATE) AS dt FROM range(
        CAST((SELECT MIN(appointment_date) FROM kept) AS TIMESTAMP),
        CAST((SELECT MAX(appointment_date) FROM kept) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
wd AS (SELECT CAST(dayofweek(dt) + 1 AS BIGINT) AS weekday_num, COUNT(*) AS n FROM d GROUP BY 1),
slots AS (SELECT DISTINCT site_id, appointment_hour FROM hourly),
sums AS (SELECT site_id, appointment_hour, CAST(dayofweek(appointment_date) + 1 AS BIGINT) AS weekday_num,
                SUM(demand) AS total FROM hourly GROUP BY 1, 2, 3),
f AS (SELECT s.site_id, s.appointment_hour, wd.weekday_num,
             CAST(COALESCE(sums.total, 0) AS DOUBLE) / wd.n AS forecasted_demand
      FROM slots s CROSS JOIN wd
      LEFT JOIN sums ON sums.site_id IS NOT DISTINCT FROM s.site_id
       AND sums.appointment_hour IS NOT DISTINCT FROM s.appointment_hour
       AND sums.weekday_num = wd.weekday_num)
SELECT site_id, appointment_hour, weekday_num, {_LABEL} AS weekday_label, forecasted_demand,
       {_LEVEL} AS demand_level
FROM f ORDER BY site_id NULLS FIRST, weekday_num, appointment_hour
""")

WEEKLY_SITE_VOLUME_TREND_SQL = _with_staged(_KEPT + """,
w AS (SELECT site_id, CAST(appointment_date - CAST((dayofweek(appointment_date) + 6) % 7 AS INTEGER) AS DATE)
             AS week_start, COUNT(*) AS demand FROM kept GROUP BY 1, 2)
SELECT a.site_id, a.week_start, a.demand, b.demand AS prev_demand, a.demand - b.demand AS change
FROM w a LEFT JOIN w b ON a.site_id IS NOT DISTINCT FROM b.site_id
 AND b.week_start = a.week_start - INTERVAL 7 DAY
""")

DEMAND_ANOMALY_DAYS_SQL = _with_staged(_KEPT + """,
daily AS (SELECT site_id, appointment_date, COUNT(*) AS demand, dayofweek(appointment_date) AS wd
          FROM kept WHERE site_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, AVG(demand) OVER (PARTITION BY site_id, wd) AS m,
             stddev_pop(demand) OVER (PARTITION BY site_id, wd) AS sd FROM daily)
SELECT site_id, appointment_date, demand, m AS mean_demand, (demand - m) / sd AS z
FROM s WHERE sd > 0 AND abs(demand - m) / sd > 3
""")

FORECAST_BACKTEST_SQL = _with_staged(_KEPT + """,
fit AS (SELECT site_id, appointment_hour, dayofweek(appointment_date) AS wd, AVG(demand) AS f
        FROM hourly WHERE appointment_date < DATE '2024-03-18' GROUP BY 1, 2, 3),
td AS (SELECT CAST(range AS DATE) AS dt FROM range(TIMESTAMP '2024-03-18 00:00:00',
        CAST((SELECT MAX(appointment_date) FROM kept) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
pred AS (SELECT fit.site_id, td.dt AS appointment_date, fit.appointment_hour, fit.f
         FROM fit JOIN td ON dayofweek(td.dt) = fit.wd),
act AS (SELECT * FROM hourly WHERE appointment_date >= DATE '2024-03-18'),
cells AS (SELECT CASE WHEN p.appointment_date IS NOT NULL THEN p.site_id ELSE a.site_id END AS site_id,
                 COALESCE(p.f, 0) AS f, COALESCE(a.demand, 0) AS a
          FROM pred p FULL OUTER JOIN act a ON p.site_id IS NOT DISTINCT FROM a.site_id
           AND p.appointment_date = a.appointment_date AND p.appointment_hour = a.appointment_hour)
SELECT site_id, COUNT(*) AS cells, AVG(abs(f - a)) AS mae, AVG(f - a) AS bias FROM cells GROUP BY site_id
""")

APPOINTMENT_SLOT_GRID_SQL = """
WITH sites AS (SELECT DISTINCT site_id FROM facilities
               WHERE facility_type IN ('warehouse', 'receiving_center') AND site_id IS NOT NULL),
b AS (SELECT MIN(CAST(appointment_ts AS DATE)) AS lo, MAX(CAST(appointment_ts AS DATE)) AS hi
      FROM inbound_operations),
d AS (SELECT CAST(range AS DATE) AS slot_date
      FROM b, range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
t AS (SELECT printf('%02d:%02d', (480 + 30 * i) // 60, (480 + 30 * i) % 60) AS slot_time,
             480 + 30 * i AS m FROM range(0, 17) r(i))
SELECT site_id, slot_date, slot_time, CAST(slot_date AS TIMESTAMP) + to_minutes(CAST(m AS BIGINT)) AS slot_ts
FROM sites, d, t
"""


def slot_occupancy(staged: DataFrame, ops: DataFrame, facilities: DataFrame) -> DataFrame:
    """Share of bookable half-hour slots per site and date holding a demand booking.

    The slot grid (every accepted site, every date in range, 17 slots a day) is
    joined on exact booked time to the counts of kept bookings per (site,
    time), then summed per site and date. Bookings off the grid do not occupy
    a slot but still count in ``bookings_off_grid``.
    """
    from dockstat.operators.joins import attach

    grid = appointment_slot_grid(ops, facilities)
    kept = filter_demand_rows(staged).where(F.col("site_id").isNotNull())
    booked = kept.groupBy("site_id", F.col("appointment_ts").alias("slot_ts")).agg(
        F.count(F.lit(1)).alias("_b")
    )
    on_grid = attach(grid, booked, ["site_id", "slot_ts"], "left")
    per_day = on_grid.groupBy("site_id", "slot_date").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count("_b").alias("booked_slots"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("bookings_on_grid"),
    )
    daily_total = kept.groupBy("site_id", F.col("appointment_date").alias("slot_date")).agg(
        F.count(F.lit(1)).alias("_all")
    )
    out = attach(per_day, daily_total, ["site_id", "slot_date"], "left")
    return out.select(
        "site_id", "slot_date", "slots", "booked_slots",
        (F.col("booked_slots") / F.col("slots")).alias("occupancy"),
        "bookings_on_grid",
        (F.coalesce(F.col("_all"), F.lit(0)) - F.col("bookings_on_grid")).cast("long")
        .alias("bookings_off_grid"),
    )


SLOT_OCCUPANCY_SQL = _with_staged("""
kept AS (SELECT * FROM staged WHERE status <> 'cancelled' AND appointment_date IS NOT NULL
         AND site_id IS NOT NULL),
sites AS (SELECT DISTINCT site_id FROM facilities
          WHERE facility_type IN ('warehouse', 'receiving_center') AND site_id IS NOT NULL),
bounds AS (SELECT MIN(CAST(appointment_ts AS DATE)) AS lo, MAX(CAST(appointment_ts AS DATE)) AS hi
           FROM inbound_operations),
days AS (SELECT CAST(range AS DATE) AS slot_date FROM bounds,
         range(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
times AS (SELECT 480 + 30 * i AS m FROM range(0, 17) r(i)),
grid AS (SELECT site_id, slot_date, CAST(slot_date AS TIMESTAMP) + to_minutes(CAST(m AS BIGINT)) AS slot_ts
         FROM sites, days, times),
booked AS (SELECT site_id, appointment_ts AS slot_ts, COUNT(*) AS b FROM kept GROUP BY 1, 2),
per_day AS (SELECT g.site_id, g.slot_date, COUNT(*) AS slots, COUNT(b.b) AS booked_slots,
                   CAST(COALESCE(SUM(b.b), 0) AS BIGINT) AS bookings_on_grid
            FROM grid g LEFT JOIN booked b ON g.site_id = b.site_id AND g.slot_ts = b.slot_ts
            GROUP BY 1, 2),
tot AS (SELECT site_id, appointment_date AS slot_date, COUNT(*) AS a FROM kept GROUP BY 1, 2)
SELECT p.site_id, p.slot_date, p.slots, p.booked_slots, p.booked_slots / p.slots AS occupancy,
       p.bookings_on_grid, CAST(COALESCE(t.a, 0) - p.bookings_on_grid AS BIGINT) AS bookings_off_grid
FROM per_day p LEFT JOIN tot t ON p.site_id = t.site_id AND p.slot_date = t.slot_date
""")

HOURLY_DEMAND_SQL = _with_staged("""
kept AS (SELECT * FROM staged WHERE status <> 'cancelled' AND appointment_date IS NOT NULL)
SELECT site_id, appointment_date, appointment_hour, COUNT(*) AS demand FROM kept GROUP BY 1, 2, 3
""")

DATE_BOUNDS_SQL = _with_staged("""
SELECT MIN(appointment_date) AS min_date, MAX(appointment_date) AS max_date FROM staged
""")
