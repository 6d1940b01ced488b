"""Punctuality and load KPIs over arrived appointments.

Every KPI here is built from additive partial sums -- rows, delay sum and
count, on-time sum and count -- so Spark combines them map-side before any
shuffle, and the same partials can be merged later by the incremental and
streaming jobs. Rates are therefore computed from row level at every grain
rather than by averaging finer rates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.functions import expressions as X
from dockstat.operators.staging import filter_arrived
from dockstat.schemas import CELL_KEYS

PARTIAL_COLUMNS = ("total_appointments", "delay_sum", "delay_n", "on_time_sum", "on_time_n")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def kpi_partials(arrived: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Additive punctuality sums per group of ``keys``; NULL keys form groups."""
    return arrived.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.sum("delay_minutes").alias("delay_sum"),
        F.count("delay_minutes").alias("delay_n"),
        F.sum("is_on_time").alias("on_time_sum"),
        F.count("is_on_time").alias("on_time_n"),
    )


def merge_kpi_partials(partials: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Combine partial sums of the same groups (for example from several batches)."""
    return partials.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS]
    ).select(
        *keys,
        F.col("total_appointments").cast("long").alias("total_appointments"),
        F.col("delay_sum").cast("long").alias("delay_sum"),
        F.col("delay_n").cast("long").alias("delay_n"),
        F.col("on_time_sum").cast("long").alias("on_time_sum"),
        F.col("on_time_n").cast("long").alias("on_time_n"),
    )


def finalize_slot_kpis(partials: DataFrame, keep_partials: bool = False) -> DataFrame:
    """Turn per-cell partial sums into the twelve slot KPI columns.

    With ``keep_partials`` the sums stay alongside, so the result can be merged
    with later batches.
    """
    avg_delay = _ratio(F.col("delay_sum"), F.col("delay_n"))
    rate = _ratio(F.col("on_time_sum"), F.col("on_time_n"))
    return partials.select(
        *CELL_KEYS,
        F.col("total_appointments").cast("long").alias("total_appointments"),
        avg_delay.alias("avg_delay_minutes"),
        X.minutes_to_hours(avg_delay).alias("avg_delay_hours"),
        rate.alias("on_time_rate"),
        X.demand_segment("total_appointments").alias("demand_segment"),
        X.format_hmm(avg_delay).alias("avg_delay_hmm"),
        X.rate_to_pct(rate).alias("on_time_pct"),
        *([c for c in PARTIAL_COLUMNS if c != "total_appointments"] if keep_partials else []),
    )


def slot_kpis(staged: DataFrame) -> DataFrame:
    """Punctuality and load per site, seller state, hour, weekday label and date.

    One shuffle: the grouping aggregates partially on each executor first. The
    weekday label follows from the date, so it is added afterwards, not shuffled.
    """
    keys = [key for key in CELL_KEYS if key != "weekday_label"]
    label = X.weekday_label(X.weekday_num("appointment_date"))
    return finalize_slot_kpis(kpi_partials(filter_arrived(staged), keys).withColumn("weekday_label", label))


def punctuality_by(staged: DataFrame, keys: Sequence[str], with_delayed: bool = False) -> DataFrame:
    """Arrived, judged and on-time counts, mean delay and on-time rate per group."""
    aggs = [
        F.count(F.lit(1)).alias("arrived"),
        F.count("is_on_time").alias("eligible"),
        F.coalesce(F.sum("is_on_time"), F.lit(0)).cast("long").alias("on_time"),
    ]
    if with_delayed:
        aggs.append(F.count(F.when(F.col("status") == "delayed", 1)).alias("delayed"))
    aggs += [F.sum("delay_minutes").alias("_ds"), F.count("delay_minutes").alias("_dn")]
    out = filter_arrived(staged).groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        "arrived",
        "eligible",
        "on_time",
        *(["delayed"] if with_delayed else []),
        _ratio(F.col("_ds"), F.col("_dn")).alias("avg_delay_minutes"),
        _ratio(F.col("on_time"), F.col("eligible")).alias("on_time_rate"),
    )


def daily_site_kpis(staged: DataFrame) -> DataFrame:
    """Daily punctuality per site, rolled up from row level."""
    return punctuality_by(staged, ["site_id", "appointment_date"])


def seller_state_kpis(staged: DataFrame) -> DataFrame:
    """Punctuality per seller state over the whole period."""
    return punctuality_by(staged, ["seller_state"])


def seller_kpis(staged: DataFrame) -> DataFrame:
    """Punctuality and volume per seller.

    The heaviest seller holds a large share of rows; partial aggregation
    collapses it to one row per task before the shuffle, so no task receives
    the hot seller's raw rows.
    """
    return punctuality_by(staged, ["seller_id"], with_delayed=True)


def weekday_hour_load_profile(staged: DataFrame) -> DataFrame:
    """Arrivals and mean delay per site, weekday and hour: the load heat map."""
    agg = filter_arrived(staged).groupBy("site_id", "weekday_num", "appointment_hour").agg(
        F.count(F.lit(1)).alias("arrived"), F.avg("delay_minutes").alias("avg_delay_minutes")
    )
    return agg.select(
        "site_id",
        "weekday_num",
        X.weekday_label("weekday_num").alias("weekday_label"),
        "appointment_hour",
        "arrived",
        "avg_delay_minutes",
    )


def top_late_sellers_per_site(staged: DataFrame, k: int = 10, min_rows: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest mean delay at each site, given enough delays there.

    Rows are aggregated to one per (site, seller) first, and the ranking is a
    salted two-step top-k, so even a site served by most sellers is ranked
    across many tasks.
    """
    from dockstat.operators.ordering import top_k_per_group

    per = (
        filter_arrived(staged)
        .where(F.col("site_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("site_id", "seller_id")
        .agg(F.count("delay_minutes").alias("n"), F.avg("delay_minutes").alias("avg_delay_minutes"))
        .where(F.col("n") >= min_rows)
    )
    ranked = top_k_per_group(per, ["site_id"], [F.desc("avg_delay_minutes"), F.asc("seller_id")], k,
                             "seller_id")
    return ranked.select("site_id", "rank", "seller_id", "n", "avg_delay_minutes")


def rolling_7day_on_time_rate(staged: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day on-time rate per site for each date with arrivals."""
    daily = (
        filter_arrived(staged)
        .where(F.col("site_id").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("site_id", "appointment_date")
        .agg(
            F.count("is_on_time").alias("eligible"),
            F.coalesce(F.sum("is_on_time"), F.lit(0)).alias("on_time"),
        )
        .withColumn("_day", F.unix_date("appointment_date"))
    )
    w = Window.partitionBy("site_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    out = daily.select(
        "site_id",
        "appointment_date",
        F.sum("eligible").over(w).cast("long").alias("eligible_7d"),
        F.sum("on_time").over(w).cast("long").alias("on_time_7d"),
    )
    return out.withColumn("rate_7d", _ratio(F.col("on_time_7d"), F.col("eligible_7d")))


def cancellation_rate_by_site(staged: DataFrame) -> DataFrame:
    """Share of rows with a status whose status is exactly 'cancelled', per site."""
    agg = staged.where(F.col("status").isNotNull()).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("with_status"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
    )
    return agg.withColumn("cancel_rate", _ratio(F.col("cancelled"), F.col("with_status")))


# Signed-delay buckets in minutes: (label, lowest, highest), both ends inclusive.
DELAY_BUCKETS = (
    ("early_over_15", None, -16),
    ("early_0_15", -15, 0),
    ("late_1_15", 1, 15),
    ("late_16_60", 16, 60),
    ("late_61_180", 61, 180),
    ("late_over_180", 181, None),
)


def delay_bucket(d: Column | str) -> Column:
    """Label of the fixed minute bucket a signed delay falls into."""
    c = F.col(d) if isinstance(d, str) else d
    expr = None
    for label, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def arrival_delay_histogram(staged: DataFrame) -> DataFrame:
    """Rows per site and signed-delay bucket."""
    return (
        staged.where(F.col("delay_minutes").isNotNull())
        .groupBy("site_id", delay_bucket("delay_minutes").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def peak_hour_by_site(staged: DataFrame) -> DataFrame:
    """Busiest appointment hour of each site by arrivals; ties go to the earlier hour."""
    hourly = (
        filter_arrived(staged)
        .where(F.col("site_id").isNotNull() & F.col("appointment_hour").isNotNull())
        .groupBy("site_id", "appointment_hour")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    w = Window.partitionBy("site_id").orderBy(F.desc("arrivals"), F.asc("appointment_hour"))
    site_total = F.sum("arrivals").over(Window.partitionBy("site_id"))
    ranked = hourly.select("*", F.row_number().over(w).alias("_r"), site_total.alias("_t"))
    return ranked.where(F.col("_r") == 1).select(
        "site_id",
        F.col("appointment_hour").alias("peak_hour"),
        "arrivals",
        (F.col("arrivals") / F.col("_t")).alias("share"),
    )


def kpi_rollup_site_state(staged: DataFrame) -> DataFrame:
    """Arrivals and on-time rates per (site, state), per site and overall in one pass.

    A single ROLLUP aggregation; ``grouping_id`` tells a rolled-up NULL from a
    NULL value in the data.
    """
    agg = (
        filter_arrived(staged)
        .rollup("site_id", "seller_state")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("arrived"),
            F.count("is_on_time").alias("eligible"),
            F.sum("is_on_time").alias("_on"),
        )
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("site_state"))
        .when(F.col("_g") == 1, F.lit("site"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"),
        "site_id",
        "seller_state",
        "arrived",
        "eligible",
        _ratio(F.col("_on"), F.col("eligible")).alias("on_time_rate"),
    )


def delay_outliers(staged: DataFrame, limit_minutes: int = 1440) -> DataFrame:
    """Staged rows whose signed delay exceeds ``limit_minutes`` in either direction."""
    return staged.where(F.abs(F.col("delay_minutes")) > limit_minutes).select(
        "inventory_id", "site_id", "seller_id", "status", "appointment_ts", "arrival_ts",
        "delay_minutes",
    )


def on_time_rate_intervals(staged: DataFrame, z: float = 1.96) -> DataFrame:
    """On-time rate per site with a Wilson score interval at confidence ``z``."""
    agg = staged.where(F.col("is_on_time").isNotNull()).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_on_time").cast("long").alias("k")
    )
    n = F.col("n").cast("double")
    p = F.col("k") / n
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    center = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    return agg.select(
        "site_id", "n", "k", p.alias("rate"), (center - half).alias("lower"),
        (center + half).alias("upper"),
    )


def _rank_quantiles(rows: DataFrame, key: str, value: str, quantiles: Sequence[float],
                    target) -> DataFrame:
    """Per ``key``: n and, for each quantile, the smallest value whose cumulative count
    reaches ``target(q, n)``. Rows are first counted per distinct (key, value), so the
    ranking window holds distinct values, not rows."""
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(key).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_cum = counts.select(
        "*",
        F.sum("_c").over(w_cum).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = [
        F.min(F.when(F.col("_cum") >= target(q, F.col("_n")), F.col(value))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return with_cum.groupBy(key).agg(F.max("_n").cast("long").alias("n"), *aggs)


def exact_delay_quantiles_by_site(staged: DataFrame,
                                  quantiles: Sequence[float] = (0.5, 0.9, 0.95)) -> DataFrame:
    """Nearest-rank quantiles of signed delay per site, exactly: the smallest delay v with
    at least ceil(q x n) delays <= v. A hot site costs no more than a quiet one with the
    same spread of delays."""
    rows = staged.where(F.col("delay_minutes").isNotNull())
    return _rank_quantiles(rows, "site_id", "delay_minutes", quantiles,
                           lambda q, n: F.ceil(F.lit(q) * n))


def approx_delay_percentiles_by_site(staged: DataFrame,
                                     quantiles: Sequence[float] = (0.5, 0.9, 0.95),
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per site, each a delay present in the site's rows.

    A mergeable quantile sketch answers every site in one aggregation; its rank
    is off by at most one and n / ``accuracy``.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return staged.where(F.col("delay_minutes").isNotNull()).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_minutes", list(quantiles), accuracy).alias("_p"),
    ).select("site_id", "n", *[F.col("_p")[i].cast("long").alias(nm) for i, nm in enumerate(names)])


def exact_distinct_sellers_by_site(staged: DataFrame) -> DataFrame:
    """Distinct seller ids (exact text) booking at each site."""
    return (
        staged.where(F.col("seller_id").isNotNull())
        .groupBy("site_id")
        .agg(F.count_distinct("seller_id").alias("sellers"))
    )


def approx_distinct_sellers_by_site(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sellers per site, relative error about ``rsd``."""
    return (
        staged.where(F.col("seller_id").isNotNull())
        .groupBy("site_id")
        .agg(F.approx_count_distinct("seller_id", rsd).alias("sellers_estimate"))
    )


def _with_staged(body: str) -> str:
    from dockstat.operators.staging import STAGED_OPERATIONS_SQL

    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return f"WITH staged AS ({STAGED_OPERATIONS_SQL}){sep}" + body

def kpi_restatement_after_cutoff(ops: DataFrame, facilities: DataFrame, sellers: DataFrame,
                                 cutoff: str = "2024-04-01 00:00:00") -> DataFrame:
    """KPI cells whose count, mean delay or on-time rate change once rows loaded after
    ``cutoff`` are included.

    Both versions come from one aggregation: each cell's sums are taken over
    all rows and, separately, over rows loaded before the cutoff, so the data
    is scanned and shuffled once and no join of two KPI tables is needed.
    """
    from dockstat.operators.staging import stage_operations

    staged = stage_operations(
        ops.withColumn("_before", F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")),
        facilities, sellers, keep=("_before",),
    )
    b = F.col("_before")
    agg = filter_arrived(staged).groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("total_after"),
        F.count(F.when(b, 1)).alias("total_before"),
        F.sum("delay_minutes").alias("_ds_a"),
        F.count("delay_minutes").alias("_dn_a"),
        F.sum(F.when(b, F.col("delay_minutes"))).alias("_ds_b"),
        F.count(F.when(b, F.col("delay_minutes"))).alias("_dn_b"),
        F.sum("is_on_time").alias("_os_a"),
        F.count("is_on_time").alias("_on_a"),
        F.sum(F.when(b, F.col("is_on_time"))).alias("_os_b"),
        F.count(F.when(b, F.col("is_on_time"))).alias("_on_b"),
    )
    avg_a, avg_b = _ratio(F.col("_ds_a"), F.col("_dn_a")), _ratio(F.col("_ds_b"), F.col("_dn_b"))
    rate_a, rate_b = _ratio(F.col("_os_a"), F.col("_on_a")), _ratio(F.col("_os_b"), F.col("_on_b"))
    present_b = F.col("total_before") > 0
    avg_b = F.when(present_b, avg_b)
    rate_b = F.when(present_b, rate_b)
    changed = (
        (F.col("total_before") != F.col("total_after"))
        | ~avg_a.eqNullSafe(avg_b)
        | ~rate_a.eqNullSafe(rate_b)
    )
    return agg.where(changed).select(
        *CELL_KEYS,
        F.col("total_before").cast("long").alias("total_before"),
        F.col("total_after").cast("long").alias("total_after"),
        rate_b.alias("rate_before"),
        rate_a.alias("rate_after"),
    )


# DuckDB statements of further KPI results over the staged rows, used by the tests.
_ARRIVED = """arrived AS (
    SELECT * FROM staged
    WHERE arrival_ts IS NOT NULL AND status IN ('delivered', 'in_progress', 'delayed')
)"""

DAILY_SITE_KPIS_SQL = _with_staged(_ARRIVED + """
SELECT site_id, appointment_date, COUNT(*) AS arrived, COUNT(is_on_time) AS eligible,
       CAST(COALESCE(SUM(is_on_time), 0) AS BIGINT) AS on_time,
       CAST(AVG(delay_minutes) AS DOUBLE) AS avg_delay_minutes,
       CASE WHEN COUNT(is_on_time) > 0 THEN SUM(is_on_time) / COUNT(is_on_time) END AS on_time_rate
FROM arrived GROUP BY site_id, appointment_date
""")

SELLER_KPIS_SQL = _with_staged(_ARRIVED + """
SELECT seller_id, COUNT(*) AS arrived, COUNT(is_on_time) AS eligible,
       CAST(COALESCE(SUM(is_on_time), 0) AS BIGINT) AS on_time,
       COUNT(*) FILTER (WHERE status = 'delayed') AS delayed,
       CAST(AVG(delay_minutes) AS DOUBLE) AS avg_delay_minutes,
       CASE WHEN COUNT(is_on_time) > 0 THEN SUM(is_on_time) / COUNT(is_on_time) END AS on_time_rate
FROM arrived GROUP BY seller_id
""")

SELLER_STATE_KPIS_SQL = _with_staged(_ARRIVED + """
SELECT seller_state, COUNT(*) AS arrived, COUNT(is_on_time) AS eligible,
       CAST(COALESCE(SUM(is_on_time), 0) AS BIGINT) AS on_time,
       CAST(AVG(delay_minutes) AS DOUBLE) AS avg_delay_minutes,
       CASE WHEN COUNT(is_on_time) > 0 THEN SUM(is_on_time) / COUNT(is_on_time) END AS on_time_rate
FROM arrived GROUP BY seller_state
""")

WEEKDAY_HOUR_LOAD_PROFILE_SQL = _with_staged(_ARRIVED + """
SELECT site_id, weekday_num,
       CASE weekday_num WHEN 1 THEN '1-Sunday' WHEN 2 THEN '2-Monday' WHEN 3 THEN '3-Tuesday'
            WHEN 4 THEN '4-Wednesday' WHEN 5 THEN '5-Thursday' WHEN 6 THEN '6-Friday'
            WHEN 7 THEN '7-Saturday' END AS weekday_label,
       appointment_hour, COUNT(*) AS arrived, CAST(AVG(delay_minutes) AS DOUBLE) AS avg_delay_minutes
FROM arrived GROUP BY site_id, weekday_num, appointment_hour
""")

TOP_LATE_SELLERS_PER_SITE_SQL = _with_staged(_ARRIVED + """,
per AS (
    SELECT site_id, seller_id, COUNT(delay_minutes) AS n, CAST(AVG(delay_minutes) AS DOUBLE) AS a
    FROM arrived WHERE site_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY site_id, seller_id HAVING COUNT(delay_minutes) >= 20
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY a DESC, seller_id) AS r FROM per
)
SELECT site_id, CAST(r AS BIGINT) AS rank, seller_id, n, a AS avg_delay_minutes FROM ranked WHERE r <= 10
""")

ROLLING_7DAY_ON_TIME_RATE_SQL = _with_staged(_ARRIVED + """,
daily AS (
    SELECT site_id, appointment_date, COUNT(is_on_time) AS e, COALESCE(SUM(is_on_time), 0) AS o
    FROM arrived WHERE site_id IS NOT NULL AND appointment_date IS NOT NULL
    GROUP BY site_id, appointment_date
)
SELECT d.site_id, d.appointment_date,
       CAST(SUM(w.e) AS BIGINT) AS eligible_7d, CAST(SUM(w.o) AS BIGINT) AS on_time_7d,
       CASE WHEN SUM(w.e) > 0 THEN SUM(w.o) / SUM(w.e) END AS rate_7d
FROM daily d JOIN daily w ON w.site_id = d.site_id
 AND w.appointment_date BETWEEN d.appointment_date - INTERVAL 6 DAY AND d.appointment_date
GROUP BY d.site_id, d.appointment_date
""")

CANCELLATION_RATE_BY_SITE_SQL = _with_staged("""
SELECT site_id, COUNT(*) AS with_status, COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       (COUNT(*) FILTER (WHERE status = 'cancelled')) / COUNT(*) AS cancel_rate
FROM staged WHERE status IS NOT NULL GROUP BY site_id
""")

ARRIVAL_DELAY_HISTOGRAM_SQL = _with_staged("""
SELECT site_id,
       CASE WHEN delay_minutes <= -16 THEN 'early_over_15' WHEN delay_minutes <= 0 THEN 'early_0_15'
            WHEN delay_minutes <= 15 THEN 'late_1_15' WHEN delay_minutes <= 60 THEN 'late_16_60'
            WHEN delay_minutes <= 180 THEN 'late_61_180' ELSE 'late_over_180' END AS bucket,
       COUNT(*) AS rows
FROM staged WHERE delay_minutes IS NOT NULL GROUP BY 1, 2
""")

PEAK_HOUR_BY_SITE_SQL = _with_staged(_ARRIVED + """,
h AS (
    SELECT site_id, appointment_hour, COUNT(*) AS c FROM arrived
    WHERE site_id IS NOT NULL AND appointment_hour IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY c DESC, appointment_hour) AS rn,
           SUM(c) OVER (PARTITION BY site_id) AS t FROM h
)
SELECT site_id, appointment_hour AS peak_hour, c AS arrivals, c / t AS share FROM r WHERE rn = 1
""")

KPI_ROLLUP_SITE_STATE_SQL = _with_staged(_ARRIVED + """
SELECT CASE GROUPING(site_id, seller_state) WHEN 0 THEN 'site_state' WHEN 1 THEN 'site' ELSE 'all' END
           AS level,
       site_id, seller_state, COUNT(*) AS arrived, COUNT(is_on_time) AS eligible,
       CASE WHEN COUNT(is_on_time) > 0 THEN SUM(is_on_time) / COUNT(is_on_time) END AS on_time_rate
FROM arrived GROUP BY ROLLUP (site_id, seller_state)
""")

DELAY_OUTLIERS_SQL = _with_staged("""
SELECT inventory_id, site_id, seller_id, status, appointment_ts, arrival_ts, delay_minutes
FROM staged WHERE abs(delay_minutes) > 1440
""")

ON_TIME_RATE_INTERVALS_SQL = _with_staged("""
a AS (SELECT site_id, COUNT(*) AS n, CAST(SUM(is_on_time) AS BIGINT) AS k
      FROM staged WHERE is_on_time IS NOT NULL GROUP BY site_id),
b AS (SELECT *, k / n AS p, 1.96 * 1.96 AS z2 FROM a)
SELECT site_id, n, k, p AS rate,
       (p + z2 / (2 * n)) / (1 + z2 / n) - 1.96 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
           AS lower,
       (p + z2 / (2 * n)) / (1 + z2 / n) + 1.96 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
           AS upper
FROM b
""")

EXACT_DELAY_QUANTILES_BY_SITE_SQL = _with_staged("""
d AS (SELECT site_id, delay_minutes AS v FROM staged WHERE delay_minutes IS NOT NULL),
r AS (SELECT site_id, v, ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY v) AS rk,
             COUNT(*) OVER (PARTITION BY site_id) AS n FROM d)
SELECT site_id, MAX(n) AS n,
       MIN(v) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50,
       MIN(v) FILTER (WHERE rk >= ceil(0.9 * n)) AS p90,
       MIN(v) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95
FROM r GROUP BY site_id
""")

EXACT_DISTINCT_SELLERS_BY_SITE_SQL = _with_staged("""
SELECT site_id, COUNT(DISTINCT seller_id) AS sellers FROM staged
WHERE seller_id IS NOT NULL GROUP BY site_id
""")

def _restatement_sql() -> str:
    from dockstat.operators.staging import STAGED_OPERATIONS_SQL

    before = STAGED_OPERATIONS_SQL.replace(
        "FROM inbound_operations",
        "FROM inbound_operations WHERE loaded_at < TIMESTAMP '2024-04-01 00:00:00'",
    )
    cells = "site_id, seller_state, appointment_hour, weekday_label, appointment_date"
    agg = f"""SELECT {cells}, COUNT(*) AS t, AVG(delay_minutes) AS m,
                     CASE WHEN COUNT(is_on_time) > 0 THEN SUM(is_on_time) / COUNT(is_on_time) END AS r
              FROM {{src}} WHERE arrival_ts IS NOT NULL
                AND status IN ('delivered', 'in_progress', 'delayed')
              GROUP BY {cells}"""
    return f"""
WITH s_after AS ({STAGED_OPERATIONS_SQL}), s_before AS ({before}),
a AS ({agg.format(src="s_after")}), b AS ({agg.format(src="s_before")})
SELECT a.site_id, a.seller_state, a.appointment_hour, a.weekday_label, a.appointment_date,
       CAST(COALESCE(b.t, 0) AS BIGINT) AS total_before, CAST(a.t AS BIGINT) AS total_after,
       b.r AS rate_before, a.r AS rate_after
FROM a LEFT JOIN b
  ON a.site_id IS NOT DISTINCT FROM b.site_id AND a.seller_state IS NOT DISTINCT FROM b.seller_state
 AND a.appointment_hour IS NOT DISTINCT FROM b.appointment_hour
 AND a.weekday_label IS NOT DISTINCT FROM b.weekday_label
 AND a.appointment_date IS NOT DISTINCT FROM b.appointment_date
WHERE b.t IS DISTINCT FROM a.t OR b.m IS DISTINCT FROM a.m OR b.r IS DISTINCT FROM a.r
"""


KPI_RESTATEMENT_AFTER_CUTOFF_SQL = _restatement_sql()


def seller_on_time_trend(staged: DataFrame) -> DataFrame:
    """Weekly on-time rate per seller and its change from the seller's previous week.

    Weeks start on Monday and come from the booked date. Rows are reduced to
    one per (seller, week) before the window, so even the heaviest seller's
    window holds one row per week.
    """
    from dockstat.operators.forecast import week_start

    weekly = (
        filter_arrived(staged)
        .where(F.col("seller_id").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("seller_id", week_start("appointment_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count("is_on_time").alias("eligible"),
            F.coalesce(F.sum("is_on_time"), F.lit(0)).cast("long").alias("on_time"),
        )
        .withColumn("on_time_rate", _ratio(F.col("on_time"), F.col("eligible")))
    )
    w = Window.partitionBy("seller_id").orderBy("week_start")
    prev_rate = F.when(
        F.lag("week_start").over(w) == F.date_sub(F.col("week_start"), 7), F.lag("on_time_rate").over(w)
    )
    return weekly.select(
        "seller_id", "week_start", "arrived", "eligible", "on_time", "on_time_rate",
        prev_rate.alias("prev_on_time_rate"),
        (F.col("on_time_rate") - prev_rate).alias("rate_change"),
    )


SELLER_ON_TIME_TREND_SQL = _with_staged(_ARRIVED + """,
w AS (
    SELECT seller_id,
           CAST(appointment_date - CAST((dayofweek(appointment_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start,
           COUNT(*) AS arrived, COUNT(is_on_time) AS eligible,
           CAST(COALESCE(SUM(is_on_time), 0) AS BIGINT) AS on_time
    FROM arrived WHERE seller_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, CASE WHEN eligible > 0 THEN on_time / eligible END AS on_time_rate FROM w)
SELECT a.seller_id, a.week_start, a.arrived, a.eligible, a.on_time, a.on_time_rate,
       b.on_time_rate AS prev_on_time_rate, a.on_time_rate - b.on_time_rate AS rate_change
FROM r a LEFT JOIN r b ON a.seller_id = b.seller_id AND b.week_start = a.week_start - INTERVAL 7 DAY
""")


def on_time_change_drivers(staged: DataFrame, before: str = "2024-02-01", after: str = "2024-03-01") -> DataFrame:
    """Split the change of the overall on-time rate between two months by site.

    ``rate_effect`` is what a site's own punctuality added, ``mix_effect`` what
    its share of the volume added; over all sites they sum to the whole change.
    A site without judged rows in a month keeps its other month's rate. No rows
    come back if a whole month has none.
    """
    month = F.trunc("appointment_date", "month")
    judged = staged.where(F.col("is_on_time").isNotNull() & month.isin(F.lit(before).cast("date"), F.lit(after).cast("date")))
    sums = {}
    for k, start in enumerate((before, after)):
        in_month = F.when(month == F.lit(start).cast("date"), F.col("is_on_time"))
        sums |= {f"n{k}": F.count(in_month), f"s{k}": F.coalesce(F.sum(in_month), F.lit(0))}
    sites = judged.groupBy("site_id").agg(*[c.alias(name) for name, c in sums.items()])
    total = sites.agg(F.struct(*[F.sum(c).alias(c) for c in sums])).scalar()
    own = [F.try_divide(F.col(f"s{k}"), F.col(f"n{k}")) for k in (0, 1)]
    r0, r1 = F.coalesce(*own), F.coalesce(*own[::-1])
    w0, w1 = (F.try_divide(F.col(f"n{k}"), F.col("t")[f"n{k}"]) for k in (0, 1))
    overall = sum(F.try_divide(F.col("t")[f"s{k}"], F.col("t")[f"n{k}"]) for k in (0, 1)) / 2
    return sites.withColumn("t", total).where("t.n0 > 0 AND t.n1 > 0").select(
        "site_id", F.col("n0").alias("eligible_before"), F.col("n1").alias("eligible_after"),
        own[0].alias("rate_before"), own[1].alias("rate_after"),
        ((r1 - r0) * (w0 + w1) / 2).alias("rate_effect"),
        ((w1 - w0) * ((r0 + r1) / 2 - overall)).alias("mix_effect"))


ON_TIME_CHANGE_DRIVERS_SQL = _with_staged("""
m AS (SELECT site_id, month(appointment_date) = 3 AS later, COUNT(*) AS n, AVG(is_on_time) AS r FROM staged
      WHERE is_on_time IS NOT NULL AND appointment_date BETWEEN '2024-02-01' AND '2024-03-31' GROUP BY ALL),
o AS (SELECT later, SUM(n) AS n, SUM(n * r) / SUM(n) AS r FROM m GROUP BY later),
s AS (SELECT site_id, MAX(n) FILTER (NOT later) AS n0, MAX(n) FILTER (later) AS n1,
             MAX(r) FILTER (NOT later) AS a, MAX(r) FILTER (later) AS b FROM m GROUP BY site_id),
x AS (SELECT *, COALESCE(a, b) AS r0, COALESCE(b, a) AS r1, COALESCE(n0, 0) / (SELECT n FROM o WHERE NOT later) AS w0,
             COALESCE(n1, 0) / (SELECT n FROM o WHERE later) AS w1 FROM s)
SELECT site_id, COALESCE(n0, 0) AS eligible_before, COALESCE(n1, 0) AS eligible_after, a AS rate_before, b AS rate_after,
       (r1 - r0) * (w0 + w1) / 2 AS rate_effect, (w1 - w0) * ((r0 + r1) / 2 - (SELECT AVG(r) FROM o)) AS mix_effect
FROM x WHERE (SELECT COUNT(*) FROM o) = 2
""")
