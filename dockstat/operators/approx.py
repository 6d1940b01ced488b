"""Approximate answers: sketches and samples for results that cannot wait for a full pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat import constants as C
from dockstat.operators.sampling import bernoulli_sample
from dockstat.operators.staging import filter_arrived, stage_operations


def approx_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01,
                         slack: float = 0.0005, max_items_tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, from a frequent-items sketch.

    One mergeable sketch pass, no per-key count. The sketch tracks
    ``max_items_tracked`` counters, so each estimate is within a few
    ten-thousandths of the row count; keys are reported when their estimate
    reaches ``min_share - slack``. At most 1 / (min_share - slack) keys can
    qualify, and the sketch returns that many, so none is cut off.
    """
    report_share = min_share - slack
    k = int(1.0 / report_share) + 1
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max_items_tracked)).alias("_top"),
    )
    items = agg.select("_n", F.explode("_top").alias("_it"))
    return items.where(
        F.col("_it.item").isNotNull()
        & (F.col("_it.count") >= F.lit(report_share) * F.col("_n"))
    ).select(F.col("_it.item").alias(key), F.col("_it.count").cast("long").alias("rows_estimate"))


def approx_heavy_sellers(ops: DataFrame) -> DataFrame:
    """Sellers holding at least 1% of all operation rows, estimated by sketch."""
    return approx_heavy_hitters(ops.select("seller_id"), "seller_id")


def approx_slot_kpis_sampled(ops: DataFrame, facilities: DataFrame, sellers: DataFrame,
                             fraction: float = 0.01, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Arrivals and on-time rate per site estimated from a repeatable appointment sample.

    The sample keeps whole appointments and is filtered right after the scan,
    so the joins and aggregation touch about ``fraction`` of the rows.
    """
    sample = bernoulli_sample(ops, "inventory_id", fraction, seed=seed)
    arrived = filter_arrived(stage_operations(sample, facilities, sellers))
    scale = 1.0 / fraction
    return arrived.groupBy("site_id").agg(
        F.round(F.count(F.lit(1)) * F.lit(scale)).cast("long").alias("est_arrived"),
        F.avg("is_on_time").alias("on_time_rate"),
    )


def _sampled_kpis_sql() -> str:
    from dockstat.operators.sampling import _u
    from dockstat.operators.staging import STAGED_OPERATIONS_SQL

    staged = STAGED_OPERATIONS_SQL.replace(
        "FROM inbound_operations", f"FROM inbound_operations WHERE {_u('sample', 'inventory_id')} < 0.01"
    )
    return f"""
WITH staged AS ({staged})
SELECT site_id, CAST(COUNT(*) * 100 AS BIGINT) AS est_arrived, CAST(AVG(is_on_time) AS DOUBLE) AS on_time_rate
FROM staged WHERE arrival_ts IS NOT NULL AND status IN ('delivered', 'in_progress', 'delayed')
GROUP BY site_id
"""


# DuckDB statement of the sampled KPIs (the same hash sample), used by the tests.
APPROX_SLOT_KPIS_SAMPLED_SQL = _sampled_kpis_sql()
