"""Sketch error bounds, sampling invariants, learned-model laws and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dockstat import jobs
from dockstat.operators import kpis as K
from dockstat.operators import sampling as SA
from dockstat.operators.approx import approx_heavy_sellers
from dockstat.sources.tables import InputTables
from tests.helpers import spark_rows


def test_heavy_sellers_within_bounds(spark, sf_mid):
    ops = InputTables(spark, sf_mid).operations
    n = ops.count()
    exact = {r[0]: r[1] for r in ops.where(F.col("seller_id").isNotNull()).groupBy("seller_id").count().collect()}
    got = dict(spark_rows(approx_heavy_sellers(ops)))
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * n


def test_approx_percentiles_rank_error(spark, sf_small):
    staged = jobs.stage_operations(spark, sf_small)
    approx = {r.site_id: r for r in K.approx_delay_percentiles_by_site(staged).collect()}
    delays = {}
    for r in staged.where(F.col("delay_minutes").isNotNull()).select("site_id", "delay_minutes").collect():
        delays.setdefault(r[0], []).append(r[1])
    for site, vals in delays.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, approx[site].p50), (0.9, approx[site].p90), (0.95, approx[site].p95)):
            assert v in vals
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            # A rank is a whole number: in a small group it may be one position off.
            bound = max(0.01 * n, 1)
            assert lo - bound <= q * n <= hi + bound


def test_approx_distinct_within_tolerance(spark, sf_mid):
    staged = jobs.stage_operations(spark, sf_mid)
    exact = dict(spark_rows(K.exact_distinct_sellers_by_site(staged)))
    for site, est in spark_rows(K.approx_distinct_sellers_by_site(staged)):
        e = exact[site]
        assert abs(est - e) <= (0.05 * e if e >= 100 else 5)


def test_quota_allocation_examples(spark):
    shares = spark.createDataFrame([(1, "a", 0.6), (2, "b", 0.25), (3, "c", 0.1), (4, "d", 0.05)],
                                   "position int, category string, weight double")
    for total, want in ((100, [60, 25, 10, 5]), (7, [4, 1, 0, 2])):
        got = [r.quota for r in SA.allocate_quota(shares, total).orderBy("position").collect()]
        assert got == want


def test_quota_expansion_numbers_consecutively(spark, sf_small):
    q = jobs.allocate_state_quota(spark, sf_small)
    rows = jobs.expand_state_quota(spark, sf_small).orderBy("seq").collect()
    total = sum(r.quota for r in q.collect())
    assert [r.seq for r in rows] == list(range(1, total + 1))


def test_draws_ignore_partitioning(spark, sf_small):
    t = InputTables(spark, sf_small)
    a = spark_rows(SA.assign_weighted_status(t.operations, t.category_weights))
    b = spark_rows(SA.assign_weighted_status(t.operations.repartition(7, "seller_id"), t.category_weights))
    assert sorted(a) == sorted(b)
    s1 = spark_rows(SA.stratified_sample_by_facility(t.operations))
    s2 = spark_rows(SA.stratified_sample_by_facility(t.operations.repartition(5)))
    assert sorted(s1) == sorted(s2)


def test_status_shares_follow_weights(spark, sf_mid):
    t = InputTables(spark, sf_mid)
    got = SA.assign_weighted_status(t.operations, t.category_weights)
    n = got.count()
    shares = {r.status: r["count"] / n for r in got.groupBy("status").count().collect()}
    weights = {r.category: r.weight for r in t.category_weights.where("family = 'status'").collect()}
    for k, w in weights.items():
        assert abs(shares.get(k, 0.0) - w) < 0.02


@pytest.mark.parametrize("name", ["stage_operations", "daily_site_kpis", "latest_operation_versions"])
def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0] or name == "latest_operation_versions"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distributed_ranking_equals_window_ranking(spark):
    from pyspark.sql import Window

    from dockstat.operators.ordering import rank_within_groups, top_k_per_group, with_global_position

    # One group holds a third of the rows; NULL is a group of its own.
    rows = [("hot" if i % 3 == 0 else (None if i % 7 == 0 else f"g{i % 5}"), f"m{i:05d}", (i * 37) % 101)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, m string, v int")
    w = Window.partitionBy("g").orderBy("m")
    expected = {(r.g, r.m): r.rk for r in df.select("g", "m", F.row_number().over(w).alias("rk")).collect()}
    got = {(r.g, r.m): r.rank for r in rank_within_groups(df, ["g"], ["m"]).collect()}
    assert got == expected
    pos = [r.position for r in with_global_position(df, ["m"]).orderBy("m").collect()]
    assert pos == list(range(1, 3001))
    order = [F.desc("v"), F.asc("m")]
    w2 = Window.partitionBy("g").orderBy(*order)
    exp_top = {(r.g, r.m, r.r) for r in df.select("g", "m", F.row_number().over(w2).alias("r")).collect()
               if r.r <= 10}
    got_top = {(r.g, r.m, r.rank) for r in top_k_per_group(df, ["g"], order, 10, "m").collect()}
    assert got_top == exp_top


def test_grouped_quota_allocation(spark):
    shares = spark.createDataFrame(
        [("x", 1, 0.6, 100), ("x", 2, 0.25, 100), ("x", 3, 0.1, 100), ("x", 4, 0.05, 100),
         ("y", 1, 0.6, 7), ("y", 2, 0.25, 7), ("y", 3, 0.1, 7), ("y", 4, 0.05, 7)],
        "fam string, position int, weight double, total bigint",
    )
    out = SA.allocate_quota(shares, F.col("total"), by=("fam",)).orderBy("fam", "position").collect()
    assert [r.quota for r in out] == [60, 25, 10, 5, 4, 1, 0, 2]


def test_slot_occupancy_invariants(spark, odd_dir):
    rows = jobs.slot_occupancy(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert r.slots == 17
        assert 0 <= r.booked_slots <= r.slots and 0.0 <= r.occupancy <= 1.0
        assert r.bookings_on_grid >= r.booked_slots and r.bookings_off_grid >= 0


def test_few_rows_beyond_the_top_are_ranked(spark):
    from dockstat.operators.ordering import near_top

    df = spark.range(40_000).selectExpr("if(id % 4 = 0, 'small', 'large') g", "string(id) k", "(id * 7919) % 40009 v")
    df = df.where("g = 'large' OR v < 500").unionAll(df.where("v < 500"))
    left = near_top(df, "g", "v", "k", 100).collect()
    for group in ("small", "large"):
        values = sorted({r.v for r in df.where(F.col("g") == group).collect()})
        kept = sorted({r.v for r in left if r.g == group})
        assert kept[:100] == values[:100] and len(kept) < 130
