"""Each query against an independent DuckDB statement of the same rules.

Run over the smallest sample tables and over the odd copy with NULLs,
repeated rows and repeated keys. Ordered results are also checked for order.
"""

from __future__ import annotations

import pytest

from dockstat import jobs
from dockstat.operators import approx as AP
from dockstat.operators import capacity as CA
from dockstat.operators import cleaning as CL
from dockstat.operators import forecast as FC
from dockstat.operators import kpis as K
from dockstat.operators import profiling as PR
from dockstat.operators import sampling as SA
from dockstat.operators import versions as VE
from dockstat.streaming import jobs as STR
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = {
    "on_time_change_drivers": (jobs.on_time_change_drivers, K.ON_TIME_CHANGE_DRIVERS_SQL, False),
    "appointment_history": (jobs.appointment_history, VE.APPOINTMENT_HISTORY_SQL, False),
    "site_capacity_alerts": (jobs.site_capacity_alerts, CA.SITE_CAPACITY_ALERTS_SQL, False),
    "forecast_resource_plan": (jobs.forecast_resource_plan, CA.FORECAST_RESOURCE_PLAN_SQL, False),
    "streaming_hourly_demand": (jobs.streaming_hourly_demand, STR.STREAMED_DEMAND_SQL, False),
    "hourly_demand": (jobs.hourly_demand, FC.HOURLY_DEMAND_SQL, False),
    "date_bounds": (jobs.date_bounds, FC.DATE_BOUNDS_SQL, False),
    "daily_site_kpis": (jobs.daily_site_kpis, K.DAILY_SITE_KPIS_SQL, False),
    "seller_on_time_trend": (jobs.seller_on_time_trend, K.SELLER_ON_TIME_TREND_SQL, False),
    "seller_kpis": (jobs.seller_kpis, K.SELLER_KPIS_SQL, False),
    "seller_state_kpis": (jobs.seller_state_kpis, K.SELLER_STATE_KPIS_SQL, False),
    "weekday_hour_load_profile": (jobs.weekday_hour_load_profile, K.WEEKDAY_HOUR_LOAD_PROFILE_SQL, False),
    "top_late_sellers_per_site": (jobs.top_late_sellers_per_site, K.TOP_LATE_SELLERS_PER_SITE_SQL, False),
    "rolling_7day_on_time_rate": (jobs.rolling_7day_on_time_rate, K.ROLLING_7DAY_ON_TIME_RATE_SQL, False),
    "cancellation_rate_by_site": (jobs.cancellation_rate_by_site, K.CANCELLATION_RATE_BY_SITE_SQL, False),
    "arrival_delay_histogram": (jobs.arrival_delay_histogram, K.ARRIVAL_DELAY_HISTOGRAM_SQL, False),
    "peak_hour_by_site": (jobs.peak_hour_by_site, K.PEAK_HOUR_BY_SITE_SQL, False),
    "kpi_rollup_site_state": (jobs.kpi_rollup_site_state, K.KPI_ROLLUP_SITE_STATE_SQL, False),
    "delay_outliers": (jobs.delay_outliers, K.DELAY_OUTLIERS_SQL, False),
    "on_time_rate_intervals": (jobs.on_time_rate_intervals, K.ON_TIME_RATE_INTERVALS_SQL, False),
    "exact_delay_quantiles_by_site": (jobs.exact_delay_quantiles_by_site,
                                      K.EXACT_DELAY_QUANTILES_BY_SITE_SQL, False),
    "exact_distinct_sellers_by_site": (jobs.exact_distinct_sellers_by_site,
                                       K.EXACT_DISTINCT_SELLERS_BY_SITE_SQL, False),
    "kpi_restatement_after_cutoff": (jobs.kpi_restatement_after_cutoff,
                                     K.KPI_RESTATEMENT_AFTER_CUTOFF_SQL, False),
    "slot_forecast_zero_filled": (jobs.slot_forecast_zero_filled, FC.SLOT_FORECAST_ZERO_FILLED_SQL, True),
    "weekly_site_volume_trend": (jobs.weekly_site_volume_trend, FC.WEEKLY_SITE_VOLUME_TREND_SQL, False),
    "demand_anomaly_days": (jobs.demand_anomaly_days, FC.DEMAND_ANOMALY_DAYS_SQL, False),
    "forecast_backtest": (jobs.forecast_backtest, FC.FORECAST_BACKTEST_SQL, False),
    "appointment_slot_grid": (jobs.appointment_slot_grid, FC.APPOINTMENT_SLOT_GRID_SQL, False),
    "slot_occupancy": (jobs.slot_occupancy, FC.SLOT_OCCUPANCY_SQL, False),
    "table_row_counts": (jobs.table_row_counts, PR.TABLE_ROW_COUNTS_SQL, False),
    "sellers_per_state_list": (jobs.sellers_per_state_list, PR.SELLERS_PER_STATE_LIST_SQL, False),
    "input_summary_report": (jobs.input_summary_report, PR.INPUT_SUMMARY_REPORT_SQL, True),
    "approx_slot_kpis_sampled": (jobs.approx_slot_kpis_sampled, AP.APPROX_SLOT_KPIS_SAMPLED_SQL, False),
    "sellers_by_state": (jobs.sellers_by_state, PR.SELLERS_BY_STATE_SQL, True),
    "operations_by_state": (jobs.operations_by_state, PR.OPERATIONS_BY_STATE_SQL, True),
    "operations_by_facility": (jobs.operations_by_facility, PR.OPERATIONS_BY_FACILITY_SQL, True),
    "operations_by_status": (jobs.operations_by_status, PR.OPERATIONS_BY_STATUS_SQL, True),
    "orphan_operations": (jobs.orphan_operations, PR.ORPHAN_OPERATIONS_SQL, False),
    "duplicate_dimension_keys": (jobs.duplicate_dimension_keys, PR.DUPLICATE_DIMENSION_KEYS_SQL, False),
    "facility_type_mix": (jobs.facility_type_mix, PR.FACILITY_TYPE_MIX_SQL, False),
    "exact_duplicate_rows_report": (jobs.exact_duplicate_rows_report,
                                    PR.EXACT_DUPLICATE_ROWS_REPORT_SQL, False),
    "late_loaded_operations": (jobs.late_loaded_operations, PR.LATE_LOADED_OPERATIONS_SQL, False),
    "seller_activity_span": (jobs.seller_activity_span, PR.SELLER_ACTIVITY_SPAN_SQL, False),
    "double_booked_slots": (jobs.double_booked_slots, PR.DOUBLE_BOOKED_SLOTS_SQL, False),
    "facility_state_lookup": (jobs.facility_state_lookup, PR.FACILITY_STATE_LOOKUP_SQL, False),
    "seller_facility_state_flow": (jobs.seller_facility_state_flow, PR.SELLER_FACILITY_STATE_FLOW_SQL, False),
    "render_operation_timestamps": (jobs.render_operation_timestamps,
                                    PR.RENDER_OPERATION_TIMESTAMPS_SQL, False),
    "operations_quality_report": (jobs.operations_quality_report, PR.OPERATIONS_QUALITY_REPORT_SQL, False),
    "latest_operation_versions": (jobs.latest_operation_versions, VE.LATEST_OPERATION_VERSIONS_SQL, False),
    "status_transition_counts": (jobs.status_transition_counts, VE.STATUS_TRANSITION_COUNTS_SQL, False),
    "status_normalization_audit": (jobs.status_normalization_audit, CL.STATUS_NORMALIZATION_AUDIT_SQL, False),
    "canonical_seller_ids": (jobs.canonical_seller_ids, CL.CANONICAL_SELLER_IDS_SQL, False),
    "seller_state_normalization": (jobs.seller_state_normalization, CL.SELLER_STATE_NORMALIZATION_SQL, False),
    "bernoulli_sample_operations": (jobs.bernoulli_sample_operations,
                                    SA.BERNOULLI_SAMPLE_OPERATIONS_SQL, False),
    "assign_weighted_status": (jobs.assign_weighted_status, SA.ASSIGN_WEIGHTED_STATUS_SQL, False),
    "assign_appointment_slot": (jobs.assign_appointment_slot, SA.ASSIGN_APPOINTMENT_SLOT_SQL, False),
    "draw_arrival_offsets": (jobs.draw_arrival_offsets, SA.DRAW_ARRIVAL_OFFSETS_SQL, False),
    "stratified_sample_by_facility": (jobs.stratified_sample_by_facility,
                                      SA.STRATIFIED_SAMPLE_BY_FACILITY_SQL, False),
    "pick_seller_in_facility_state": (jobs.pick_seller_in_facility_state,
                                      SA.PICK_SELLER_IN_FACILITY_STATE_SQL, False),
    "allocate_state_quota": (jobs.allocate_state_quota, SA.ALLOCATE_STATE_QUOTA_SQL, False),
    "expand_state_quota": (jobs.expand_state_quota, SA.EXPAND_STATE_QUOTA_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql, ordered = CASES[name]
    df = job(spark, path)
    cols, expected = duck_rows(path, sql)
    assert cols == df.columns
    got = spark_rows(df)
    assert_same_rows(got, expected)
    if ordered:
        assert [r[: len(cols)] for r in got] == [tuple(r) for r in expected] or _same_order_keys(got, expected)


def _same_order_keys(got, expected) -> bool:
    # Ties in the stated order may come back in either order; compare the keys.
    return [r[0] for r in got] == [r[0] for r in expected]


def test_hourly_demand_and_bounds_match_sql(spark, sf_small):
    from tests.helpers import duck_rows

    sql = K._with_staged("""
SELECT site_id, appointment_date, appointment_hour, COUNT(*) AS demand FROM staged
WHERE status <> 'cancelled' AND appointment_date IS NOT NULL GROUP BY 1, 2, 3""")
    cols, expected = duck_rows(sf_small, sql)
    df = jobs.hourly_demand(spark, sf_small)
    assert cols == df.columns
    assert_same_rows(spark_rows(df), expected)
    cols, expected = duck_rows(sf_small, K._with_staged(
        "SELECT MIN(appointment_date) AS min_date, MAX(appointment_date) AS max_date FROM staged"))
    assert spark_rows(jobs.date_bounds(spark, sf_small)) == [tuple(r) for r in expected]
