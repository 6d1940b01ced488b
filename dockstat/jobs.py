"""Ready-to-run jobs, one per result, each taking ``(spark, input_dir)``.

``input_dir`` holds one Parquet dataset per input table (``inbound_operations``,
``facilities``, ``sellers``, ``facility_states``, ``category_weights``,
``offset_rules``, ``site_capacities``, ``operation_file_lines``). Each job reads
what it needs with the declared schemas and returns a lazy DataFrame; jobs that publish tables or
keep state write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockstat import schemas as SC
from dockstat.operators import adjusted as AD
from dockstat.operators import approx as AP
from dockstat.operators import capacity as CA
from dockstat.operators import cleaning as CL
from dockstat.operators import dated_forecast as DF
from dockstat.operators import delay_summaries as DP
from dockstat.operators import forecast as FC
from dockstat.operators import kpis as K
from dockstat.operators import models as ML
from dockstat.operators import overdue as OV
from dockstat.operators import profiling as PR
from dockstat.operators import sampling as SA
from dockstat.operators import shifts as SH
from dockstat.operators import spellings as SP
from dockstat.operators import versions as VE
from dockstat.operators.staging import stage_operations as _stage
from dockstat.plans import corrections as CO
from dockstat.plans import exchange as EX
from dockstat.plans import incremental as INC
from dockstat.plans import ingest as IN
from dockstat.plans import refresh as R
from dockstat.plans.publish import publish_partitions
from dockstat.plans.publish import publish_table
from dockstat.plans.state import state_folder
from dockstat.session import checkpoint_root
from dockstat.sources import file_lines as FL
from dockstat.sources.tables import InputTables
from dockstat.streaming import alerts as AL
from dockstat.streaming import jobs as STR

# First and last date that the reports over a whole period cover.
QUARTER = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def staged_from(tables: InputTables) -> DataFrame:
    """Staged operations from loaded input tables."""
    return _stage(tables.operations, tables.facilities, tables.sellers)


def _staged(spark: SparkSession, input_dir: str) -> DataFrame:
    return staged_from(InputTables(spark, input_dir))


def stage_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned, enriched appointment rows (the staged view)."""
    return _staged(spark, input_dir)


def slot_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the slot KPI table, store it as table ``slot_kpis`` (replacing it) and read it back.
    """
    return publish_table(spark, K.slot_kpis(_staged(spark, input_dir)), "slot_kpis")


def slot_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the slot forecast, store it as table ``slot_forecast`` and return it in slot order.
    """
    stored = publish_table(spark, FC.slot_forecast(_staged(spark, input_dir)), "slot_forecast")
    return FC.order_forecast(stored)


def refresh_inbound_marts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Batch refresh of the staged view and both marts; returns each object's row count."""
    return R.refresh_inbound_marts(spark, input_dir)


def restart_refresh_after_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh stopped after the KPI table, rerun, and checked against one clean run."""
    return R.restart_refresh_after_stop(spark, input_dir)


def daily_site_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily punctuality per site, rolled up from row level."""
    return K.daily_site_kpis(_staged(spark, input_dir))


def seller_state_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Punctuality per seller state over the whole period."""
    return K.seller_state_kpis(_staged(spark, input_dir))


def seller_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Punctuality and volume per seller."""
    return K.seller_kpis(_staged(spark, input_dir))


def top_late_sellers_per_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ``k`` sellers with the highest mean delay at each site, given enough delays there."""
    return K.top_late_sellers_per_site(_staged(spark, input_dir))


def weekday_hour_load_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals and mean delay per site, weekday and hour: the load heat map."""
    return K.weekday_hour_load_profile(_staged(spark, input_dir))


def rolling_7day_on_time_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trailing ``days``-day on-time rate per site for each date with arrivals."""
    return K.rolling_7day_on_time_rate(_staged(spark, input_dir))


def cancellation_rate_by_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of rows with a status whose status is exactly 'cancelled', per site."""
    return K.cancellation_rate_by_site(_staged(spark, input_dir))


def arrival_delay_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per site and signed-delay bucket."""
    return K.arrival_delay_histogram(_staged(spark, input_dir))


def peak_hour_by_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Busiest appointment hour of each site by arrivals; ties go to the earlier hour."""
    return K.peak_hour_by_site(_staged(spark, input_dir))


def kpi_rollup_site_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals and on-time rates per (site, state), per site and overall in one pass."""
    return K.kpi_rollup_site_state(_staged(spark, input_dir))


def delay_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows whose signed delay exceeds ``limit_minutes`` in either direction."""
    return K.delay_outliers(_staged(spark, input_dir))


def on_time_rate_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """On-time rate per site with a Wilson score interval at confidence ``z``."""
    return K.on_time_rate_intervals(_staged(spark, input_dir))


def exact_delay_quantiles_by_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest-rank quantiles of signed delay per site, exactly: the smallest delay v with at least
    ceil(q x n) delays <= v. A hot site costs no more than a quiet one with the same spread of
    delays.
    """
    return K.exact_delay_quantiles_by_site(_staged(spark, input_dir))


def approx_delay_percentiles_by_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate delay percentiles per site, each a delay present in the site's rows, with rank
    error at most ``rank_error`` x n.
    """
    return K.approx_delay_percentiles_by_site(_staged(spark, input_dir))


def exact_distinct_sellers_by_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct seller ids (exact text) booking at each site."""
    return K.exact_distinct_sellers_by_site(_staged(spark, input_dir))


def approx_distinct_sellers_by_site(spark: SparkSession, input_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct sellers per site, relative error about ``rsd``."""
    return K.approx_distinct_sellers_by_site(_staged(spark, input_dir))


def slot_forecast_zero_filled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slot forecast that counts dates without demand as zero."""
    return FC.slot_forecast_zero_filled(_staged(spark, input_dir))


def recent_slot_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slot forecast from the last four weeks of the quarter only."""
    return FC.recent_slot_forecast(_staged(spark, input_dir), QUARTER[1])


def forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Error of the seasonal-mean forecast on dates from ``cutoff`` on, per site."""
    return FC.forecast_backtest(_staged(spark, input_dir))


def demand_anomaly_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Site-days whose demand lies more than ``threshold`` standard deviations from the site's mean
    for that weekday (over its dates with demand).
    """
    return FC.demand_anomaly_days(_staged(spark, input_dir))


def weekly_site_volume_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Booked demand per site and week, with the change from the previous week."""
    return FC.weekly_site_volume_trend(_staged(spark, input_dir))


def appointment_slot_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every bookable half-hour slot for each accepted site and each date in range."""
    t = InputTables(spark, input_dir)
    return FC.appointment_slot_grid(t.operations, t.facilities)


# --- profiling -------------------------------------------------------------


def table_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row count of each named table, copies and rows with NULLs included."""
    t = InputTables(spark, input_dir)
    return PR.table_row_counts(
        {"inbound_operations": t.operations, "facilities": t.facilities, "sellers": t.sellers}
    )


def sellers_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seller rows per non-NULL state as written, ordered by state."""
    return PR.sellers_by_state(InputTables(spark, input_dir).sellers)


def operations_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operations per non-NULL seller state, counting only known sellers; ordered by state."""
    t = InputTables(spark, input_dir)
    return PR.operations_by_state(t.operations, t.sellers)


def operations_by_facility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operation rows per non-NULL facility id as written, ordered by id."""
    return PR.operations_by_facility(InputTables(spark, input_dir).operations)


def operations_by_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operation rows per non-NULL status as written, most frequent first, ties by status."""
    return PR.operations_by_status(InputTables(spark, input_dir).operations)


def sellers_per_state_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seller ids of each state, sorted, with an id repeated as often as its rows."""
    return PR.sellers_per_state_list(InputTables(spark, input_dir).sellers)


def input_summary_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Table sizes and the four frequency tables stacked into one numbered report."""
    t = InputTables(spark, input_dir)
    return PR.input_summary_report(t.operations, t.facilities, t.sellers)


def orphan_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operation rows whose non-NULL seller or facility id has no lookup row."""
    t = InputTables(spark, input_dir)
    return PR.orphan_operations(t.operations, t.sellers, t.facilities)


def duplicate_dimension_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lookup keys on two or more rows, with how many distinct full rows they carry."""
    t = InputTables(spark, input_dir)
    return PR.duplicate_dimension_keys(t.sellers, t.facilities)


def facility_type_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operations per stored facility type (no type filter), flagging accepted types."""
    t = InputTables(spark, input_dir)
    return PR.facility_type_mix(t.operations, t.facilities)


def operations_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows failing each validation rule, checked independently; always all eleven rules."""
    t = InputTables(spark, input_dir)
    return PR.operations_quality_report(t.operations, t.facilities, t.sellers)


def exact_duplicate_rows_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sets of identical rows (NULL equal to NULL, text compared exactly) with two or more copies.
    """
    return PR.exact_duplicate_rows_report(InputTables(spark, input_dir).operations)


def late_loaded_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows loaded more than ``lag_days`` after their booked time, with whole days late."""
    return PR.late_loaded_operations(InputTables(spark, input_dir).operations)


def seller_activity_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """First and last booking, active days and rows per seller id as written."""
    return PR.seller_activity_span(InputTables(spark, input_dir).operations)


def double_booked_slots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seller, facility and exact time held by two or more distinct appointments."""
    return PR.double_booked_slots(InputTables(spark, input_dir).operations)


def facility_state_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each operation with its facility's state (NULL when unknown); no row added or lost."""
    t = InputTables(spark, input_dir)
    return PR.facility_state_lookup(t.operations, t.facility_states)


def seller_facility_state_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operations by seller state and facility state, flagging same-state flow."""
    t = InputTables(spark, input_dir)
    return PR.seller_facility_state_flow(t.operations, t.sellers, t.facility_states)


def render_operation_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operation times as yyyy-MM-dd HH:mm:ss text, the same under any session zone."""
    return PR.render_operation_timestamps(InputTables(spark, input_dir).operations)


# --- versions and cleaning -------------------------------------------------


def latest_operation_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per inventory id: its latest loaded version."""
    return VE.latest_operation_versions(InputTables(spark, input_dir).operations)


def status_transition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """How statuses change between successive loaded versions of the same appointment."""
    return VE.status_transition_counts(InputTables(spark, input_dir).operations)


def canonical_seller_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct raw seller id spelling with its canonical form and row count."""
    return CL.canonical_seller_ids(InputTables(spark, input_dir).operations)


def status_normalization_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw status spelling (NULL included), its canonical status and row count."""
    return CL.status_normalization_audit(InputTables(spark, input_dir).operations)


def seller_state_normalization(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct raw state spelling (NULL included) mapped to its canonical name."""
    t = InputTables(spark, input_dir)
    return CL.seller_state_normalization(t.sellers, t.category_weights)


def slot_kpis_cleaned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slot KPIs over cleaned inputs: same columns and rules as the slot KPI table."""
    t = InputTables(spark, input_dir)
    return CL.slot_kpis_cleaned(t.operations, t.facilities, t.sellers, t.category_weights)


# --- allocation, sampling and approximation --------------------------------


def allocate_state_quota(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seller-state quotas of the distinct seller count."""
    t = InputTables(spark, input_dir)
    return SA.allocate_state_quota(t.category_weights, t.sellers)


def expand_state_quota(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seller-state quotas expanded to numbered rows."""
    t = InputTables(spark, input_dir)
    return SA.expand_state_quota(t.category_weights, t.sellers)


def assign_weighted_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """A repeatable status per distinct appointment, drawn with the status shares."""
    t = InputTables(spark, input_dir)
    return SA.assign_weighted_status(t.operations, t.category_weights)


def pick_seller_in_facility_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """A repeatable seller from the facility's state for each (appointment, facility)."""
    t = InputTables(spark, input_dir)
    return SA.pick_seller_in_facility_state(t.operations, t.facility_states, t.sellers)


def assign_appointment_slot(spark: SparkSession, input_dir: str) -> DataFrame:
    """A repeatable booking date and slot for each distinct appointment."""
    return SA.assign_appointment_slot(InputTables(spark, input_dir).operations)


def draw_arrival_offsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """A repeatable arrival per operation row from its status's offset mixture."""
    t = InputTables(spark, input_dir)
    return SA.draw_arrival_offsets(t.operations, t.offset_rules)


def bernoulli_sample_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """A repeatable sample of appointments keeping every row of each sampled one."""
    return SA.bernoulli_sample_operations(InputTables(spark, input_dir).operations)


def stratified_sample_by_facility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Up to ``per_facility`` repeatable appointments per facility id."""
    return SA.stratified_sample_by_facility(InputTables(spark, input_dir).operations)


def approx_heavy_sellers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all operation rows, estimated by sketch."""
    return AP.approx_heavy_sellers(InputTables(spark, input_dir).operations)


def approx_slot_kpis_sampled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrivals and on-time rate per site estimated from a repeatable appointment sample."""
    t = InputTables(spark, input_dir)
    return AP.approx_slot_kpis_sampled(t.operations, t.facilities, t.sellers)


# --- files, exchange and publishing ----------------------------------------


def ingest_operation_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse upload lines; store valid rows and quarantined lines; return the valid rows."""
    return IN.ingest_operation_files(spark, InputTables(spark, input_dir).file_lines)["valid"]


def quarantine_operation_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse upload lines; store both outcomes; return the quarantined lines with reasons."""
    return IN.ingest_operation_files(spark, InputTables(spark, input_dir).file_lines)["quarantined"]


def upsert_file_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge valid upload lines into the operations by inventory id and store the result."""
    t = InputTables(spark, input_dir)
    return IN.upsert_operation_files(spark, t.operations, t.file_lines)


def export_kpis_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the slot KPI table as CSV under the shared folder and read it back typed."""
    kpis = K.slot_kpis(_staged(spark, input_dir))
    return EX.export_kpis_csv(spark, kpis, f"{checkpoint_root(spark)}/dockstat/exports")


def partitioned_kpi_publish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish slot KPIs into a date-partitioned table; report cells per date written."""
    kpis = K.slot_kpis(_staged(spark, input_dir))
    return publish_partitions(spark, kpis, "slot_kpis_by_date", "appointment_date")


# --- incremental and streaming ---------------------------------------------


def incremental_slot_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slot KPIs kept current batch by batch (one load date each); resumes where it stopped."""
    t = InputTables(spark, input_dir)
    state_dir = state_folder(spark, "incremental_slot_kpis", input_dir, INC.STATE_FORMAT)
    return INC.run_incremental_slot_kpis(spark, t.operations, t.facilities, t.sellers, state_dir)


def streaming_slot_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slot KPIs maintained over the operations read as a file stream, restartable."""
    t = InputTables(spark, input_dir)
    stream = STR.read_table_stream(spark, f"{input_dir}/inbound_operations.parquet", SC.OPERATIONS)
    work = state_folder(spark, "streaming_slot_kpis", input_dir)
    return STR.streaming_slot_kpis(spark, stream, t.facilities, t.sellers, work)


def streaming_hourly_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-cancelled demand per site, date and hour over the operations stream, restartable."""
    t = InputTables(spark, input_dir)
    stream = STR.read_table_stream(spark, f"{input_dir}/inbound_operations.parquet", SC.OPERATIONS)
    work = state_folder(spark, "streaming_hourly_demand", input_dir)
    return STR.streaming_hourly_demand(spark, stream, t.facilities, t.sellers, work)


def streaming_file_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upload files ingested exactly once as they arrive; returns every valid row so far."""
    stream = STR.read_table_stream(spark, f"{input_dir}/operation_file_lines.parquet", SC.FILE_LINES)
    work = state_folder(spark, "streaming_file_ingest", input_dir)
    return STR.streaming_file_ingest(spark, stream, work)


# --- learned models ---------------------------------------------------------


def _model_dir(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/dockstat/models"


def learned_demand_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Slot demand learned from history before the cutoff; the fitted model is saved."""
    return ML.learned_demand_forecast(_staged(spark, input_dir), _model_dir(spark))


def on_time_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """On-time probability per judged appointment after the cutoff; the model is saved."""
    return ML.on_time_classifier(_staged(spark, input_dir), _model_dir(spark))


def seller_punctuality_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Four punctuality profiles of sellers by iterative clustering."""
    return ML.seller_punctuality_clusters(_staged(spark, input_dir))


def kpi_restatement_after_cutoff(spark: SparkSession, input_dir: str) -> DataFrame:
    """KPI cells that change when rows loaded after the reporting cutoff are included."""
    t = InputTables(spark, input_dir)
    return K.kpi_restatement_after_cutoff(t.operations, t.facilities, t.sellers)


def seed_input_tables(spark: SparkSession, seed_dir: str) -> DataFrame:
    """Load seed CSV files (original headers) from ``seed_dir`` into stored typed tables;
    returns the loaded operations."""
    return EX.seed_input_tables(spark, seed_dir)["inbound_operations"]


def slot_occupancy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of bookable slots per site and date holding at least one demand booking."""
    t = InputTables(spark, input_dir)
    return FC.slot_occupancy(staged_from(t), t.operations, t.facilities)


def hourly_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-cancelled appointments with a date, counted per site, date and hour."""
    from dockstat.operators.staging import filter_demand_rows

    return FC.hourly_demand(filter_demand_rows(_staged(spark, input_dir)))


def date_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Earliest and latest appointment date over all staged rows; always one row."""
    return FC.date_bounds(_staged(spark, input_dir))


def seller_on_time_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly on-time rate per seller with the change from the seller's previous week."""
    return K.seller_on_time_trend(_staged(spark, input_dir))


def on_time_change_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """How each site's punctuality and volume moved the overall on-time rate from February to March."""
    return K.on_time_change_drivers(_staged(spark, input_dir))


def appointment_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store which values every appointment had, from when until when; returns the stored table."""
    return publish_table(spark, VE.appointment_history(InputTables(spark, input_dir).operations), "appointment_history")


def site_capacity_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Site-days with more bookings in some half hour than the docks can take."""
    t = InputTables(spark, input_dir)
    return CA.site_capacity_alerts(staged_from(t), t.site_capacities)


def forecast_resource_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expected demand per site, weekday and hour beside the docks' hourly capacity."""
    t = InputTables(spark, input_dir)
    return CA.forecast_resource_plan(staged_from(t), t.site_capacities)


def reschedule_overbooked_slots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bookings replanned within their day so that no slot exceeds its site's dock capacity."""
    t = InputTables(spark, input_dir)
    return CA.reschedule_overbooked_slots(t.operations, t.facilities, t.site_capacities)


def refresh_marts_from_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """KPI and forecast tables over operations merged with uploaded lines; returns the KPIs."""
    t = InputTables(spark, input_dir)
    return R.refresh_marts_from_uploads(spark, t.operations, t.file_lines, t.facilities, t.sellers)


def apply_lookup_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stored slot KPIs brought up to date with corrected lookups; returns the cells that changed."""
    t = InputTables(spark, input_dir)
    return CO.apply_lookup_corrections(spark, t.operations, t.facilities, t.sellers, t.category_weights)


def peak_overdue_appointments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Largest number of late deliveries that each site waited for at once, per date."""
    t = InputTables(spark, input_dir)
    return OV.peak_overdue_appointments(t.operations, t.facilities)


def audit_upload_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every uploaded appointment line beside what was known before it."""
    t = InputTables(spark, input_dir)
    return VE.audit_upload_changes(t.operations, FL.valid_operation_lines(t.file_lines))


def delay_percentiles_by_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median and 90th percentile of delays for every run of whole weeks of the quarter, from daily summaries."""
    summaries = publish_table(spark, DP.daily_delay_summaries(_staged(spark, input_dir)), "daily_delay_summaries")
    return DP.delay_percentiles(summaries, DP.weekly_periods(spark, *QUARTER))


def demand_shift_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stretches of the quarter over which each site's demand kept its level."""
    return SH.demand_shift_dates(_staged(spark, input_dir), *QUARTER)


def adjusted_seller_punctuality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each seller's on-time rate as it would be at average sites and hours."""
    return AD.adjusted_seller_punctuality(_staged(spark, input_dir))


def seller_id_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Known sellers that unmatched seller ids of bookings most likely stand for."""
    t = InputTables(spark, input_dir)
    return SP.seller_id_suggestions(t.operations, t.sellers)


def dated_demand_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Demand of the quarter's last 14 dates by hour, site and in total, learned from the dates before."""
    first, last = QUARTER
    return DF.dated_demand_forecast(_staged(spark, input_dir), first, last - dt.timedelta(days=14))


def missing_arrival_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Appointments whose delivery had not arrived a day after its booked time, restartable."""
    stream = STR.read_table_stream(spark, f"{input_dir}/inbound_operations.parquet", SC.OPERATIONS)
    return AL.missing_arrival_alerts(spark, stream, state_folder(spark, "missing_arrival_alerts", input_dir))
