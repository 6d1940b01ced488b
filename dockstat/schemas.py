"""Declared schemas of the input and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, L, D, DBL, I = (
    T.StringType(),
    T.TimestampNTZType(),
    T.LongType(),
    T.DateType(),
    T.DoubleType(),
    T.IntegerType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPOINTMENT_COLUMNS = (
    "seller_id",
    "facility_id",
    "inventory_id",
    "appointment_ts",
    "arrival_ts",
    "status",
)

OPERATIONS = _struct(
    ("seller_id", S),
    ("facility_id", S),
    ("inventory_id", S),
    ("appointment_ts", TS),
    ("arrival_ts", TS),
    ("status", S),
    ("loaded_at", TS),
)
APPOINTMENTS = _struct(*[(f.name, f.dataType) for f in OPERATIONS.fields[:6]])
FACILITIES = _struct(("facility_id", S), ("facility_type", S), ("site_id", S))
SELLERS = _struct(("seller_id", S), ("seller_state", S))
FACILITY_STATES = _struct(("facility_id", S), ("state_name", S))
CATEGORY_WEIGHTS = _struct(("family", S), ("category", S), ("position", I), ("weight", DBL))
OFFSET_RULES = _struct(
    ("status", S), ("band", I), ("share", DBL), ("lo_minutes", I), ("hi_minutes", I)
)
SITE_CAPACITIES = _struct(("site_id", S), ("slot_capacity", L))
FILE_LINES = _struct(("file_name", S), ("line_no", L), ("line", S), ("received_at", TS))

INPUT_SCHEMAS = {
    "inbound_operations": OPERATIONS,
    "facilities": FACILITIES,
    "sellers": SELLERS,
    "facility_states": FACILITY_STATES,
    "category_weights": CATEGORY_WEIGHTS,
    "offset_rules": OFFSET_RULES,
    "operation_file_lines": FILE_LINES,
    "site_capacities": SITE_CAPACITIES,
}

CELL_KEYS = ("site_id", "seller_state", "appointment_hour", "weekday_label", "appointment_date")

SLOT_KPIS = _struct(
    ("site_id", S),
    ("seller_state", S),
    ("appointment_hour", L),
    ("weekday_label", S),
    ("appointment_date", D),
    ("total_appointments", L),
    ("avg_delay_minutes", DBL),
    ("avg_delay_hours", DBL),
    ("on_time_rate", DBL),
    ("demand_segment", S),
    ("avg_delay_hmm", S),
    ("on_time_pct", DBL),
)

SLOT_FORECAST = _struct(
    ("site_id", S),
    ("appointment_hour", L),
    ("weekday_num", L),
    ("weekday_label", S),
    ("forecasted_demand", DBL),
    ("demand_level", S),
)

INGESTED_OPERATIONS = _struct(
    ("file_name", S),
    ("line_no", L),
    *[(f.name, f.dataType) for f in APPOINTMENTS.fields],
    ("received_at", TS),
)
