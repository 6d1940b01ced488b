"""Fixed vocabularies and thresholds of the appointment model."""

from __future__ import annotations

# Last-status values a record may carry.
STATUSES = ("delivered", "in_progress", "cancelled", "delayed", "scheduled")

# Statuses whose arrival is dropped during staging.
MASKED_STATUSES = ("cancelled", "scheduled")

# Statuses that mean the truck arrived; these get a signed delay.
ARRIVED_STATUSES = ("delivered", "in_progress", "delayed")

# Statuses that can be judged on time ('delayed' deliberately has no flag).
ON_TIME_STATUSES = ("delivered", "in_progress")

# Facility types kept by the facility lookup.
ACCEPTED_FACILITY_TYPES = ("warehouse", "receiving_center")

# Sortable weekday labels, indexed by Spark's dayofweek (Sunday = 1).
WEEKDAY_LABELS = (
    "1-Sunday",
    "2-Monday",
    "3-Tuesday",
    "4-Wednesday",
    "5-Thursday",
    "6-Friday",
    "7-Saturday",
)

# Minutes of lateness still counted as on time (inclusive).
ON_TIME_TOLERANCE_MINUTES = 15

# KPI cell load labels: strictly above HIGH is high demand, above MEDIUM medium.
DEMAND_SEGMENT_HIGH = 6
DEMAND_SEGMENT_MEDIUM = 4

# Forecast slot labels: strictly above CRITICAL is critical, above HIGH high.
DEMAND_LEVEL_CRITICAL = 8
DEMAND_LEVEL_HIGH = 5

# Bookable half-hour slots: 08:00, 08:30, ... 16:00.
SLOT_FIRST_MINUTE = 8 * 60
SLOT_STEP_MINUTES = 30
SLOT_COUNT = 17

# Calendar of the appointment simulator: 19 days, weekends included.
SIM_CALENDAR_START = "2024-01-15"
SIM_CALENDAR_DAYS = 19

# Seed mixed into every repeatable random draw.
DEFAULT_SEED = 42

# Wall-clock text format of the upload files.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Headers of the upload files mapped to the engine's column names.
OPERATION_CSV_HEADERS = {
    "CUS_CUST_ID": "seller_id",
    "WAREHOUSE_ID": "facility_id",
    "INVENTORY_ID": "inventory_id",
    "MIN_APPOINTMENT_DATETIME_TZ": "appointment_ts",
    "MIN_ARRIVAL_DATETIME_TZ": "arrival_ts",
    "LAST_INB_STATUS": "status",
}
FACILITY_CSV_HEADERS = {
    "SHP_FACILITY_ID": "facility_id",
    "SHP_FACILITY_TYPE": "facility_type",
    "SHP_SITE_ID": "site_id",
}
SELLER_CSV_HEADERS = {
    "CUS_CUST_ID": "seller_id",
    "ADD_STATE_NAME_SHP": "seller_state",
}
