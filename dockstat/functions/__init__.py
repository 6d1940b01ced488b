"""Column expressions: scalar building blocks that run inside generated code."""

from dockstat.functions.expressions import (
    add_minutes,
    appointment_date,
    appointment_hour,
    delay_minutes,
    demand_level,
    demand_segment,
    format_hmm,
    format_timestamp,
    map_lookup,
    mask_arrival,
    minutes_to_hours,
    on_time_flag,
    padded_id,
    parse_timestamp,
    rate_to_pct,
    slot_timestamp,
    weekday_label,
    weekday_num,
)
