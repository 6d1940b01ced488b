"""Scalar column expressions of the appointment model.

All take and return ``Column`` objects built from ``pyspark.sql.functions``; none
calls Python per row. Time columns are wall-clock values without a zone
(``timestamp_ntz``), and every expression here is independent of the session
time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockstat import constants as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str, pattern: str = C.TIMESTAMP_PATTERN) -> Column:
    """Wall-clock time from text in ``pattern``; text that is no such time is an error."""
    return F.to_timestamp_ntz(_col(text), F.lit(pattern))


def mask_arrival(status: Column | str, arrival: Column | str,
                 masked: Iterable[str] = C.MASKED_STATUSES) -> Column:
    """Drop the arrival of cancelled and scheduled rows; any other status keeps it."""
    return F.when(_col(status).isin(*masked), F.lit(None)).otherwise(_col(arrival))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", _col(end) - _col(start), F.expr("INTERVAL '1' MINUTE"))


def delay_minutes(status: Column | str, appointment: Column | str, arrival: Column | str,
                  arrived: Iterable[str] = C.ARRIVED_STATUSES) -> Column:
    """Signed lateness in whole minutes for arrived statuses; NULL for the rest."""
    return F.when(
        _col(status).isin(*arrived) & _col(arrival).isNotNull(),
        minutes_between(appointment, arrival),
    ).cast("long")


def on_time_flag(status: Column | str, arrival: Column | str, delay: Column | str,
                 tolerance: int = C.ON_TIME_TOLERANCE_MINUTES,
                 judged: Iterable[str] = C.ON_TIME_STATUSES) -> Column:
    """1 when a judged row is at most ``tolerance`` minutes late, else 0; NULL if not judged.

    A judged row (delivered or in progress, with an arrival) whose delay is
    unknown gets 0, and 'delayed' rows are never judged.
    """
    eligible = _col(status).isin(*judged) & _col(arrival).isNotNull()
    return (
        F.when(eligible & (_col(delay) <= tolerance), F.lit(1))
        .when(eligible, F.lit(0))
        .cast("long")
    )


def appointment_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts)).cast("long")


def appointment_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return _col(ts).cast("date")


def weekday_num(ts_or_date: Column | str) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(ts_or_date).cast("date")).cast("long")


def weekday_label(num: Column | str) -> Column:
    """Sortable English label '1-Sunday' .. '7-Saturday'; NULL stays NULL."""
    labels = F.array(*[F.lit(x) for x in C.WEEKDAY_LABELS])
    return F.try_element_at(labels, _col(num).cast("int"))


def minutes_to_hours(m: Column | str) -> Column:
    """Minutes as fractional hours, unrounded."""
    return _col(m) / F.lit(60.0)


def format_hmm(m: Column | str) -> Column:
    """Minutes rendered as H:MM with floored hours and no carry.

    NULL prints as 0:00, -5 as -1:55 and 119.6 as 1:60.
    """
    v = F.coalesce(_col(m).cast("double"), F.lit(0.0))
    h = F.floor(v / F.lit(60.0))
    mm = F.round(v - h * F.lit(60.0))
    return F.format_string("%d:%02d", h.cast("long"), mm.cast("long"))


def rate_to_pct(rate: Column | str) -> Column:
    """Rate as a percentage rounded half away from zero to two places."""
    return F.round(_col(rate) * F.lit(100.0), 2)


def demand_segment(n: Column | str, high: int = C.DEMAND_SEGMENT_HIGH,
                   medium: int = C.DEMAND_SEGMENT_MEDIUM) -> Column:
    """Load label of a KPI cell's count; thresholds are strict."""
    c = _col(n)
    return (
        F.when(c > high, F.lit("HIGH_DEMAND"))
        .when(c > medium, F.lit("MEDIUM_DEMAND"))
        .otherwise(F.lit("LOW_DEMAND"))
    )


def demand_level(mean: Column | str, critical: float = C.DEMAND_LEVEL_CRITICAL,
                 high: float = C.DEMAND_LEVEL_HIGH) -> Column:
    """Load label of a forecast slot's mean; thresholds are strict."""
    c = _col(mean)
    return (
        F.when(c > critical, F.lit("CRITICAL"))
        .when(c > high, F.lit("HIGH"))
        .otherwise(F.lit("NORMAL"))
    )


def padded_id(prefix: str, n: Column | str, width: int) -> Column:
    """Identifier such as INV0001; ``width`` is a minimum, so large numbers never collide."""
    return F.format_string(f"{prefix}%0{width}d", _col(n).cast("long"))


def format_timestamp(ts: Column | str, pattern: str | None = None) -> Column:
    """Wall-clock text; by default yyyy-MM-dd HH:mm:ss with any fraction dropped.

    The default casts the zone-less time to text, which never consults the
    session zone (``date_format`` shifts values inside daylight-saving gaps).
    Other patterns use ``date_format`` and should run with a UTC session zone.
    """
    if pattern is None or pattern == C.TIMESTAMP_PATTERN:
        return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)
    return F.date_format(_col(ts), pattern)


def map_lookup(key: Column | str, mapping: dict[str, str]) -> Column:
    """Recode a column through a small dictionary; unknown keys give NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(key))


def slot_timestamp(date: Column | str, slot: Column | str) -> Column:
    """A date combined with an 'HH:mm' slot, zero seconds."""
    return F.concat_ws(" ", _col(date).cast("string"), F.concat(_col(slot), F.lit(":00"))).cast(
        "timestamp_ntz"
    )


def add_minutes(ts: Column | str, n: Column | str) -> Column:
    """Shift a wall-clock time by a signed number of whole minutes."""
    return _col(ts) + F.make_dt_interval(mins=_col(n).cast("int"))


def slot_times() -> Column:
    """Array of the bookable 'HH:mm' slots, 08:00 to 16:00 every half hour."""
    minutes = F.sequence(
        F.lit(C.SLOT_FIRST_MINUTE),
        F.lit(C.SLOT_FIRST_MINUTE + C.SLOT_STEP_MINUTES * (C.SLOT_COUNT - 1)),
        F.lit(C.SLOT_STEP_MINUTES),
    )
    return F.transform(
        minutes, lambda m: F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), m % 60)
    )


def is_on_slot_grid(ts: Column | str) -> Column:
    """True when a time sits exactly on a bookable half-hour slot."""
    c = _col(ts)
    minute_of_day = F.hour(c) * 60 + F.minute(c)
    return (
        (minute_of_day >= C.SLOT_FIRST_MINUTE)
        & (minute_of_day <= C.SLOT_FIRST_MINUTE + C.SLOT_STEP_MINUTES * (C.SLOT_COUNT - 1))
        & ((minute_of_day - C.SLOT_FIRST_MINUTE) % C.SLOT_STEP_MINUTES == 0)
        & (F.extract(F.lit("SECOND"), c) == 0)
    )
