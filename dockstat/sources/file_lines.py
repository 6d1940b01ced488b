"""Parsing raw upload files of appointments, one table row per text line.

Each file's first line is its header, naming the six appointment columns in
that file's own order. Later lines are data lines unless blank or a repeat of
the header. Lines are split on commas outside double quotes, surrounding
quotes are removed and an empty field is NULL. A data line is valid with
exactly six fields, an inventory id, and times that are NULL or real calendar
times written exactly as yyyy-MM-dd HH:mm:ss; any other data line is
quarantined with the first reason it fails.

Parsing is per line with built-in string functions; the only shuffle joins
each line to its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.constants import OPERATION_CSV_HEADERS
from dockstat.operators.joins import attach

# A comma followed by an even number of double quotes up to the end of the line.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
FIELD_COUNT = len(OPERATION_CSV_HEADERS)

QUARANTINE_REASONS = ("field_count", "missing_inventory_id", "bad_appointment_ts", "bad_arrival_ts")


def clean_line(line: Column | str) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\uFEFF", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: split outside quotes, surrounding quotes removed, '' as NULL."""
    parts = F.split(text, FIELD_SEPARATOR, -1)
    return F.transform(
        parts,
        lambda f: F.nullif(F.regexp_replace(f, r'^"(.*)"$', "$1"), F.lit("")),
    )


def strict_time(text: Column) -> Column:
    """Zone-free time from text in exactly yyyy-MM-dd HH:mm:ss; NULL if not a real time."""
    return F.when(text.rlike(TIME_SHAPE), text.try_cast("timestamp_ntz"))


def _headers(lines: DataFrame) -> DataFrame:
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", clean_line("line").alias("_header")
    )
    names = F.transform(
        F.split(F.col("_header"), ","), lambda h: F.regexp_replace(F.trim(h), r'^"(.*)"$', "$1")
    )
    return first.select(
        "file_name",
        "_header",
        *[
            F.array_position(names, F.lit(h)).cast("int").alias(f"_i_{col}")
            for h, col in OPERATION_CSV_HEADERS.items()
        ],
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and the first failing reason (NULL if valid)."""
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", "received_at", clean_line("line").alias("_text")
    )
    joined = attach(data, _headers(lines), "file_name", "inner")
    data_lines = joined.where(
        ~F.col("_text").rlike(r"^\s*$") & (F.col("_text") != F.col("_header"))
    )
    fields = split_fields(F.col("_text"))
    parsed = data_lines.withColumn("_f", fields)
    values = {
        col: F.when(F.col(f"_i_{col}") > 0, F.try_element_at(F.col("_f"), F.col(f"_i_{col}")))
        for col in OPERATION_CSV_HEADERS.values()
    }
    appt_txt, arr_txt = values["appointment_ts"], values["arrival_ts"]
    appt, arr = strict_time(appt_txt), strict_time(arr_txt)
    reason = (
        F.when(F.size("_f") != FIELD_COUNT, F.lit("field_count"))
        .when(values["inventory_id"].isNull(), F.lit("missing_inventory_id"))
        .when(appt_txt.isNotNull() & appt.isNull(), F.lit("bad_appointment_ts"))
        .when(arr_txt.isNotNull() & arr.isNull(), F.lit("bad_arrival_ts"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        values["seller_id"].alias("seller_id"),
        values["facility_id"].alias("facility_id"),
        values["inventory_id"].alias("inventory_id"),
        appt.alias("appointment_ts"),
        arr.alias("arrival_ts"),
        values["status"].alias("status"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        reason.alias("reason"),
    )


def materialized_classification(lines: DataFrame) -> DataFrame:
    """``classify_lines`` written once to the shared checkpoint folder.

    Filtering the classified lines directly would let the optimizer push the
    validity test below the parse and repeat the quote-aware split for every
    field it reads; materializing first parses each line exactly once.
    """
    from dockstat.session import checkpoint_root

    checkpoint_root(lines.sparkSession)
    return classify_lines(lines).checkpoint(eager=True)


def valid_rows(classified: DataFrame) -> DataFrame:
    """Valid rows of already classified lines."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "seller_id", "facility_id", "inventory_id", "appointment_ts",
        "arrival_ts", "status", "received_at",
    )


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Quarantined lines of already classified lines, with their first failing reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def valid_operation_lines(lines: DataFrame) -> DataFrame:
    """Typed appointment rows of every valid data line, keyed by file and line number."""
    return valid_rows(materialized_classification(lines))


def quarantined_operation_lines(lines: DataFrame) -> DataFrame:
    """Every data line that fails validation, with its text and first failing reason."""
    return quarantined_rows(materialized_classification(lines))
