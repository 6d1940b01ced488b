"""Versions of one appointment: re-sent records, latest versions and status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order among versions loaded at the same instant; greater wins,
# text compares by code point and NULL ranks lowest.
VERSION_ORDER = ("loaded_at", "status", "arrival_ts", "appointment_ts", "seller_id", "facility_id")


def latest_operation_versions(ops: DataFrame) -> DataFrame:
    """One row per inventory id: its latest loaded version.

    Rows are dealt out by inventory id before they are aggregated: the maximum of
    a struct with text needs sorted rows, and so one sort after the shuffle does.
    """
    best = ops.repartition("inventory_id").groupBy("inventory_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("_v"))
    return best.select(
        F.col("_v.seller_id").alias("seller_id"),
        F.col("_v.facility_id").alias("facility_id"),
        "inventory_id",
        F.col("_v.appointment_ts").alias("appointment_ts"),
        F.col("_v.arrival_ts").alias("arrival_ts"),
        F.col("_v.status").alias("status"),
        F.col("_v.loaded_at").alias("loaded_at"),
    )


def status_transition_counts(ops: DataFrame) -> DataFrame:
    """How statuses change between successive loaded versions of the same appointment.

    Copies count once; versions are ordered by load time, then status with
    NULL first. NULL is a status value of its own. Rows are hash-partitioned by
    inventory id once; both the de-duplication and the per-inventory window
    reuse that partitioning, so the table is shuffled a single time.
    """
    distinct_rows = ops.repartition("inventory_id").distinct()
    w = Window.partitionBy("inventory_id").orderBy(
        F.asc("loaded_at"), F.asc_nulls_first("status")
    )
    pairs = distinct_rows.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_r"),
    ).where(F.col("_r") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def appointment_history(ops: DataFrame) -> DataFrame:
    """The values each appointment had, from when until when.

    Rows loaded at the same instant count once, by the rule of the latest
    version. A reload that changes nothing extends the period before it. The last
    period of an appointment has no end. One shuffle by inventory id serves all steps.
    """
    values = ["seller_id", "facility_id", "appointment_ts", "arrival_ts", "status"]
    versions = ops.repartition("inventory_id").groupBy("inventory_id", "loaded_at").agg(
        F.max(F.struct(*VERSION_ORDER[1:])).alias("_v"))
    w = Window.partitionBy("inventory_id").orderBy("loaded_at")
    changes = versions.withColumn("_before", F.lag("_v").over(w)).where(~F.col("_v").eqNullSafe(F.col("_before")))
    return changes.select(
        "inventory_id", *[F.col(f"_v.{c}").alias(c) for c in values], F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"))


def table_versions(ops: DataFrame) -> DataFrame:
    """Operation rows as versions: version time loaded_at, source 'table'."""
    return ops.select(
        "inventory_id", "seller_id", "facility_id", "appointment_ts", "arrival_ts", "status",
        F.col("loaded_at").alias("version_ts"), F.lit("table").alias("source"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
    )


def file_versions(valid_lines: DataFrame) -> DataFrame:
    """Valid upload lines as versions: version time received_at, source 'file'."""
    return valid_lines.select(
        "inventory_id", "seller_id", "facility_id", "appointment_ts", "arrival_ts", "status",
        F.col("received_at").alias("version_ts"), F.lit("file").alias("source"),
        "file_name", "line_no",
    )


def version_rank() -> Column:
    """What versions of an appointment are compared by, from oldest to newest.

    Later version time wins; at equal time a file beats the table, a later file
    name then a greater line number beats another file, and table rows fall
    back to the status / arrival / appointment / seller / facility order.
    """
    return F.struct(
        F.col("version_ts"),
        (F.col("source") == "file").alias("_is_file"),
        "file_name",
        "line_no",
        "status",
        "arrival_ts",
        "appointment_ts",
        "seller_id",
        "facility_id",
        F.col("source"),
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per inventory id holding its winning version.

    As with the latest versions, rows are shuffled first and then sorted once.
    """
    best = versions.repartition("inventory_id").groupBy("inventory_id").agg(F.max(version_rank()).alias("_v"))
    return best.select(
        "inventory_id",
        F.col("_v.seller_id").alias("seller_id"),
        F.col("_v.facility_id").alias("facility_id"),
        F.col("_v.appointment_ts").alias("appointment_ts"),
        F.col("_v.arrival_ts").alias("arrival_ts"),
        F.col("_v.status").alias("status"),
        F.col("_v.version_ts").alias("version_ts"),
        F.col("_v.source").alias("source"),
    )


def upsert_file_operations(base_versions: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Merge valid upload lines into operation versions by inventory id, newest winning.

    ``base_versions`` is either ``table_versions(ops)`` or an earlier merge
    result, so re-applying the same files changes nothing.
    """
    base = base_versions
    if "file_name" not in base.columns:
        base = base.select(
            *base.columns,
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("long").alias("line_no"),
        )
    return merge_versions(base.unionByName(file_versions(valid_lines)))


def audit_upload_changes(ops: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """What was known of each uploaded appointment just before its line, and what the line changed.

    The version before a line may come from the table or from another line.
    """
    values = ["seller_id", "facility_id", "appointment_ts", "arrival_ts", "status"]
    earlier = F.lag(F.struct("version_ts", *values)).over(Window.partitionBy("inventory_id").orderBy(version_rank()))
    versions = table_versions(ops).unionByName(file_versions(valid_lines)).withColumn("_before", earlier)
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in values])
    return versions.where("source = 'file'").select(
        "file_name", "line_no", "inventory_id", F.col("_before.version_ts").alias("known_since"),
        F.col("_before.status").alias("status_before"), F.col("_before.appointment_ts").alias("appointment_before"),
        F.col("_before.arrival_ts").alias("arrival_before"),
        F.when(F.col("_before").isNotNull(), changed).alias("changed_columns"))


# DuckDB statements of the version results, used by the tests.
LATEST_OPERATION_VERSIONS_SQL = """
SELECT seller_id, facility_id, inventory_id, appointment_ts, arrival_ts, status, loaded_at
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY inventory_id
        ORDER BY loaded_at DESC NULLS LAST, status DESC NULLS LAST, arrival_ts DESC NULLS LAST,
                 appointment_ts DESC NULLS LAST, seller_id DESC NULLS LAST, facility_id DESC NULLS LAST
    ) AS r
    FROM inbound_operations
) WHERE r = 1
"""

APPOINTMENT_HISTORY_SQL = """
WITH v AS (
    SELECT * FROM inbound_operations
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY inventory_id, loaded_at
        ORDER BY status DESC NULLS LAST, arrival_ts DESC NULLS LAST, appointment_ts DESC NULLS LAST,
                 seller_id DESC NULLS LAST, facility_id DESC NULLS LAST) = 1
),
c AS (
    SELECT *, row(seller_id, facility_id, appointment_ts, arrival_ts, status) AS own FROM v
    WINDOW w AS (PARTITION BY inventory_id ORDER BY loaded_at)
    QUALIFY LAG(own) OVER w IS DISTINCT FROM own OR ROW_NUMBER() OVER w = 1
)
SELECT inventory_id, seller_id, facility_id, appointment_ts, arrival_ts, status, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY inventory_id ORDER BY loaded_at) AS valid_to
FROM c
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM inbound_operations),
s AS (
    SELECT LAG(status) OVER w AS from_status, status AS to_status, ROW_NUMBER() OVER w AS r
    FROM d WINDOW w AS (PARTITION BY inventory_id ORDER BY loaded_at, status NULLS FIRST)
)
SELECT from_status, to_status, COUNT(*) AS transitions FROM s WHERE r > 1 GROUP BY 1, 2
"""
