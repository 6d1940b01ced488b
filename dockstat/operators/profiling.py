"""Load profiling: table sizes, frequency tables, key checks and data-quality rules.

These answer the post-load questions -- how many rows arrived, how they
spread over states, facilities and statuses, and which rows would distort the
marts -- as distributed aggregations over the whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat import constants as C
from dockstat.functions import expressions as X
from dockstat.operators.joins import attach
from dockstat.operators.ordering import with_global_position


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, copies and rows with NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def order_by_key(counts: DataFrame, key: str) -> DataFrame:
    """A frequency table sorted by its key (code-point order for text)."""
    return counts.orderBy(F.asc(key))


def order_by_frequency(counts: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """A frequency table sorted by descending count, ties by key."""
    return counts.orderBy(F.desc(count_col), F.asc(key))


def sellers_by_state(sellers: DataFrame) -> DataFrame:
    """Seller rows per non-NULL state as written, ordered by state."""
    return (
        sellers.where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(F.count(F.lit(1)).alias("sellers"))
        .transform(order_by_key, "seller_state")
    )


def match_sellers(ops: DataFrame, sellers: DataFrame) -> DataFrame:
    """Inner join on exact seller id; operations of unknown sellers drop out."""
    return attach(ops, sellers.select("seller_id", "seller_state"), "seller_id", "inner")


def operations_by_state(ops: DataFrame, sellers: DataFrame) -> DataFrame:
    """Operations per non-NULL seller state, counting only known sellers; ordered by state."""
    return (
        match_sellers(ops.select("seller_id"), sellers)
        .where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(F.count(F.lit(1)).alias("operations"))
        .transform(order_by_key, "seller_state")
    )


def operations_by_facility(ops: DataFrame) -> DataFrame:
    """Operation rows per non-NULL facility id as written, ordered by id."""
    return (
        ops.where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("operations"))
        .transform(order_by_key, "facility_id")
    )


def operations_by_status(ops: DataFrame) -> DataFrame:
    """Operation rows per non-NULL status as written, most frequent first, ties by status."""
    return (
        ops.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("operations"))
        .transform(order_by_frequency, "status", "operations")
    )


def members_by_group(df: DataFrame, group: str, member: str, list_name: str,
                     size_name: str) -> DataFrame:
    """Sorted list of ``member`` values per non-NULL ``group`` value, repeats kept.

    The list is the result itself, so each group's list is built in one row;
    partial lists are merged after a map-side combine.
    """
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.sort_array(F.collect_list(member)).alias(list_name))
        .withColumn(size_name, F.size(list_name).cast("long"))
    )


def sellers_per_state_list(sellers: DataFrame) -> DataFrame:
    """Seller ids of each state, sorted, with an id repeated as often as its rows."""
    return members_by_group(sellers, "seller_state", "seller_id", "seller_ids", "sellers")


def input_summary_report(ops: DataFrame, facilities: DataFrame, sellers: DataFrame) -> DataFrame:
    """Table sizes and the four frequency tables stacked into one numbered report."""
    sections = [
        table_row_counts(
            {"inbound_operations": ops, "facilities": facilities, "sellers": sellers}
        ).select(
            F.lit(1).alias("_s"), F.col("table_name").alias("item"), F.col("row_count").alias("count"),
            F.lit(0).cast("long").alias("_k1"),
            F.when(F.col("table_name") == "inbound_operations", 1)
            .when(F.col("table_name") == "facilities", 2)
            .otherwise(3).cast("string").alias("_k2"),
        ),
        sellers_by_state(sellers).select(
            F.lit(2).alias("_s"), F.col("seller_state").alias("item"), F.col("sellers").alias("count"),
            F.lit(0).cast("long").alias("_k1"), F.col("seller_state").alias("_k2"),
        ),
        operations_by_state(ops, sellers).select(
            F.lit(3).alias("_s"), F.col("seller_state").alias("item"),
            F.col("operations").alias("count"), F.lit(0).cast("long").alias("_k1"),
            F.col("seller_state").alias("_k2"),
        ),
        operations_by_facility(ops).select(
            F.lit(4).alias("_s"), F.col("facility_id").alias("item"),
            F.col("operations").alias("count"), F.lit(0).cast("long").alias("_k1"),
            F.col("facility_id").alias("_k2"),
        ),
        operations_by_status(ops).select(
            F.lit(5).alias("_s"), F.col("status").alias("item"), F.col("operations").alias("count"),
            (-F.col("operations")).alias("_k1"), F.col("status").alias("_k2"),
        ),
    ]
    names = F.element_at(
        F.array(*[F.lit(n) for n in ("table_rows", "sellers_by_state", "operations_by_state",
                                       "operations_by_facility", "operations_by_status")]),
        F.col("_s"),
    )
    stacked = reduce(DataFrame.unionByName, sections).withColumn("section", names)
    numbered = with_global_position(stacked, ["_s", "_k1", "_k2"], "position")
    return numbered.select(
        F.col("position").cast("long").alias("position"), "section", "item",
        F.col("count").cast("long").alias("count"),
    ).orderBy("position")


def _key_presence(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def orphan_operations(ops: DataFrame, sellers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Operation rows whose non-NULL seller or facility id has no lookup row."""
    j = attach(ops, _key_presence(sellers, "seller_id", "_s_ok"), "seller_id", "left")
    j = attach(j, _key_presence(facilities, "facility_id", "_f_ok"), "facility_id", "left")
    s_orphan = F.col("seller_id").isNotNull() & F.col("_s_ok").isNull()
    f_orphan = F.col("facility_id").isNotNull() & F.col("_f_ok").isNull()
    missing = (
        F.when(s_orphan & f_orphan, F.lit("both"))
        .when(s_orphan, F.lit("seller"))
        .when(f_orphan, F.lit("facility"))
    )
    return j.select("inventory_id", "seller_id", "facility_id", "loaded_at",
                    missing.alias("missing")).where(F.col("missing").isNotNull())


def duplicate_dimension_keys(sellers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Lookup keys on two or more rows, with how many distinct full rows they carry."""

    def dupes(df: DataFrame, name: str, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.struct(*df.columns)).alias("variant_count"),
            )
            .where(F.col("row_count") >= 2)
            .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "row_count",
                    "variant_count")
        )

    return dupes(sellers, "sellers", "seller_id").unionByName(
        dupes(facilities, "facilities", "facility_id")
    )


def facility_type_mix(ops: DataFrame, facilities: DataFrame) -> DataFrame:
    """Operations per stored facility type (no type filter), flagging accepted types."""
    j = attach(ops.select("facility_id"), facilities.select("facility_id", "facility_type"),
               "facility_id", "left")
    return j.groupBy("facility_type").agg(F.count(F.lit(1)).alias("operations")).select(
        "facility_type",
        F.coalesce(F.col("facility_type").isin(*C.ACCEPTED_FACILITY_TYPES), F.lit(False)).alias(
            "accepted"
        ),
        "operations",
    )


QUALITY_RULES = (
    "null_seller_id",
    "unknown_seller_id",
    "null_facility_id",
    "unknown_facility_id",
    "rejected_facility_type",
    "null_status",
    "unknown_status",
    "null_appointment",
    "off_slot_appointment",
    "missing_arrival",
    "repeated_inventory_id",
)


def operations_quality_report(ops: DataFrame, facilities: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rows failing each validation rule, checked independently; always all eleven rules.

    Repeated ids are counted on their own column alone; the other rules need no
    shuffle of the rows.
    """
    fac_state = facilities.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.max(F.coalesce(F.col("facility_type").isin(*C.ACCEPTED_FACILITY_TYPES), F.lit(False)))
        .alias("_accepted")
    )
    j = attach(ops, _key_presence(sellers, "seller_id", "_s_ok"), "seller_id", "left")
    j = attach(j, fac_state, "facility_id", "left")
    repeated = ops.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(
        F.coalesce(F.sum("n"), F.lit(0)))
    s, f, st, a = (F.col("seller_id"), F.col("facility_id"), F.col("status"), F.col("appointment_ts"))
    flags = {
        "null_seller_id": s.isNull(),
        "unknown_seller_id": s.isNotNull() & F.col("_s_ok").isNull(),
        "null_facility_id": f.isNull(),
        "unknown_facility_id": f.isNotNull() & F.col("_accepted").isNull(),
        "rejected_facility_type": F.col("_accepted") == F.lit(False),
        "null_status": st.isNull(),
        "unknown_status": st.isNotNull() & ~st.isin(*C.STATUSES),
        "null_appointment": a.isNull(),
        "off_slot_appointment": a.isNotNull() & ~X.is_on_slot_grid(a),
        "missing_arrival": st.isin(*C.ARRIVED_STATUSES) & F.col("arrival_ts").isNull(),
    }
    agg = j.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(failed, 1)).alias(r) for r, failed in flags.items()],
    ).withColumn("repeated_inventory_id", repeated.scalar())
    stack = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return agg.selectExpr(
        f"stack({len(QUALITY_RULES)}, {stack}) AS (rule, failing_rows)", "total_rows"
    ).select("rule", F.col("failing_rows").cast("long"), F.col("total_rows").cast("long"))


def exact_duplicate_rows_report(ops: DataFrame) -> DataFrame:
    """Sets of identical rows (NULL equal to NULL, text compared exactly) with two or more copies."""
    cols = ops.columns
    return ops.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_loaded_operations(ops: DataFrame, lag_days: int = 7) -> DataFrame:
    """Rows loaded more than ``lag_days`` after their booked time, with whole days late."""
    a, l = F.col("appointment_ts"), F.col("loaded_at")
    late = a.isNotNull() & (l > a + F.make_dt_interval(days=F.lit(lag_days)))
    days = F.call_function("div", l - a, F.expr("INTERVAL '1' DAY")).cast("long")
    return ops.where(late).select(
        "inventory_id", "seller_id", "facility_id", "appointment_ts", "loaded_at",
        days.alias("days_late"),
    )


def seller_activity_span(ops: DataFrame) -> DataFrame:
    """First and last booking, active days and rows per seller id as written."""
    return ops.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("appointment_ts").alias("first_appointment"),
        F.max("appointment_ts").alias("last_appointment"),
        F.count_distinct(X.appointment_date("appointment_ts")).alias("active_days"),
    )


def double_booked_slots(ops: DataFrame) -> DataFrame:
    """Seller, facility and exact time held by two or more distinct appointments."""
    keys = ["seller_id", "facility_id", "appointment_ts"]
    kept = ops.where(reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys]))
    return (
        kept.groupBy(*keys)
        .agg(F.count_distinct("inventory_id").alias("appointments"))
        .where(F.col("appointments") >= 2)
    )


def facility_state_lookup(ops: DataFrame, facility_states: DataFrame) -> DataFrame:
    """Each operation with its facility's state (NULL when unknown); no row added or lost."""
    fs = facility_states.select("facility_id", F.col("state_name").alias("facility_state"))
    return attach(ops.select("inventory_id", "facility_id"), fs, "facility_id", "left").select(
        "inventory_id", "facility_id", "facility_state"
    )


def seller_facility_state_flow(ops: DataFrame, sellers: DataFrame,
                               facility_states: DataFrame) -> DataFrame:
    """Operations by seller state and facility state, flagging same-state flow."""
    j = attach(ops.select("seller_id", "facility_id"), sellers.select("seller_id", "seller_state"),
               "seller_id", "left")
    fs = facility_states.select("facility_id", F.col("state_name").alias("facility_state"))
    j = attach(j, fs, "facility_id", "left")
    same = F.when(
        F.col("seller_state").isNotNull() & F.col("facility_state").isNotNull(),
        F.col("seller_state") == F.col("facility_state"),
    )
    return j.groupBy("seller_state", "facility_state").agg(
        F.count(F.lit(1)).alias("operations")
    ).select("seller_state", "facility_state", same.alias("same_state"), "operations")


def render_operation_timestamps(ops: DataFrame) -> DataFrame:
    """Operation times as yyyy-MM-dd HH:mm:ss text, the same under any session zone."""
    return ops.select(
        "inventory_id",
        X.format_timestamp("appointment_ts").alias("appointment_text"),
        X.format_timestamp("arrival_ts").alias("arrival_text"),
        X.format_timestamp("loaded_at").alias("loaded_text"),
    )


# DuckDB statements of the profiling results, used by the tests.
TABLE_ROW_COUNTS_SQL = """
SELECT 'inbound_operations' AS table_name, COUNT(*) AS row_count FROM inbound_operations
UNION ALL SELECT 'facilities', COUNT(*) FROM facilities
UNION ALL SELECT 'sellers', COUNT(*) FROM sellers
"""

SELLERS_BY_STATE_SQL = """
SELECT seller_state, COUNT(*) AS sellers FROM sellers WHERE seller_state IS NOT NULL
GROUP BY seller_state ORDER BY seller_state
"""

OPERATIONS_BY_STATE_SQL = """
SELECT s.seller_state, COUNT(*) AS operations
FROM inbound_operations o JOIN sellers s ON o.seller_id = s.seller_id
WHERE s.seller_state IS NOT NULL GROUP BY s.seller_state ORDER BY s.seller_state
"""

OPERATIONS_BY_FACILITY_SQL = """
SELECT facility_id, COUNT(*) AS operations FROM inbound_operations WHERE facility_id IS NOT NULL
GROUP BY facility_id ORDER BY facility_id
"""

OPERATIONS_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS operations FROM inbound_operations WHERE status IS NOT NULL
GROUP BY status ORDER BY operations DESC, status
"""

ORPHAN_OPERATIONS_SQL = """
WITH f AS (
    SELECT inventory_id, seller_id, facility_id, loaded_at,
           seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) AS so,
           facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities) AS fo
    FROM inbound_operations
)
SELECT inventory_id, seller_id, facility_id, loaded_at,
       CASE WHEN so AND fo THEN 'both' WHEN so THEN 'seller' ELSE 'facility' END AS missing
FROM f WHERE so OR fo
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'sellers' AS table_name, seller_id AS key_value, COUNT(*) AS row_count,
       COUNT(DISTINCT (seller_id, seller_state)) AS variant_count
FROM sellers GROUP BY seller_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'facilities', facility_id, COUNT(*), COUNT(DISTINCT (facility_id, facility_type, site_id))
FROM facilities GROUP BY facility_id HAVING COUNT(*) >= 2
"""

FACILITY_TYPE_MIX_SQL = """
SELECT f.facility_type, COALESCE(f.facility_type IN ('warehouse', 'receiving_center'), false) AS accepted,
       COUNT(*) AS operations
FROM inbound_operations o LEFT JOIN facilities f ON o.facility_id = f.facility_id
GROUP BY f.facility_type
"""

EXACT_DUPLICATE_ROWS_REPORT_SQL = """
SELECT seller_id, facility_id, inventory_id, appointment_ts, arrival_ts, status, loaded_at,
       COUNT(*) AS copies
FROM inbound_operations GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_LOADED_OPERATIONS_SQL = """
SELECT inventory_id, seller_id, facility_id, appointment_ts, loaded_at,
       CAST(floor(epoch(loaded_at - appointment_ts) / 86400) AS BIGINT) AS days_late
FROM inbound_operations
WHERE appointment_ts IS NOT NULL AND loaded_at > appointment_ts + INTERVAL 7 DAY
"""

SELLER_ACTIVITY_SPAN_SQL = """
SELECT seller_id, COUNT(*) AS rows, MIN(appointment_ts) AS first_appointment,
       MAX(appointment_ts) AS last_appointment,
       COUNT(DISTINCT CAST(appointment_ts AS DATE)) AS active_days
FROM inbound_operations WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

DOUBLE_BOOKED_SLOTS_SQL = """
SELECT seller_id, facility_id, appointment_ts, COUNT(DISTINCT inventory_id) AS appointments
FROM inbound_operations
WHERE seller_id IS NOT NULL AND facility_id IS NOT NULL AND appointment_ts IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT inventory_id) >= 2
"""

FACILITY_STATE_LOOKUP_SQL = """
SELECT o.inventory_id, o.facility_id, fs.state_name AS facility_state
FROM inbound_operations o LEFT JOIN facility_states fs ON o.facility_id = fs.facility_id
"""

SELLER_FACILITY_STATE_FLOW_SQL = """
SELECT s.seller_state, fs.state_name AS facility_state,
       CASE WHEN s.seller_state IS NOT NULL AND fs.state_name IS NOT NULL
            THEN s.seller_state = fs.state_name END AS same_state,
       COUNT(*) AS operations
FROM inbound_operations o
LEFT JOIN sellers s ON o.seller_id = s.seller_id
LEFT JOIN facility_states fs ON o.facility_id = fs.facility_id
GROUP BY 1, 2
"""

RENDER_OPERATION_TIMESTAMPS_SQL = """
SELECT inventory_id, strftime(appointment_ts, '%Y-%m-%d %H:%M:%S') AS appointment_text,
       strftime(arrival_ts, '%Y-%m-%d %H:%M:%S') AS arrival_text,
       strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS loaded_text
FROM inbound_operations
"""

OPERATIONS_QUALITY_REPORT_SQL = """
WITH fac AS (
    SELECT facility_id, bool_or(COALESCE(facility_type IN ('warehouse', 'receiving_center'), false)) AS ok
    FROM facilities GROUP BY facility_id
), inv AS (SELECT inventory_id, COUNT(*) AS n FROM inbound_operations GROUP BY inventory_id),
o AS (
    SELECT o.*, s.seller_id IS NOT NULL AS s_known, fac.ok, inv.n
    FROM inbound_operations o
    LEFT JOIN (SELECT DISTINCT seller_id FROM sellers) s ON o.seller_id = s.seller_id
    LEFT JOIN fac ON o.facility_id = fac.facility_id
    LEFT JOIN inv ON o.inventory_id = inv.inventory_id
), c AS (
    SELECT COUNT(*) AS total_rows,
      COUNT(*) FILTER (WHERE seller_id IS NULL) AS null_seller_id,
      COUNT(*) FILTER (WHERE seller_id IS NOT NULL AND NOT s_known) AS unknown_seller_id,
      COUNT(*) FILTER (WHERE facility_id IS NULL) AS null_facility_id,
      COUNT(*) FILTER (WHERE facility_id IS NOT NULL AND ok IS NULL) AS unknown_facility_id,
      COUNT(*) FILTER (WHERE ok = false) AS rejected_facility_type,
      COUNT(*) FILTER (WHERE status IS NULL) AS null_status,
      COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
                       ('delivered', 'in_progress', 'cancelled', 'delayed', 'scheduled')) AS unknown_status,
      COUNT(*) FILTER (WHERE appointment_ts IS NULL) AS null_appointment,
      COUNT(*) FILTER (WHERE appointment_ts IS NOT NULL AND NOT (
          extract(second FROM appointment_ts) = 0 AND extract(microsecond FROM appointment_ts) = 0
          AND hour(appointment_ts) * 60 + minute(appointment_ts) BETWEEN 480 AND 960
          AND (hour(appointment_ts) * 60 + minute(appointment_ts) - 480) % 30 = 0)) AS off_slot_appointment,
      COUNT(*) FILTER (WHERE status IN ('delivered', 'in_progress', 'delayed') AND arrival_ts IS NULL)
          AS missing_arrival,
      COUNT(*) FILTER (WHERE n > 1) AS repeated_inventory_id
    FROM o
)
SELECT rule, failing_rows, total_rows FROM c
UNPIVOT (failing_rows FOR rule IN (null_seller_id, unknown_seller_id, null_facility_id,
    unknown_facility_id, rejected_facility_type, null_status, unknown_status, null_appointment,
    off_slot_appointment, missing_arrival, repeated_inventory_id))
"""

SELLERS_PER_STATE_LIST_SQL = """
SELECT seller_state, list(seller_id ORDER BY seller_id) AS seller_ids, COUNT(*) AS sellers
FROM sellers WHERE seller_state IS NOT NULL GROUP BY seller_state
"""

INPUT_SUMMARY_REPORT_SQL = f"""
WITH parts AS (
    SELECT 1 AS s, table_name AS item, row_count AS count,
           CASE table_name WHEN 'inbound_operations' THEN 1 WHEN 'facilities' THEN 2 ELSE 3 END AS k1,
           '' AS k2
    FROM ({TABLE_ROW_COUNTS_SQL})
    UNION ALL SELECT 2, seller_state, sellers, 0, seller_state FROM ({SELLERS_BY_STATE_SQL})
    UNION ALL SELECT 3, seller_state, operations, 0, seller_state FROM ({OPERATIONS_BY_STATE_SQL})
    UNION ALL SELECT 4, facility_id, operations, 0, facility_id FROM ({OPERATIONS_BY_FACILITY_SQL})
    UNION ALL SELECT 5, status, operations, -operations, status FROM ({OPERATIONS_BY_STATUS_SQL})
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s, k1, k2) AS BIGINT) AS position,
       ['table_rows', 'sellers_by_state', 'operations_by_state', 'operations_by_facility',
        'operations_by_status'][s] AS section,
       item, CAST(count AS BIGINT) AS count
FROM parts ORDER BY position
"""
