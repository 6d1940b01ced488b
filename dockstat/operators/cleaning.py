"""Cleaning dirty feeds: canonical seller ids, statuses, state names and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat import constants as C
from dockstat.functions import text as TX
from dockstat.operators import kpis as K
from dockstat.operators.joins import attach
from dockstat.operators.staging import stage_operations
from dockstat.operators.versions import latest_operation_versions


def canonical_seller_ids(ops: DataFrame) -> DataFrame:
    """Each distinct raw seller id spelling with its canonical form and row count."""
    return (
        ops.where(F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("raw_seller_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_seller_id", TX.canonical_seller_id("raw_seller_id").alias("seller_id"), "rows")
    )


def status_normalization_audit(ops: DataFrame) -> DataFrame:
    """Every raw status spelling (NULL included), its canonical status and row count."""
    return (
        ops.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_status",
            TX.canonical_status("raw_status").alias("canonical_status"),
            F.coalesce(F.col("raw_status").isin(*C.STATUSES), F.lit(False)).alias("is_canonical"),
            "rows",
        )
    )


def canonical_states(category_weights: DataFrame) -> DataFrame:
    """Canonical state names with their comparison key."""
    return (
        category_weights.where(F.col("family") == "seller_state")
        .select(F.col("category").alias("canonical_state"))
        .distinct()
        .withColumn("_key", TX.comparable_name("canonical_state"))
    )


def seller_state_normalization(sellers: DataFrame, category_weights: DataFrame) -> DataFrame:
    """Each distinct raw state spelling (NULL included) mapped to its canonical name."""
    raw = (
        sellers.groupBy(F.col("seller_state").alias("raw_state"))
        .agg(F.count(F.lit(1)).alias("sellers"))
        .withColumn("_key", TX.comparable_name("raw_state"))
    )
    mapped = attach(raw, canonical_states(category_weights), "_key", "left")
    return mapped.select("raw_state", "canonical_state", "sellers")


def clean_operations(ops: DataFrame) -> DataFrame:
    """Latest version per appointment with canonical seller id, facility id and status."""
    latest = latest_operation_versions(ops)
    return latest.select(
        TX.canonical_seller_id("seller_id").alias("seller_id"),
        F.upper(TX.strip_space("facility_id")).alias("facility_id"),
        "inventory_id",
        "appointment_ts",
        "arrival_ts",
        TX.canonical_status("status").alias("status"),
    )


def clean_sellers(sellers: DataFrame, category_weights: DataFrame) -> DataFrame:
    """One row per canonical seller id with its smallest canonical state (NULL if none)."""
    keyed = sellers.select(
        TX.canonical_seller_id("seller_id").alias("seller_id"),
        TX.comparable_name("seller_state").alias("_key"),
    ).where(F.col("seller_id").isNotNull())
    mapped = attach(keyed, canonical_states(category_weights), "_key", "left")
    return mapped.groupBy("seller_id").agg(F.min("canonical_state").alias("seller_state"))


def clean_facilities(facilities: DataFrame) -> DataFrame:
    """One accepted facility row per id, keeping the smallest non-NULL site."""
    typed = facilities.select(
        "facility_id", F.lower(TX.strip_space("facility_type")).alias("facility_type"), "site_id"
    ).where(F.col("facility_type").isin(*C.ACCEPTED_FACILITY_TYPES))
    best = typed.groupBy("facility_id").agg(
        F.min(F.struct(F.col("site_id").isNull().alias("_n"), "site_id", "facility_type")).alias("_b")
    )
    return best.select("facility_id", F.col("_b.facility_type").alias("facility_type"),
                       F.col("_b.site_id").alias("site_id"))


def slot_kpis_cleaned(ops: DataFrame, facilities: DataFrame, sellers: DataFrame,
                      category_weights: DataFrame) -> DataFrame:
    """Slot KPIs over cleaned inputs: same columns and rules as the slot KPI table."""
    staged = stage_operations(
        clean_operations(ops), clean_facilities(facilities), clean_sellers(sellers, category_weights),
    )
    return K.slot_kpis(staged)


# DuckDB statements of the cleaning results, used by the tests.
STATUS_NORMALIZATION_AUDIT_SQL = """
SELECT status AS raw_status,
       CASE WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) IN
                 ('delivered', 'in_progress', 'cancelled', 'delayed', 'scheduled')
            THEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) END AS canonical_status,
       COALESCE(status IN ('delivered', 'in_progress', 'cancelled', 'delayed', 'scheduled'), false)
           AS is_canonical,
       COUNT(*) AS rows
FROM inbound_operations GROUP BY status
"""

CANONICAL_SELLER_IDS_SQL = """
WITH r AS (SELECT seller_id AS raw_seller_id, COUNT(*) AS rows,
                  upper(regexp_replace(seller_id, '^\\s+|\\s+$', '', 'g')) AS s
           FROM inbound_operations WHERE seller_id IS NOT NULL GROUP BY seller_id),
n AS (SELECT *, CASE WHEN regexp_matches(s, '^S[0-9]+$')
                     THEN CASE WHEN ltrim(substr(s, 2), '0') = '' THEN '0'
                               ELSE ltrim(substr(s, 2), '0') END END AS num FROM r)
SELECT raw_seller_id,
       CASE WHEN num IS NOT NULL THEN 'S' || CASE WHEN length(num) < 3 THEN lpad(num, 3, '0') ELSE num END
       END AS seller_id,
       rows
FROM n
"""

_STATE_KEY = "lower(regexp_replace(regexp_replace(strip_accents(nfc_normalize({0})), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

SELLER_STATE_NORMALIZATION_SQL = f"""
WITH canon AS (SELECT DISTINCT category AS canonical_state, {_STATE_KEY.format('category')} AS k
               FROM category_weights WHERE family = 'seller_state'),
raw AS (SELECT seller_state AS raw_state, COUNT(*) AS sellers, {_STATE_KEY.format('seller_state')} AS k
        FROM sellers GROUP BY seller_state)
SELECT raw.raw_state, canon.canonical_state, raw.sellers FROM raw LEFT JOIN canon ON raw.k = canon.k
"""
