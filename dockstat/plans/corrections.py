"""Carry corrections of the lookups into stored KPIs without computing them anew.

A changed lookup row matters only to the appointments that refer to it. Their
sums under the old lookups are taken off the stored cells and their sums under
the new ones are added, so the work follows the size of the correction. Only the
appointment dates of cells that change are rewritten. Stored cells carry additive
sums, and removed, added and repeated lookup rows all count as changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators import cleaning as CL
from dockstat.operators import kpis as K
from dockstat.operators.staging import filter_arrived, filter_facility_types, stage_operations
from dockstat.plans.publish import publish_partitions, publish_table, table_exists
from dockstat.schemas import APPOINTMENT_COLUMNS, CELL_KEYS
from dockstat.session import checkpoint_root

DATE = "appointment_date"


@dataclass(frozen=True)
class Lookups:
    facilities: DataFrame
    sellers: DataFrame


def corrected_sellers(sellers: DataFrame, category_weights: DataFrame) -> DataFrame:
    """One row per exact seller id with its smallest canonical state, if it has one."""
    names = CL.seller_state_normalization(sellers, category_weights).select("raw_state", "canonical_state")
    known = sellers.join(names, F.col("seller_state").eqNullSafe(F.col("raw_state")), "left")
    return known.groupBy("seller_id").agg(F.min("canonical_state").alias("seller_state"))


def corrected_facilities(facilities: DataFrame) -> DataFrame:
    """One row per exact facility id of an accepted type, with its smallest site."""
    first = F.min(F.struct(F.col("site_id").isNull(), "site_id", "facility_type"))
    return filter_facility_types(facilities).groupBy("facility_id").agg(first.alias("f")).select(
        "facility_id", "f.facility_type", "f.site_id")


def content_by_key(lookup: DataFrame, key: str) -> DataFrame:
    """``key`` and ``content``, a value that tells the key's rows apart from other rows, copies counted."""
    row = F.xxhash64(*sorted(lookup.columns))
    return lookup.groupBy(key).agg(
        F.struct(F.count(F.lit(1)), F.sum(F.shiftright(row, 20)), F.bit_xor(row)).alias("content"))


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two versions of a lookup."""
    after = content_by_key(new, key).toDF("_key", "_content")
    both = content_by_key(old, key).join(after, F.col(key) == F.col("_key"), "full")
    return both.where(~F.col("content").eqNullSafe(F.col("_content"))).select(F.coalesce(key, "_key").alias(key))


def changed_sums(ops: DataFrame, old: Lookups, new: Lookups) -> DataFrame:
    """What a correction of the lookups adds to each KPI cell's sums; unchanged cells are left out."""
    sellers = changed_keys(old.sellers, new.sellers, "seller_id").withColumn("_s", F.lit(True))
    facilities = changed_keys(filter_facility_types(old.facilities), filter_facility_types(new.facilities),
                              "facility_id").withColumn("_f", F.lit(True))
    touched = ops.select(*APPOINTMENT_COLUMNS).join(sellers, "seller_id", "left").join(
        facilities, "facility_id", "left").where("_s OR _f").drop("_s", "_f")

    def sums(lookups: Lookups, sign: int) -> DataFrame:
        cells = K.kpi_partials(filter_arrived(stage_operations(touched, lookups.facilities, lookups.sellers)))
        return cells.select(*CELL_KEYS, *[(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in K.PARTIAL_COLUMNS])

    differs = " OR ".join(f"{c} != 0" for c in K.PARTIAL_COLUMNS)
    return K.merge_kpi_partials(sums(new, 1).unionByName(sums(old, -1))).where(differs)


def store_kpis(spark: SparkSession, ops: DataFrame, lookups: Lookups, table: str) -> None:
    """Compute the KPI table in full and store it by appointment date, replacing a table of that name."""
    staged = stage_operations(ops.select(*APPOINTMENT_COLUMNS), lookups.facilities, lookups.sellers)
    cells = K.finalize_slot_kpis(K.kpi_partials(filter_arrived(staged)), keep_partials=True)
    if table_exists(spark, table):
        spark.sql(f"DROP TABLE `{table}`")  # the catalog entry; files of stored versions stay
    publish_partitions(spark, cells, table, DATE)


def _same_cell(left: str, right: str) -> Column:
    same = F.lit(True)
    for key in CELL_KEYS:
        same &= F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return same


def apply_corrections(spark: SparkSession, ops: DataFrame, old: Lookups, new: Lookups, table: str) -> DataFrame:
    """Bring the stored KPI ``table`` from the ``old`` lookups to the ``new`` ones.

    Returns the cells whose count, mean delay or on-time rate changed, with counts
    (0 where a cell is absent) and rates before and after.
    """
    checkpoint_root(spark)
    change = changed_sums(ops, old, new).checkpoint()
    dates = [r[0] for r in change.select(DATE).distinct().collect()]  # at most one per calendar day
    known = [d for d in dates if d is not None]
    wanted = F.col(DATE).isin(*known) if known else F.lit(False)
    if len(known) < len(dates):
        wanted |= F.col(DATE).isNull()
    before = spark.table(table).where(wanted).checkpoint()
    sums = before.select(*CELL_KEYS, *K.PARTIAL_COLUMNS).unionByName(change)
    after = K.finalize_slot_kpis(
        K.merge_kpi_partials(sums).where("total_appointments > 0"), keep_partials=True).checkpoint()
    if dates:
        publish_partitions(spark, after, table, DATE)
    report = change.alias("c").join(before.alias("b"), _same_cell("c", "b"), "left").join(
        after.alias("a"), _same_cell("c", "a"), "left")
    total = [F.coalesce(f"{side}.total_appointments", F.lit(0)) for side in "ba"]
    differs = total[0] != total[1]
    for name in ("avg_delay_minutes", "on_time_rate"):
        differs |= ~F.col(f"b.{name}").eqNullSafe(F.col(f"a.{name}"))
    return report.where(differs).select(
        *[F.col(f"c.{key}") for key in CELL_KEYS], total[0].alias("total_before"), total[1].alias("total_after"),
        F.col("b.on_time_rate").alias("rate_before"), F.col("a.on_time_rate").alias("rate_after"))


def apply_lookup_corrections(spark: SparkSession, ops: DataFrame, facilities: DataFrame, sellers: DataFrame,
                             category_weights: DataFrame, table: str = "slot_kpis_corrected") -> DataFrame:
    """Store the KPIs, correct seller states and facilities, and update only what that changes.

    The corrected lookups are stored as ``<table>_sellers`` and ``<table>_facilities``.
    """
    given = Lookups(facilities, sellers)
    store_kpis(spark, ops, given, table)
    corrected = Lookups(publish_table(spark, corrected_facilities(facilities), f"{table}_facilities"),
                        publish_table(spark, corrected_sellers(sellers, category_weights), f"{table}_sellers"))
    return apply_corrections(spark, ops, given, corrected, table)
