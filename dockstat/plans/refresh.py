"""The batch refresh: input tables to the staged view and the two stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators import forecast as FC
from dockstat.operators import kpis as K
from dockstat.operators.staging import stage_operations
from dockstat.operators.versions import table_versions, upsert_file_operations
from dockstat.plans.ingest import MERGED_TABLE, ingest_operation_files
from dockstat.plans.publish import publish_table, publish_view
from dockstat.schemas import APPOINTMENTS, FACILITIES, SELLERS
from dockstat.sources.tables import table_path

STAGED_VIEW = "staged_operations"
KPI_TABLE = "slot_kpis"
FORECAST_TABLE = "slot_forecast"


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a given step."""


def read_refresh_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs with declared types; a value that does not fit fails the read."""
    ops = spark.read.schema(APPOINTMENTS).parquet(table_path(input_dir, "inbound_operations"))
    fac = spark.read.schema(FACILITIES).parquet(table_path(input_dir, "facilities"))
    sel = spark.read.schema(SELLERS).parquet(table_path(input_dir, "sellers"))
    return ops, fac, sel


def _count_row(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("object_name"), "row_count"
    )


def refresh_inbound_marts(spark: SparkSession, input_dir: str, table_root: str | None = None,
                          stop_after: str | None = None) -> DataFrame:
    """Rebuild the staged view and replace both stored marts; returns their row counts.

    Each mart is computed from the inputs alone and swapped in atomically, so a
    rerun after any stop needs no cleanup and yields the same tables as one
    clean run. ``stop_after`` names a published object after which the run
    stops, for rehearsing recovery.
    """
    ops, fac, sel = read_refresh_inputs(spark, input_dir)
    staged = publish_view(stage_operations(ops, fac, sel), STAGED_VIEW)
    if stop_after == STAGED_VIEW:
        raise RefreshStopped(STAGED_VIEW)
    kpis = publish_table(spark, K.slot_kpis(staged), KPI_TABLE, table_root)
    if stop_after == KPI_TABLE:
        raise RefreshStopped(KPI_TABLE)
    forecast = publish_table(spark, FC.slot_forecast(staged), FORECAST_TABLE, table_root)
    if stop_after == FORECAST_TABLE:
        raise RefreshStopped(FORECAST_TABLE)
    parts = [
        _count_row(spark.table(STAGED_VIEW), STAGED_VIEW),
        _count_row(kpis, KPI_TABLE),
        _count_row(forecast, FORECAST_TABLE),
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_marts_from_uploads(spark: SparkSession, ops: DataFrame, lines: DataFrame, facilities: DataFrame,
                               sellers: DataFrame, table_root: str | None = None) -> DataFrame:
    """Merge uploaded lines into the operations and store both marts over the result.

    Stores, in this order, the valid and the quarantined lines, the merged
    operations, the KPI table and the forecast table; returns the KPI table.
    Everything is built from the rows and files now present and each table is
    switched to its new version as a whole, so corrections move an appointment
    out of its old cell, and a run after a stop needs no cleanup.
    """
    valid = ingest_operation_files(spark, lines, table_root)["valid"]
    merged = publish_table(spark, upsert_file_operations(table_versions(ops), valid), MERGED_TABLE, table_root)
    staged = stage_operations(merged, facilities, sellers)
    kpis = publish_table(spark, K.slot_kpis(staged), f"{KPI_TABLE}_with_uploads", table_root)
    publish_table(spark, FC.slot_forecast(staged), f"{FORECAST_TABLE}_with_uploads", table_root)
    return kpis


def compare_with(stored: DataFrame, expected: DataFrame, name: str) -> DataFrame:
    """One row: ``name``, the stored row count, and whether both hold the same multiset of rows.

    Rows of both sides are tagged +1 and -1 and grouped on every column (NULLs
    group together), so one shuffle decides equality with nothing collected.
    """
    cols = stored.columns
    tagged = stored.select(*cols, F.lit(1).alias("_side")).unionByName(
        expected.select(*cols, F.lit(-1).alias("_side"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_side").alias("_balance"),
        F.count(F.when(F.col("_side") == 1, 1)).alias("_stored"),
    )
    return per_row.agg(
        F.coalesce(F.sum("_stored"), F.lit(0)).cast("long").alias("row_count"),
        (F.count(F.when(F.col("_balance") != 0, 1)) == 0).alias("content_matches"),
    ).select(F.lit(name).alias("object_name"), "row_count", "content_matches")


def restart_refresh_after_stop(spark: SparkSession, input_dir: str, table_root: str | None = None,
                               stop_after: str = KPI_TABLE) -> DataFrame:
    """Stop a refresh after ``stop_after``, start it again, and check the stored marts.

    Returns per stored table its row count and whether it equals, as a multiset
    of rows, the result of one uninterrupted computation on the same inputs.
    """
    try:
        refresh_inbound_marts(spark, input_dir, table_root, stop_after=stop_after)
    except RefreshStopped:
        pass
    refresh_inbound_marts(spark, input_dir, table_root)
    ops, fac, sel = read_refresh_inputs(spark, input_dir)
    staged = stage_operations(ops, fac, sel)
    fresh = {KPI_TABLE: K.slot_kpis(staged), FORECAST_TABLE: FC.slot_forecast(staged)}
    rows = [compare_with(spark.table(name), expected, name) for name, expected in fresh.items()]
    return reduce(DataFrame.unionByName, rows)
