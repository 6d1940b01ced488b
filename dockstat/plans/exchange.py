"""CSV seed loading and KPI export jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dockstat import schemas
from dockstat.plans.publish import publish_table
from dockstat.sources.csv_io import CSV_OPTIONS, export_csv, load_csv, load_seed_csv

# Reader options stored with the catalog table of an export.
CSV_TABLE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k in ("header", "encoding", "nullValue")}


def seed_input_tables(spark: SparkSession, seed_dir: str, table_root: str | None = None) -> dict[str, DataFrame]:
    """Load the operations, facilities and sellers seed files into stored typed tables.

    ``seed_dir`` holds one CSV file or folder per table, named after it, with
    the original upload headers in any column order.
    """
    out = {}
    for table in ("inbound_operations", "facilities", "sellers"):
        loaded = load_seed_csv(spark, f"{seed_dir.rstrip('/')}/{table}.csv", table)
        out[table] = publish_table(spark, loaded, table, table_root)
    return out


def export_kpis_csv(spark: SparkSession, kpis: DataFrame, export_root: str,
                    table: str = "slot_kpis_csv") -> DataFrame:
    """Write the slot KPI table as a headered CSV folder and read it back with its types.

    Each export is a new folder under ``export_root``; the catalog table
    ``table`` is switched to it in one step, so a second export replaces the
    first for every reader without touching the earlier files.
    """
    path = f"{export_root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    export_csv(kpis, path)
    q = f"`{table}`"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
    else:
        opts = ", ".join(f"'{k}' '{v}'" for k, v in CSV_TABLE_OPTIONS.items())
        spark.sql(f"CREATE TABLE {q} USING csv OPTIONS ({opts}) LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return load_csv(spark, path, schemas.SLOT_KPIS)
