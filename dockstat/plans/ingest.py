"""Batch ingest of upload files and their merge into the operations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstat.operators.versions import table_versions, upsert_file_operations
from dockstat.plans.publish import publish_table
from dockstat.sources import file_lines as FL

VALID_TABLE = "ingested_operations"
QUARANTINE_TABLE = "quarantined_operation_lines"
MERGED_TABLE = "merged_operations"


def ingest_operation_files(spark: SparkSession, lines: DataFrame, table_root: str | None = None,
                           valid_table: str = VALID_TABLE,
                           quarantine_table: str = QUARANTINE_TABLE) -> dict[str, DataFrame]:
    """Parse upload lines; store valid rows and quarantined lines as two tables."""
    classified = FL.materialized_classification(lines)
    valid = publish_table(spark, FL.valid_rows(classified), valid_table, table_root)
    quarantined = publish_table(spark, FL.quarantined_rows(classified), quarantine_table, table_root)
    return {"valid": valid, "quarantined": quarantined}


def upsert_operation_files(spark: SparkSession, ops: DataFrame, lines: DataFrame,
                           table_root: str | None = None, target: str = MERGED_TABLE) -> DataFrame:
    """Merge valid upload lines into the stored operations by inventory id.

    The merge is built from all operations and lines now present, so a rerun on
    the same inputs changes nothing and new rows of either are never missed. The
    new version of the stored table is swapped in atomically.
    """
    merged = upsert_file_operations(table_versions(ops), FL.valid_operation_lines(lines))
    return publish_table(spark, merged, target, table_root)
