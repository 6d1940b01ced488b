"""Continuous versions of the marts and of file ingest.

Operations arrive as a file stream. The aggregating jobs keep additive state
per KPI cell or demand slot in Spark's state store with no watermark -- no
row is dropped for arriving late -- and emit the complete table each
micro-batch. Each emitted table is written to a new folder and recorded in an
append-only ledger, so a restart from the checkpoint replays at most the
unfinished batch and never leaves a half-written result behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat import schemas
from dockstat.operators import forecast as FC
from dockstat.operators import kpis as K
from dockstat.operators.joins import attach
from dockstat.operators.staging import filter_arrived, filter_demand_rows, stage_operations
from dockstat.plans.state import append_ledger, read_ledger
from dockstat.sources import file_lines as FL

OUTPUT_LEDGER = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("path", T.StringType()),
])
FILE_LEDGER = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table, one file or a folder of part files, with files added later.

    A file source takes a folder or a glob but no single file, so a plain path
    becomes a glob that matches itself alone.
    """
    if not set("*?[{") & set(path):
        path = f"{path[:-1]}[{path[-1]}]"
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def _run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
         output_mode: str) -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _complete_table_sink(spark: SparkSession, out: str, finish: Callable[[DataFrame], DataFrame]):
    def sink(batch: DataFrame, epoch: int) -> None:
        path = f"{out}/versions/{epoch}-{uuid.uuid4().hex}"
        finish(batch).write.mode("errorifexists").parquet(path)
        append_ledger(spark, f"{out}/ledger", [(int(epoch), path)], OUTPUT_LEDGER)

    return sink


def latest_output(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The most recent complete table a streaming job has emitted."""
    ledger = read_ledger(spark, f"{out}/ledger", OUTPUT_LEDGER)
    last = ledger.orderBy(F.desc("epoch")).limit(1).collect()
    if not last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(last[0].path)


def streaming_slot_kpis(spark: SparkSession, ops_stream: DataFrame, facilities: DataFrame,
                        sellers: DataFrame, work_dir: str) -> DataFrame:
    """Maintain slot KPIs over an operations stream; returns the latest complete table."""
    staged = stage_operations(
        ops_stream.select(*schemas.APPOINTMENT_COLUMNS), facilities, sellers
    )
    partials = K.kpi_partials(filter_arrived(staged))
    sink = _complete_table_sink(spark, f"{work_dir}/output", K.finalize_slot_kpis)
    _run(partials, f"{work_dir}/checkpoint", sink, "complete")
    return latest_output(spark, f"{work_dir}/output", schemas.SLOT_KPIS)


HOURLY_DEMAND = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("appointment_date", T.DateType()),
    T.StructField("appointment_hour", T.LongType()),
    T.StructField("demand", T.LongType()),
])


def streaming_hourly_demand(spark: SparkSession, ops_stream: DataFrame, facilities: DataFrame,
                            sellers: DataFrame, work_dir: str) -> DataFrame:
    """Non-cancelled appointments per site, date and hour over an operations stream."""
    staged = stage_operations(
        ops_stream.select(*schemas.APPOINTMENT_COLUMNS), facilities, sellers
    )
    counts = FC.hourly_demand(filter_demand_rows(staged))
    sink = _complete_table_sink(spark, f"{work_dir}/output", lambda b: b)
    _run(counts, f"{work_dir}/checkpoint", sink, "complete")
    return latest_output(spark, f"{work_dir}/output", HOURLY_DEMAND)


def streaming_file_ingest(spark: SparkSession, lines_stream: DataFrame, work_dir: str) -> DataFrame:
    """Parse upload files as they arrive, each exactly once; returns all valid rows so far.

    Each micro-batch holds whole files. Files already recorded in the file
    ledger are skipped, the rest are parsed, their valid rows and quarantined
    lines written under a fresh attempt folder, and the files recorded. Rows
    count only when their attempt is in the ledger, so a batch replayed after
    a stop is neither lost nor doubled.
    """
    ledger_path = f"{work_dir}/files"

    def sink(batch: DataFrame, epoch: int) -> None:
        seen = read_ledger(spark, ledger_path, FILE_LEDGER).select("file_name").distinct()
        fresh = batch.join(seen, "file_name", "left_anti")
        attempt = uuid.uuid4().hex
        classified = FL.materialized_classification(fresh)
        FL.valid_rows(classified).write.mode("errorifexists").parquet(
            f"{work_dir}/valid/attempt={attempt}")
        FL.quarantined_rows(classified).write.mode("errorifexists").parquet(
            f"{work_dir}/quarantine/attempt={attempt}")
        files = fresh.select("file_name").distinct().select(
            F.lit(int(epoch)).cast("long").alias("epoch"), F.lit(attempt).alias("attempt"), "file_name"
        )
        files.coalesce(1).write.mode("append").parquet(ledger_path)

    _run(lines_stream, f"{work_dir}/checkpoint", sink, "append")
    return committed_rows(spark, work_dir, "valid", schemas.INGESTED_OPERATIONS)


def committed_rows(spark: SparkSession, work_dir: str, kind: str, schema: T.StructType) -> DataFrame:
    """Rows of committed attempts only (attempts listed in the file ledger)."""
    ledger = read_ledger(spark, f"{work_dir}/files", FILE_LEDGER)
    attempts = ledger.select("attempt").distinct()
    full = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
    try:
        rows = spark.read.schema(full).parquet(f"{work_dir}/{kind}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return attach(rows, attempts, "attempt", "left_semi").select(*schema.fieldNames())


def _streamed_demand_sql() -> str:
    from dockstat.operators.kpis import _with_staged

    return _with_staged("""
SELECT site_id, appointment_date, appointment_hour, COUNT(*) AS demand FROM staged
WHERE status <> 'cancelled' AND appointment_date IS NOT NULL GROUP BY 1, 2, 3""")


# DuckDB statement of the stream's final result once the whole table has passed.
STREAMED_DEMAND_SQL = _streamed_demand_sql()
