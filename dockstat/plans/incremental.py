"""Incremental slot KPIs: apply each load date's rows once, restartable after a stop.

Batches are the rows loaded on one calendar date, oldest first. A fingerprint of
each date's rows tells which dates are new or have changed since they were
applied. Those are staged and reduced to additive partial sums per (load date,
KPI cell) in one pass. Each batch adds its date's sums to the previous state,
takes off what the same date added before, writes the result as a new state
version, appends its ledger row and points the stored KPI table at the new
version. Only cells of appointment dates that the batch is about are merged; the
others are copied as they are, without a shuffle. A restart resumes after the last ledger row, so every row counts
exactly once, and the final table equals the slot KPIs of the whole input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.operators import kpis as K
from dockstat.operators.staging import filter_arrived, filter_facility_types, stage_operations
from dockstat.plans.corrections import content_by_key
from dockstat.plans.state import append_ledger, read_ledger
from dockstat.schemas import CELL_KEYS, SLOT_KPIS
from dockstat.session import small_files_packed

# Layout of the stored state and its fingerprints; part of the state folder's
# identity, so a new layout starts a fresh ledger instead of reading an old one.
STATE_FORMAT = "cell-partials-6"

LEDGER_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("state_path", T.StringType()),
    T.StructField("partials_path", T.StringType()),
])

_SUMS = [T.StructField(c, T.LongType()) for c in K.PARTIAL_COLUMNS]
# Stored layouts, named so that a batch needn't open files to learn them.
PENDING = T.StructType([*[SLOT_KPIS[c] for c in CELL_KEYS], *_SUMS, T.StructField("_load_date", T.DateType())])
STATE = T.StructType([*SLOT_KPIS, *[f for f in _SUMS if f.name not in SLOT_KPIS.fieldNames()]])


class IncrementalStopped(RuntimeError):
    """Raised when the job is told to stop after a number of batches."""


def load_date(c: str = "loaded_at"):
    """Calendar date of the load time: the batch a row belongs to."""
    return F.to_date(F.col(c))


def load_dates(ops: DataFrame, facilities: DataFrame, sellers: DataFrame) -> dict[dt.date, str]:
    """Each load date with a fingerprint of its rows: one value per calendar day.

    The lookup rows that a row refers to count as part of it, so a changed seller
    or facility brings up just the dates that it appears on. Rows are hashed before
    they meet the sellers, as that join may shuffle them.
    """
    site = content_by_key(filter_facility_types(facilities), "facility_id").withColumnRenamed("content", "_site")
    state = content_by_key(sellers, "seller_id").withColumnRenamed("content", "_state")
    hashed = ops.join(site, "facility_id", "left").select(
        "seller_id", load_date().alias("d"), F.xxhash64(*ops.columns, "_site").alias("_row"))
    row = F.xxhash64("_row", "_state")
    rows = hashed.join(state, "seller_id", "left").groupBy("d").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(row, 20)).alias("a"), F.bit_xor(row).alias("b")).collect()
    if any(r.d is None for r in rows):
        raise ValueError("operation rows without loaded_at cannot be assigned to a batch")
    return {r.d: f"{r.n}/{r.a}/{r.b}" for r in sorted(rows)}


def pending_partials(ops: DataFrame, facilities: DataFrame, sellers: DataFrame,
                     pending_dates: list[dt.date]) -> DataFrame:
    """Partial KPI sums per (load date, cell) over rows of the given load dates."""
    pending = ops.where(load_date().isin(*pending_dates))
    staged = stage_operations(
        pending.select("seller_id", "facility_id", "inventory_id", "appointment_ts", "arrival_ts",
                       "status", load_date().alias("_load_date")),
        facilities,
        sellers,
        keep=("_load_date",),
    )
    return K.kpi_partials(filter_arrived(staged), ["_load_date", *CELL_KEYS])


def _date_partials(partials: DataFrame, date: dt.date, sign: int) -> DataFrame:
    """What a load date adds to the state (``sign`` 1) or takes off it (-1)."""
    own = partials.where(F.col("_load_date") == F.lit(date))
    return own.select(*CELL_KEYS, *[(F.col(c) * sign).alias(c) for c in K.PARTIAL_COLUMNS])


def appointment_dates(sums: DataFrame) -> dict[dt.date, list[dt.date]]:
    """The appointment dates that each load date's sums are about, leaving out NULL."""
    rows = sums.groupBy("_load_date").agg(F.collect_set("appointment_date").alias("dates")).collect()
    return {r["_load_date"]: r["dates"] for r in rows}


def merge_change(state: DataFrame, change: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The finished cells of ``state`` after adding ``change``, which is about ``dates`` or no date.

    Cells of other dates can't change, so only those of ``dates`` are shuffled.
    """
    touched = F.col("appointment_date").isNull()
    if dates:
        touched |= F.col("appointment_date").isin(*dates)
    sums = change.unionByName(state.where(touched).select(*CELL_KEYS, *K.PARTIAL_COLUMNS))
    merged = K.merge_kpi_partials(sums).where("total_appointments > 0")
    return K.finalize_slot_kpis(merged, keep_partials=True).unionByName(state.where(~touched))


def run_incremental_slot_kpis(spark: SparkSession, ops: DataFrame, facilities: DataFrame,
                              sellers: DataFrame, state_dir: str, table: str = "slot_kpis_incremental",
                              stop_after_batches: int | None = None) -> DataFrame:
    """Apply all new or changed load dates and return the current KPI table."""
    ledger_path = f"{state_dir}/ledger"
    steps = sorted(read_ledger(spark, ledger_path, LEDGER_SCHEMA).collect())
    done = {r.batch_date: r for r in steps}
    state_path = steps[-1].state_path if steps else None
    # One value per load date: bounded by the calendar, not the rows. A date
    # whose rows have all gone has an empty fingerprint.
    present = load_dates(ops, facilities, sellers)
    dates = {d: present.get(d, "") for d in sorted({*present, *done})
             if d not in done or done[d].fingerprint != present.get(d, "")}
    pending_path = f"{state_dir}/pending/{uuid.uuid4().hex}"
    if dates:
        # A folder per load date, so that a batch reads its own sums only.
        pending_partials(ops, facilities, sellers, list(dates)).hint("rebalance", "_load_date").write.mode(
            "errorifexists").partitionBy("_load_date").parquet(pending_path)

    @cache
    def partials(path: str) -> DataFrame:
        """Stored sums of earlier or pending dates; their folders are listed once."""
        return spark.read.schema(PENDING).parquet(path)

    # Pairs of calendar dates: bounded by the calendar as well.
    about = appointment_dates(partials(pending_path)) if dates else {}
    for applied, (d, fingerprint) in enumerate(dates.items()):
        if stop_after_batches is not None and applied >= stop_after_batches:
            raise IncrementalStopped(str(d))
        change, touched = _date_partials(partials(pending_path), d, 1), about.get(d, [])
        if d in done:
            before = partials(done[d].partials_path).where(F.col("_load_date") == F.lit(d))
            change = change.unionByName(_date_partials(before, d, -1))
            touched = touched + appointment_dates(before).get(d, [])
        state = spark.read.schema(STATE).parquet(state_path) if state_path else spark.createDataFrame([], STATE)
        new_path = f"{state_dir}/state/{d.isoformat()}-{uuid.uuid4().hex}"
        with small_files_packed(spark):
            merge_change(state, change, touched).write.mode("errorifexists").parquet(new_path)
        append_ledger(spark, ledger_path, [(len(steps) + applied, d, fingerprint, new_path, pending_path)],
                      LEDGER_SCHEMA)
        state_path = new_path
        publish_current(spark, state_path, table)
    if state_path is None:
        return spark.createDataFrame([], SLOT_KPIS)
    return publish_current(spark, state_path, table).select(*SLOT_KPIS.fieldNames())


def publish_current(spark: SparkSession, state_path: str, table: str) -> DataFrame:
    """Point the stored KPI table at a state version (one catalog operation)."""
    q = f"`{table}`"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{state_path}'")
    else:
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{state_path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
