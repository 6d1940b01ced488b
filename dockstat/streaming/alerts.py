"""Watch appointments as they are loaded and report deliveries that are a day late, once each.

The load time is the clock. An appointment's current row sets the moment from
which its delivery is missing; a newer row replaces it. Only appointments still
waiting for that moment have to be remembered, so each micro-batch reads and
writes these few beside its own rows, however long the stream has run. Rows come
in order of load time, and rows of one moment come together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat import schemas
from dockstat.operators.versions import VERSION_ORDER
from dockstat.plans.state import append_ledger, read_ledger
from dockstat.streaming.jobs import _run

LEDGER = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()),
                       T.StructField("clock", T.TimestampNTZType())])
COLUMNS = ("inventory_id", "seller_id", "facility_id", "appointment_ts", "status", "alert_at")
# Rows of appointments that were reported, or that are still open.
STORED = T.StructType([*schemas.OPERATIONS.fields, T.StructField("alert_at", T.TimestampNTZType()),
                       T.StructField("reported", T.BooleanType()), T.StructField("attempt", T.StringType())])


def missing_from() -> Column:
    """When a row's delivery counts as missing; null if it never does."""
    waits = F.col("arrival_ts").isNull() | F.coalesce(F.col("status") == "scheduled", F.lit(False))
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    due = F.col("appointment_ts") + F.expr("INTERVAL '24' HOUR")
    return F.when(waits & ~cancelled & due.isNotNull(), F.greatest("loaded_at", due))


def watch(rows: DataFrame, clock: Column) -> DataFrame:
    """The first missing row of each appointment up to the ``clock``, and rows that may go missing later.

    Adds ``alert_at`` and ``reported``. Of several rows loaded at one moment the
    latest version counts.
    """
    versions = rows.repartition("inventory_id").groupBy("inventory_id", "loaded_at").agg(
        F.max(F.struct(*VERSION_ORDER[1:])).alias("v")).select("inventory_id", "loaded_at", "v.*")
    order = Window.partitionBy("inventory_id").orderBy("loaded_at")
    until = F.lead("loaded_at").over(order)
    seen = versions.select("*", until.alias("_until"), missing_from().alias("alert_at")).where(
        "alert_at < _until OR (_until IS NULL AND alert_at IS NOT NULL)")
    return seen.withColumn("_first", F.row_number().over(order)).where("_first = 1").withColumn(
        "reported", F.col("alert_at") <= clock).drop("_first", "_until")


def missing_arrival_alerts(spark: SparkSession, ops_stream: DataFrame, work_dir: str) -> DataFrame:
    """All alerts so far, after the stream's new rows; progress is saved in ``work_dir``.

    A row per appointment that was missing at any moment up to the latest load
    time: the values it had then, and the first such moment.
    """
    def progress(before: int | None = None) -> DataFrame:
        """The last attempt of each finished batch; one repeated after a stop counts once."""
        ledger = read_ledger(spark, f"{work_dir}/ledger", LEDGER)
        earlier = ledger if before is None else ledger.where(F.col("epoch") < before)
        return earlier.groupBy("epoch").agg(F.max(F.struct("attempt", "clock")).alias("a")).select("epoch", "a.*")

    def stored(attempts: DataFrame) -> DataFrame:
        if attempts.isEmpty():
            return spark.createDataFrame([], STORED)
        return spark.read.schema(STORED).parquet(f"{work_dir}/rows").join(attempts, "attempt", "left_semi")

    def sink(batch: DataFrame, epoch: int) -> None:
        done = progress(before=epoch)
        last = done.orderBy(F.desc("epoch")).limit(1)
        now = batch.agg(F.max("loaded_at").alias("clock")).unionByName(last.select("clock")).agg(F.max("clock")).first()[0]
        if now is None:
            return
        names = schemas.OPERATIONS.fieldNames()
        rows = batch.select(*names).unionByName(stored(last).where("NOT reported").select(*names))
        known = stored(done).where("reported").select("inventory_id")
        attempt = uuid.uuid4().hex
        watch(rows, F.lit(now)).join(known, "inventory_id", "left_anti").write.parquet(f"{work_dir}/rows/attempt={attempt}")
        append_ledger(spark, f"{work_dir}/ledger", [(int(epoch), attempt, now)], LEDGER)

    _run(ops_stream, f"{work_dir}/checkpoint", sink, "append")
    return stored(progress()).where("reported").select(*COLUMNS)
