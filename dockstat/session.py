"""Spark session settings and shared working locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (one seller can hold a tenth of
# all rows) and turns joins into broadcasts once real sizes are known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dockstat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def prefer_hash_joins(spark: SparkSession) -> None:
    """Let adaptive execution hash a lookup that is too large to broadcast, unless the session decides.

    A sorted join sorts all appointments of a busy seller in one task. A hashed one
    holds only the lookup's part, which must be small in every task for Spark to
    choose it, and lets the appointments pass by.
    """
    limit = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, "64m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir``. When the session leaves it unset, a
    folder under the warehouse directory is used and registered, so that job
    state never lands on an executor's local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/dockstat/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have queries made and run inside delete their shuffle files, unless the session decides.

    Otherwise they fill the executors' disks until Spark's driver next collects
    garbage, which long jobs of many steps seldom make it do. This is for queries
    that run once, since running the same DataFrame again would need the files.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def small_files_packed(spark: SparkSession) -> Iterator[None]:
    """Have queries run inside read many small files per task, unless the session decides.

    Otherwise Spark gives every core a share of the files. A table that is copied
    again and again would then be cut into as many files as there are cores.
    """
    setting = "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.unset(setting)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed and checkpointed, without the shuffle files that this took."""
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()  # a query of its own; ``df`` was made before
