"""Durable progress records for restartable jobs.

A ledger is a Parquet folder that only ever grows by appended files. A step
counts as done once its ledger row is written, after its output is complete;
outputs of an attempt that stopped before its ledger row are simply never
referenced. Nothing is overwritten or deleted, so a job can stop at any point
and resume from the ledger alone.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockstat import __version__
from dockstat.session import checkpoint_root


def state_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """Shared folder holding one job's progress for one input."""
    digest = hashlib.sha1("|".join([__version__, *identity]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/dockstat/{job}/{digest}"


def read_ledger(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The ledger's rows; empty when nothing has been recorded yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_ledger(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Record completed steps (a handful of literal rows per step) as one new file."""
    from functools import reduce

    from pyspark.sql import functions as F

    one = spark.range(1)
    frames = [
        one.select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    reduce(lambda a, b: a.unionByName(b), frames).coalesce(1).write.mode("append").parquet(path)
