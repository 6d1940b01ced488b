"""Lookup joins without hints.

Spark broadcasts a lookup when its size, known from statistics or measured by
adaptive execution while the query runs, is below
``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join shuffles, and
adaptive execution splits the partitions of hot keys (a single seller can hold
a tenth of the fact rows). The choice is made anew for every query, so a lookup
that has grown is no longer broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a lookup to a fact table."""
    return fact.join(dim, on, how)
