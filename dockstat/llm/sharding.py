"""Reproducible shuffle of a table into shards, with every place computable both ways.

Rows get consecutive numbers in a total order. A keyed Feistel permutation of
``0 .. rows - 1`` shuffles the numbers; the permuted number ``p`` goes to shard
``p % shards``, slot ``p // shards``, so shard sizes differ by one at most and
slots have no gaps. The permutation runs backwards as well: a reader that wants
shard 3, slot 17 computes the row number without any lookup table.

The Feistel network works on pairs (left, right) below ``a`` and ``b`` with
``a * b`` just above the number of rows. Fewer than ``a`` numbers fall outside
the table; they are walked along their cycle until they fall inside.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.operators.ordering import with_global_position

ROUNDS = 6


def _halves(rows: int) -> tuple[int, int]:
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    return a, -(-max(rows, 1) // a)


def _network(x: Column, rows: int, seed: int, back: bool) -> Column:
    a, b = _halves(rows)
    state = F.struct(F.floor(x / F.lit(b)).alias("l"), F.pmod(x, F.lit(b)).alias("r"))
    sign = -1 if back else 1

    def step(s: Column, i: Column) -> Column:
        left = F.pmod(s["l"] + sign * F.pmod(F.xxhash64(F.lit(seed), i, s["r"]), F.lit(a)), F.lit(a))
        right = F.pmod(s["r"] + sign * F.pmod(F.xxhash64(F.lit(seed), i, s["l"]), F.lit(b)), F.lit(b))
        even = i % 2 == 0
        return F.struct(F.when(even, left).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(right).alias("r"))

    order = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(i) for i in order]), state, step,
                       lambda s: s["l"] * F.lit(b) + s["r"])


def _walk(x: Column, rows: int, seed: int, back: bool) -> Column:
    """Apply the network until the number lies inside the table again.

    With ``a * b - rows`` numbers outside, a walk is at most one step longer
    than that. Beyond 16 steps (chance below 1e-19 for any one row) the query
    stops with an error instead of returning a wrong place.
    """
    a, b = _halves(rows)
    steps = min(a * b - rows + 1, 16)
    inside = F.aggregate(
        F.array(*[F.lit(i) for i in range(steps)]), _network(x, rows, seed, back),
        lambda y, _: F.when(y < rows, y).otherwise(_network(y, rows, seed, back)),
    )
    return F.when(inside < rows, inside).otherwise(
        F.raise_error(F.lit("permutation walk did not end")).cast("long")
    )


def permuted(row_number: Column, rows: int, seed: int = 0) -> Column:
    """Where the shuffle puts a row number; both are long, from 0."""
    return _walk(row_number.cast("long"), rows, seed, back=False)


def row_number_at(shard: Column, slot: Column, rows: int, shards: int, seed: int = 0) -> Column:
    """The row number that the shuffle puts at ``slot`` of ``shard``."""
    return _walk((slot * shards + shard).cast("long"), rows, seed, back=True)


def shard_rows(df: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (long, from 0, in ``order``), ``shard`` (int) and ``slot`` (long).

    Rows that are equal in ``order`` are numbered in any order among themselves,
    so ``order`` should tell rows apart; NULLs come first. Every row of ``df``,
    repeated ones included, gets a place of its own. Columns of ``df`` with the
    three names are replaced. An empty table stays empty.
    """
    clean = df.drop("row_number", "shard", "slot", "_position")
    numbered = with_global_position(clean, list(order), "_position")
    rows = numbered.count()
    at = permuted(F.col("row_number"), rows, seed)
    return (
        numbered.withColumn("row_number", F.col("_position") - 1)
        .withColumn("_at", at)
        .withColumn("shard", (F.col("_at") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_at") / shards).cast("long"))
        .drop("_position", "_at")
    )
