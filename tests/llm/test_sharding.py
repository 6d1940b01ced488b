"""Places are a permutation, balanced, repeatable and computable backwards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockstat.llm.sharding import permuted, row_number_at, shard_rows


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 10, 97, 1000, 4097])
def test_permutation_and_its_inverse(spark, rows):
    df = spark.range(rows).withColumn("at", permuted(F.col("id"), rows, seed=7))
    got = df.withColumn("back", row_number_at(F.col("at") % 8, F.floor(F.col("at") / 8), rows, 8, seed=7)
                        ).collect()
    assert sorted(r.at for r in got) == list(range(rows))
    assert all(r.back == r.id for r in got)
    if rows > 90:
        assert sum(r.at == r.id for r in got) < 10


def test_shards_are_balanced_gapless_and_repeatable(spark):
    rows = [(None, "x")] * 3 + [(1, "x"), (1, "x"), (2, None)] + [(i, "t") for i in range(3, 50)]
    df = spark.createDataFrame(rows, "doc_id int, shard string")
    places = [sorted(map(tuple, shard_rows(df.repartition(n), ["doc_id"], 8).select(
        "row_number", "shard", "slot").collect())) for n in (1, 5)]
    assert places[0] == places[1] and len(places[0]) == len(rows)
    slots = {}
    for _, shard, slot in places[0]:
        slots.setdefault(shard, []).append(slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id int"), ["doc_id"], 8).count() == 0
