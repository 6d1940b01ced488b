"""Search results equal a brute-force ranking, ties and odd vectors included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from dockstat.llm import vector_search
from dockstat.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<double>, score string"


def _brute(rows, k):
    ok = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows
          if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in ok if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("width,spread", [(3, 0.2), (16, 1.0), (64, 0.1)])
def test_equals_brute_force(spark, monkeypatch, width, spread):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rnd = random.Random(width)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [c + rnd.gauss(0, spread) for c in rnd.choice(centres)], "x") for i in range(400)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(40)]
    rows += [(2000, None, "x"), (2020, [], "x"), (2040, [None] * width, "x"), (None, rows[0][1], "x"),
             (2060, [math.nan] * width, "x"), (2080, [math.inf] * width, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, top_k(df, F.col("id") % 20 == 0, 20).collect())) == _brute(rows, 20)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert list(map(tuple, top_k(df, F.col("id") % 20 == 0, 20).collect())) == [(0, 1, 1, 2048)]
    assert top_k(df.limit(0), F.col("id") % 20 == 0, 20).count() == 0


def test_all_blocks_meet_when_every_partition_has_its_own_task(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    rnd = random.Random(1)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(8)], "x") for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = top_k(df, F.col("id") % 20 == 0, 20).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(map(tuple, found)) == _brute(rows, 20)
