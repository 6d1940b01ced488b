"""Targets against step-by-step resharing, exact totals, and the order of the ramps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dockstat.llm.mixing import mix_sources, training_order

SCHEMA = "doc_id long, source string, words long, target string"


def _targets(held: dict, weights: dict) -> dict:
    """Reshare the excess of full sources until none is above three times its size."""
    full: set = set()
    while True:
        left = sum(held.values()) - sum(3 * held[s] for s in full)
        total = sum(w for s, w in weights.items() if s not in full)
        out = {s: 3 * held[s] if s in full else left * weights[s] / total for s in held}
        above = {s for s in held if s not in full and out[s] > 3 * held[s]}
        if not above:
            return out
        full |= above


def _mixed(spark, rows, ramp=0.5):
    df = spark.createDataFrame(rows, SCHEMA)
    return mix_sources(df, F.col("words"), (F.col("source_rank") - 1) % 3 + 1, F.lit(ramp))


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_taken_words(spark, seed):
    rnd = random.Random(seed)
    names = ["a", "B", "é", "z", None, ""]
    rows = [(i, rnd.choices(names, [50, 1, 9, 3, 2, 1])[0], rnd.choice([0, 5, 40, 3000]), "x")
            for i in range(300)]
    got = _mixed(spark, rows).collect()
    assert len(got) == 300
    held = {n: sum(r[2] for r in rows if r[1] == n) for n in {r[1] for r in rows}}
    order = sorted((n for n in held if n is not None), key=lambda n: n.encode("utf-8"))
    order += [None] if None in held else []
    want = _targets(held, {n: i % 3 + 1 for i, n in enumerate(order)})
    for n in held:
        own = [r for r in got if r.source == n]
        assert all(r.source_size == held[n] and r.target == pytest.approx(want[n]) for r in own)
        assert abs(sum(u.tokens for r in own for u in r.uses) - want[n]) <= 1
        assert all(sum(u.tokens for u in r.uses) <= 3 * r.size for r in own)


def test_ramps_decide_when_a_source_is_seen(spark):
    rows = [(i, "ab"[i % 2], 10, "x") for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(df, F.col("words"), F.lit(1), F.when(F.col("source_rank") == 1, -1.0).otherwise(1.0))
    seen = training_order(mixed).collect()
    assert [r.position for r in seen] == sorted(r.position for r in seen) and len(seen) == 400
    assert sum(r.source == "a" for r in seen[:100]) > 80
    assert sum(r.source == "b" for r in seen[-100:]) > 80


def test_repeated_rows_empty_sources_and_empty_table(spark):
    got = _mixed(spark, [(1, "a", 4, "x")] * 2 + [(None, "b", 0, "x")]).collect()
    assert sorted(sum(u.tokens for u in r.uses) for r in got) == [0, 4, 4]
    assert _mixed(spark, []).count() == 0
    assert all(r.target == 0 and not r.uses for r in _mixed(spark, [(1, "a", 0, "x")]).collect())
