"""Suggested seller ids against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from dockstat.operators.spellings import seller_id_suggestions


def _one_edit(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap of neighbours turns a into b."""
    letters = set(b)
    made = {a[:i] + a[i + 1:] for i in range(len(a))}
    made |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    made |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in made


def _expected(raw: str, known: set[str]) -> tuple:
    plain = raw.strip().upper()
    same = [k for k in known if k.strip().upper() == plain]
    near = same or [k for k in known if _one_edit(plain, k.strip().upper())]
    return (near[0] if len(near) == 1 else None, len(near), (0 if same else 1) if near else None)


def test_equals_comparing_all_pairs(spark):
    rnd = random.Random(3)
    known = {"".join(p) for p in itertools.product("S", "12", "0123", "AB")} | {"X", "LONGID77", "longid78", " S9"}
    raw = {"".join(rnd.choices("S012AB", k=rnd.randrange(6))) for _ in range(200)}
    raw |= {"s10a", " S10A ", "LNOGID77", "LONGID7", "LONGID79", "ONGID77X", "", " ", "s9", "FARAWAY", "S10A"}
    bookings = [(r,) for r in sorted(raw)] * 2 + [(None,)]
    got = seller_id_suggestions(
        spark.createDataFrame(bookings, "seller_id string"),
        spark.createDataFrame([(k, "x") for k in sorted(known)] * 2 + [(None, "x")], "seller_id string, seller_state string"),
    ).collect()
    assert all(r.operations == 2 for r in got)
    assert {r.seller_id: (r.suggested_seller_id, r.candidates, r.edits) for r in got} == {
        r: _expected(r, known) for r in raw - known}


def test_empty_tables(spark):
    ops = spark.createDataFrame([("S1",)], "seller_id string")
    assert [tuple(r) for r in seller_id_suggestions(ops, ops.limit(0)).collect()] == [("S1", 1, None, 0, None)]
    assert seller_id_suggestions(ops.limit(0), ops).count() == 0
