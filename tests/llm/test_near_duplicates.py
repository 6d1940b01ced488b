"""Components equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
import time
from pathlib import Path

import pytest

from dockstat.llm import near_duplicates
from dockstat.llm.components import connected_components
from dockstat.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from dockstat.llm.repeats import remove_repeats


def _set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _groups(pairs, nodes) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def _brute(rows) -> dict:
    sets = {i: _set(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), g) for i, g in _groups(links, sets).items()}


@pytest.mark.parametrize("short, block", [(32, near_duplicates.BLOCK), (3, 4000)])
def test_equals_brute_force(spark, monkeypatch, short, block):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rnd = random.Random(short)

    def text(n):
        return [f"w{rnd.randrange(10_000)}" for _ in range(n)]

    passage, rows = text(60), []
    for _ in range(12):
        base = text(rnd.choice([6, 30, 120, 400]))
        for _ in range(rnd.choice([1, 2, 5, 12])):
            own = list(base)
            for _ in range(rnd.randrange(1 + len(own) // 25)):
                own[rnd.randrange(len(own))] = "Changed"
            rows.append(" ".join(own))
    rows += [" ".join(text(30) + passage) for _ in range(15)] + rows[:5]
    # A family in which some copies are linked to most others and some to few or none.
    base = text(150)
    for edits in range(90):
        own = list(base)
        for _ in range(edits // 10):
            own[rnd.randrange(len(own))] = f"c{rnd.randrange(9)}"
        rows.append(" ".join(own))
    rows += [None, "", " \n ", "A b", "a  B", "one two three four", "é É x", "É é x"]
    rnd.shuffle(rows)
    rows = [(i * 3, t, "x") for i, t in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(df).collect()}
    assert got == _brute(rows)
    kept = drop_near_duplicates(df)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in got.values()})
    assert kept.columns == df.columns


def test_empty_table_and_rows_without_id(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = near_duplicate_components(df).collect()
    assert len(got) == 4 and all(r.kept for r in got)
    assert near_duplicate_components(df.limit(0)).count() == 0


def test_one_row_of_each_group_outlives_the_removal_of_repeats(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(120))

    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("a")),
            (2, text("c")), (3, text("c") + " more"), (3, text("d"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = remove_repeats(drop_near_duplicates(df)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [
        (0, text("b")), (1, text("a")), (2, text("c")), (3, text("d"))]


@pytest.mark.parametrize("most", [0, near_duplicates.BROADCAST])
def test_steps_leave_no_shuffled_texts_on_disk(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "BROADCAST", most)
    rnd = random.Random(most)
    texts = [" ".join(f"{rnd.getrandbits(40):x}" for _ in range(400)) for _ in range(200)]
    df = spark.createDataFrame(
        [(i, t + end) for i, t in enumerate(texts) for end in ("", " more")], "doc_id long, text string").repartition(3)
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled() -> dict:
        return {f: f.stat().st_size for d in folders for f in Path(d.getPath()).rglob("shuffle_*.data") if f.exists()}

    before = shuffled()
    kept = drop_near_duplicates(df)
    for _ in range(50):  # files go soon after a step, not at once
        left = sum(size for f, size in shuffled().items() if f not in before)
        if left < 100_000:
            break
        time.sleep(0.1)
    assert left < 100_000 < sum(map(len, texts))
    assert kept.count() == len(texts)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 240)] + [(7, 7), (300, 299), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a is not None for n in (a, b)}
    assert got == _groups([e for e in edges if e[0] is not None], nodes)
