"""Removed bytes equal those of a brute-force search for every 400-byte string."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from dockstat.llm.repeats import BLOCK, LENGTH, remove_repeats, repeat_report


def _brute(texts: list[str | None]) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + LENGTH] for t in raw for p in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t) + 1)
        for p in range(len(t) - LENGTH + 1):
            if seen[t[p:p + LENGTH]] > 1:
                gone[p:p + LENGTH] = b"\x01" * LENGTH
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(gone[i] and not gone[i + 1] for i in range(len(t)))
        out.append((len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _texts(seed: int) -> list:
    rnd = random.Random(seed)

    def text(n):
        return "".join(rnd.choice("abcdefg éß日 ") for _ in range(n))

    passage, other = text(700), text(450)
    out = [text(rnd.randrange(2000)) for _ in range(15)]
    out += [text(rnd.randrange(300)) + passage[rnd.randrange(200):] + text(rnd.randrange(300)) for _ in range(6)]
    out += [passage[:399], passage[:300] + "!" + passage[301:], other + text(50) + other, out[1], out[1]]
    out += ["a" * 900, "ab" * 300, "x" + "ab" * 230, "é" * 500, "z" * 400, "y" * 401, None, "", text(1500)]
    near = list(text(3000))
    for _ in range(6):
        near[rnd.randrange(len(near))] = "#"
        out.append("".join(near))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    texts = _texts(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, id string")
    got = repeat_report(df.repartition(3)).orderBy("doc_id").collect()
    want = _brute(texts)
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == want


def test_texts_longer_than_a_block(spark):
    rnd = random.Random(5)
    long = "".join(rnd.choices("abcdefgh", k=BLOCK // 2))
    edge = BLOCK // 4
    df = spark.createDataFrame([(1, long), (2, long[edge - 300:edge + 300])], "doc_id int, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeat_report(df).collect()}
    assert got == {1: (600, 1), 2: (600, 1)}


def test_cut_texts_stay_readable(spark):
    shared = "Grüße aus 日本 " * 40
    rows = [(1, "é" + shared + "eins", "n"), (2, "ß" + shared + "zwei", "n"), (3, "drei", "n"), (4, None, "n")]
    df = spark.createDataFrame(rows, "doc_id int, text string, rest string")
    got = {r.doc_id: r.text for r in remove_repeats(df).collect()}
    assert got == {1: "éeins", 2: "ßzwei", 3: "drei", 4: None}
    assert remove_repeats(df).columns == df.columns and remove_repeats(df.limit(0)).count() == 0


def test_passages_of_fifty_words(spark):
    """Fifty whole words are a passage in fewer than 400 bytes too."""
    rnd = random.Random(8)

    def words(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n))

    def brute(texts):
        places = [[m.span() for m in re.finditer(r"[^ \t-\r]+", t)] for t in texts]
        strings = [[(own[i][0], own[i + 49][1]) for i in range(len(own) - 49)] for own in places]
        strings = [own + [(p, p + LENGTH) for p in range(len(t) - LENGTH + 1)] for own, t in zip(strings, texts)]
        seen = Counter(t[a:b] for t, own in zip(texts, strings) for a, b in set(own))
        for t, own in zip(texts, strings):
            gone = {p for a, b in own if seen[t[a:b]] > 1 for p in range(a, b)}
            yield "".join(c for p, c in enumerate(t) if p not in gone)

    short, other, spaced = words(50), words(63), words(55)
    texts = [f"{words(70)} {short} {words(5)}", f"{words(9)}\n{short}", f"{words(4)} x{short} {words(90)}",
             f"{other} {words(200)}", f"{words(30)} {other[3:]}", words(20) + " " + other, short[:-1], words(49),
             f"{spaced} {words(3)}", spaced.replace(" ", "  ", 3), "a " * 60, words(30), words(30), words(400)]
    texts += [texts[-1][100:900] + " " + short]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in remove_repeats(df.repartition(3), words=True).orderBy("doc_id").collect()]
    assert got == list(brute(texts))
    assert short not in got[0] and short in remove_repeats(df).where("doc_id = 0").first().text
