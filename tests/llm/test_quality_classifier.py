"""Held-out accuracy on made-up documents, and tables that nothing can be learned from."""

from __future__ import annotations

import random

import numpy as np

from dockstat.llm.quality_classifier import SLOTS, SURE, TABLES, View, _surest, score_documents

DOCS = "doc_id long, text string, source string, lang string, score string"


def test_held_out_accuracy(spark):
    rnd = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ner") for b in ("t", "sel", "ron", "vi", "du")]
    rows, good = [(-1, None, None, None, "x"), (-2, "", "s1", "en", "x")], {}
    for i in range(600):
        good[i] = rnd.random() < 0.7
        own = rnd.choices(words, k=rnd.randrange(20, 120))
        text = ". ".join(own).capitalize() if good[i] else " ".join(f"{w.upper()}!!" for w in own[:4] * 15)
        rows.append((i, text, rnd.choice(["s1", "s2", None]), "en", "x"))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(200)] + [(5, None), (None, 1)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].kept == good[i] for i in range(200, 600)) >= 0.97 * 400
    one_class = labels.where("quality = 1")
    assert all(r.kept and r.score == 1 for r in score_documents(docs, one_class).collect())
    assert score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_pseudo_labels_come_from_all_unlabelled_documents(spark):
    """The surest documents are those that sorting the whole pool puts first."""
    rnd = np.random.default_rng(4)
    x, slots = rnd.normal(size=(3000, 5)), rnd.integers(0, SLOTS, (3000, TABLES)) + np.arange(TABLES) * SLOTS
    pool = spark.createDataFrame(
        [(i, r[:2].tolist(), r[2:].tolist(), s.tolist()) for i, (r, s) in enumerate(zip(x, slots))],
        "key long, content array<double>, page array<double>, slots array<int>").repartition(7)
    one_hot = np.zeros((3000, TABLES * SLOTS))
    np.put_along_axis(one_hot, slots, 1, axis=1)
    wide = np.hstack([x[:, 2:], one_hot])
    views = tuple(View(rnd.normal(size=m.shape[1]) * 3, 0.5, m.mean(axis=0), np.full(m.shape[1], 2.0))
                  for m in (x[:, :2], wide))
    got = _surest(pool, views, bad=20, good=30).to_pylist()
    for teacher, m in enumerate((x[:, :2], wide)):
        odds = views[teacher].log_odds(m)
        order = np.argsort(odds)
        want = [i for i in order[:20] if odds[i] < -SURE], [i for i in order[::-1][:30] if odds[i] > SURE]
        own = [r for r in got if r["teacher"] == teacher]
        assert [r["key"] for r in own if r["odds"] < 0] == want[0] and want[0]
        assert [r["key"] for r in own if r["odds"] > 0] == want[1] and want[1]
