"""Quality scores from two classifiers that teach each other.

Labels are few, documents many. One classifier sees what a text is made of, the
other only what the page's record says: source, language, length and layout. In
each round both label the unlabelled documents they are surest of, and each
learns from the other's labels. At the end both are calibrated on held-out
labels, and a weighted sum of their calibrated log-odds scores every document.

Only labelled documents are sampled (``Limits``); the driver fits on these and on
the pseudo-labelled ones. Every round scores all unlabelled documents on Spark and
takes the surest of them all. Their features are stored once, as a few numbers a
document. The fitted weights become column expressions, so the final scoring is a
single scan without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.llm.text import WORD, group_key, let
from dockstat.session import checkpoint_root

# Each source has a slot in two tables. Two sources rarely share both, so each has a weight of its own.
SLOTS = 128
TABLES = 3  # two for sources, one for languages
SURE = math.log(9)  # log-odds of a chance of 90 %


@dataclass(frozen=True)
class Limits:
    """Bounds of the fitting."""

    labelled: int = 20_000  # labelled documents, the first by hash of their id
    rounds: int = 5
    per_round: int = 500  # pseudo-labels that each classifier gives per round


@dataclass(frozen=True)
class View:
    """A linear classifier: log-odds are ``bias + weights . (x - mean) / scale``."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights + self.bias


def content_features(text: Column) -> Column:
    """Array of shares that describe a text's words and characters; null is empty."""
    body = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(body), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)) / length

    def of_words(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        return F.array(F.size(F.array_distinct(words)) / n, F.size(F.array_distinct(pairs)) / n,
                       F.log1p(F.size(words)))

    marks = F.array(share(r"[#*$%&|<>]"), share(r"\p{Lu}"), share(r"[0-9]"), share(r"!"), share(r"[.,;:?]"),
                    share(r"[\x20\x09-\x0D]"))
    return F.concat(let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), of_words), marks)


def page_features(text: Column) -> Column:
    """Array from a page's layout: its length and lines."""
    length = F.log1p(F.coalesce(F.length(text), F.lit(0)))
    lines = F.log1p(F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0)))
    return F.array(length, lines, length * length)


def record_slots(source: Column, lang: Column) -> Column:
    """Numbers of the slots that stand for a page's source and language."""
    keys = (F.xxhash64(group_key(source)), F.xxhash64(F.lit(1), group_key(source)), F.xxhash64(group_key(lang)))
    return F.array(*[(F.pmod(k, F.lit(SLOTS)) + i * SLOTS).cast("int") for i, k in enumerate(keys)])


def fit_view(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> View:
    """Logistic regression with a ridge penalty by Newton steps."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.hstack([np.clip((x - mean) / scale, -50, 50), np.ones((len(x), 1))])
    w, penalty = np.zeros(z.shape[1]), np.r_[np.full(x.shape[1], ridge), 1e-6]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) + penalty * w
        bend = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return View(w[:-1], float(w[-1]), mean, scale)


def _matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The content view and the page view of feature rows."""
    def dense(name: str) -> np.ndarray:
        flat = rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(rows.num_rows, -1) if rows.num_rows else np.empty((0, 0))

    slots = np.zeros((rows.num_rows, TABLES * SLOTS))
    if rows.num_rows:
        np.put_along_axis(slots, dense("slots").astype(int), 1, axis=1)
    return dense("content"), np.hstack([dense("page"), slots]) if rows.num_rows else slots


def _log_odds(view: View, features: Column, slots: Column | None = None) -> Column:
    """A view's log-odds as a column expression."""
    slope = view.weights / view.scale
    bias = view.bias - float(view.mean @ slope)
    n = len(slope) - (TABLES * SLOTS if slots is not None else 0)
    products = F.zip_with(features, F.array(*[F.lit(float(w)) for w in slope[:n]]), lambda x, w: x * w)
    odds = F.aggregate(products, F.lit(bias), lambda a, x: a + x)
    if slots is None:
        return odds
    weights = F.array(*[F.lit(float(w)) for w in slope[n:]])
    return odds + F.aggregate(slots, F.lit(0.0), lambda a, i: a + F.get(weights, i))


def _surest(pool: DataFrame, views: tuple[View, View], bad: int, good: int) -> pa.Table:
    """The documents of the whole pool that each view is surest are bad or good, surest first."""
    scored = pool.withColumns({"_0": _log_odds(views[0], F.col("content")),
                               "_1": _log_odds(views[1], F.col("page"), F.col("slots"))})
    ends = [
        scored.select("key", "content", "page", "slots", F.lit(teacher).alias("teacher"), F.col(f"_{teacher}").alias("odds"))
        .where(sure).orderBy(order, "key").limit(n)
        for teacher in (0, 1) for sure, order, n in (
            (F.col("odds") < -SURE, F.col("odds").asc(), bad), (F.col("odds") > SURE, F.col("odds").desc(), good))
    ]
    return reduce(DataFrame.unionByName, ends).toArrow()


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: DataFrame,
             limits: Limits = Limits()) -> tuple[View, View]:
    """Fit one classifier per view; each learns from the other's surest pseudo-labels.

    ``pool`` holds the features of all unlabelled documents. Both classes get
    pseudo-labels in the proportion of the true labels.
    """
    fitted = tuple(fit_view(x, y) for x in labelled)
    good = round(limits.per_round * y.mean())
    bad = limits.per_round - good
    taught: tuple[dict, dict] = ({}, {})  # by pupil: key to features and pseudo-label
    for done in range(limits.rounds):
        # Earlier pseudo-labels can come first again, so there must be room for them.
        rows = _surest(pool, fitted, bad * (done + 1), good * (done + 1))
        views, room = _matrices(rows), {(t, sign): n for t in (0, 1) for sign, n in ((False, bad), (True, good))}
        for i, (key, teacher, odds) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("key", "teacher", "odds")))):
            own = taught[1 - teacher]
            if key not in own and room[teacher, odds > 0]:
                room[teacher, odds > 0] -= 1
                own[key] = views[1 - teacher][i].copy(), odds > 0
        fitted = tuple(fit_view(np.vstack([x, *(f for f, _ in own.values())]), np.r_[y, [g for _, g in own.values()]])
                       for x, own in zip(labelled, taught))
    return fitted


def _features(text: str, source: str, lang: str) -> dict[str, Column]:
    return {"content": content_features(F.col(text)), "page": page_features(F.col(text)),
            "slots": record_slots(F.col(source), F.col(lang))}


def _examples(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, source: str, lang: str,
              limits: Limits) -> tuple[DataFrame, DataFrame]:
    """Features of the labelled sample, one row per id, and of all other distinct pages."""
    checkpoint_root(docs.sparkSession)
    known = labels.where(F.col(doc_id).isNotNull() & F.col("quality").isNotNull()).groupBy(
        F.col(doc_id).alias("id")).agg(F.max("quality").cast("double").alias("y")).orderBy(
        F.xxhash64("id"), "id").limit(limits.labelled)
    features = _features(text, source, lang)
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text, source, lang).alias("key"),
                       *[c.alias(name) for name, c in features.items()])
    rows = rows.join(F.broadcast(known), "id", "left").checkpoint()
    sample = rows.where("y IS NOT NULL").groupBy("id").agg(
        F.min(F.struct("key", "y", *features)).alias("r")).select("r.*").orderBy("key")
    return sample, rows.where("y IS NULL").select("key", *features).dropDuplicates(["key"]).checkpoint()


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", lang: str = "lang", limits: Limits = Limits(),
                    threshold: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with ``content_score``, ``page_score``, ``score`` and ``kept``.

    Scores are chances from 0 to 1 that ``labels.quality`` would be 1; ``kept``
    says whether ``score`` reaches ``threshold``. Null labels are ignored, and of
    several labels of a document the best counts. Without labels of both classes
    nothing can be learned and every score is 1. Columns of these names are
    replaced.
    """
    added = ("content_score", "page_score", "score", "kept")
    docs = docs.drop(*added)
    sample, pool = _examples(docs, labels, doc_id, text, source, lang, limits)
    rows = sample.toArrow()
    (a, b), y = _matrices(rows), rows.column("y").to_numpy()
    if len(np.unique(y)) < 2 or len(y) < 10:
        return docs.withColumns({c: F.lit(1.0) for c in added[:3]} | {"kept": F.lit(True)})
    held = np.arange(len(y))[::5]
    taught = np.setdiff1d(np.arange(len(y)), held)
    if len(np.unique(y[taught])) < 2 or len(np.unique(y[held])) < 2:
        held = taught = np.arange(len(y))
    views = co_train((a[taught], b[taught]), y[taught], pool, limits)
    odds = [v.log_odds(x[held])[:, None] for v, x in zip(views, (a, b))]
    alone, both = [fit_view(o, y[held]) for o in odds], fit_view(np.hstack(odds), y[held])

    def chance(view: View, *odds: str) -> Column:
        return 1 / (1 + F.exp(-_log_odds(view, F.array(*odds))))

    # The features travel in one column, so that no column of ``docs`` is hidden.
    features = F.struct(*[c.alias(name) for name, c in _features(text, source, lang).items()])
    content = _log_odds(views[0], F.col("_f.content"))
    page = _log_odds(views[1], F.col("_f.page"), F.col("_f.slots"))
    return (
        docs.withColumn("_f", features).withColumns({"_a": content, "_b": page})
        .withColumns({"content_score": chance(alone[0], "_a"), "page_score": chance(alone[1], "_b"),
                      "score": chance(both, "_a", "_b")})
        .withColumn("kept", F.col("score") >= threshold).drop("_f", "_a", "_b")
    )
