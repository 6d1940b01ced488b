"""Quality rules for documents: counts within each text, and line frequency across a host.

Menus, licence notes and cookie banners recur on a host's pages. Every line is
normalised and hashed, the documents that hold it are counted per host, lines
above the limit are removed, and a document that loses most of its words with
them is rejected as depleted.

Copies need care: in a family of a thousand near copies every line is frequent,
yet none is boilerplate. Near copies therefore count as one document, and every
other text counts in full, however much of it is boilerplate. Texts are near
copies if 75 % of the union of their 3-word shingles is common to both; scattered
edits touch few of these, while pages that share a menu differ in all the rest.
Which copy stays is left to deduplication.

Everything is DataFrame expressions; no Python runs on the executors. Lines
travel as (text key, line key, words), never as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.llm.components import connected_components
from dockstat.llm.near_duplicates import MIN_SHARED, confirmed, inverted_lists, listed_pairs, sent_if_few
from dockstat.llm.text import SPACE, WORD, group_key, let
from dockstat.session import checkpoint_root, stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
# Smallest shingle hashes by which near copies meet. Only families above the limit of
# documents matter, and there each text has many others to meet.
SKETCH = 16


def _repeated_words(words: Column) -> Column:
    """Words covered by a 3-word window that the text holds twice or more.

    Windows are compared by 64-bit hash: each is paired with its position, the
    pairs are sorted, and equal neighbours mark repeated windows.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("key"), i.alias("at")
        ),
    )
    repeated = let(
        F.sort_array(windows),
        lambda s: F.filter(
            s,
            lambda x, k: x["key"].eqNullSafe(F.get(s, k - 1)["key"])
            | x["key"].eqNullSafe(F.get(s, k + 1)["key"]),
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct(
            (acc["covered"] + F.least(F.lit(3), at - acc["last"])).alias("covered"), at.alias("last")
        ),
        lambda acc: acc["covered"],
    )


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    A null or empty text counts 0 everywhere. Columns of these names in
    ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    by_word = let(
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")),
    )
    dup_lines = let(
        F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD)),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )
    length = F.length(body)
    return docs.withColumn("_by_word", by_word).withColumns({
        "n_words": F.col("_by_word.n"),
        "word_chars": F.length(F.translate(body, BLANKS, "")).cast("long"),
        "n_symbols": (length - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": dup_lines.cast("long"),
        "n_repeat_words": F.col("_by_word.repeated"),
    }).drop("_by_word")


def fails_base_rules(min_words: int = 50, max_repeated_pct: int = 50) -> Column:
    """Too short, or more than ``max_repeated_pct`` percent of its words in repeated windows."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words")
    )


def _line_key(host: Column, line: Column) -> Column:
    """Hash of a host's line, blind to case, digits and spacing."""
    plain = F.regexp_replace(F.regexp_replace(line, SPACE, " "), "[0-9]+", "0")
    return F.xxhash64(group_key(host), F.lower(F.trim(plain)))


def _text_key(host: Column, text: Column) -> Column:
    return F.xxhash64(group_key(host), text)


def _near_copies(texts: DataFrame, among: DataFrame) -> DataFrame:
    """``text_key`` and ``family`` of the ``texts`` (text_key, text) with near copies ``among`` some keys."""
    shingles = let(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)),
        lambda w: F.array_distinct(F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(1))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))),
    )
    sets = texts.select(F.col("text_key").alias("id"), shingles.alias("shingles"))
    # Sketches are cut before rows move, so no text does.
    sketches = sets.select(
        "id", F.size("shingles").alias("n"), F.slice(F.sort_array("shingles"), 1, SKETCH).alias("sketch")
    ).dropDuplicates(["id"]).join(among.withColumnRenamed("text_key", "id"), "id", "left_semi").transform(stored)
    pairs = listed_pairs(inverted_lists(sketches, MIN_SHARED).transform(stored)).transform(stored)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().transform(stored).transform(sent_if_few)
    met = sets.join(paired, "id", "left_semi").dropDuplicates(["id"]).transform(stored)
    return connected_components(confirmed(pairs, met)).select(
        F.col("node").alias("text_key"), F.col("component").alias("family"))


def frequent_lines(docs: DataFrame, host: str = "source", text: str = "text",
                   max_documents: int = 10) -> DataFrame:
    """What each distinct text of a host loses to lines above the limit.

    Returns ``text_key``, ``lines`` (keys of its frequent lines), ``removed``
    and ``words`` (words in its frequent and in all of its distinct lines), for
    texts that hold at least one such line.
    """
    checkpoint_root(docs.sparkSession)
    h, t = F.col(host), F.col(text)
    lines = F.transform(
        F.filter(F.split(t, "\n", -1), lambda line: line.rlike(WORD)),
        lambda line: F.struct(_line_key(h, line).alias("line"),
                              F.regexp_count(line, F.lit(WORD)).alias("n")),
    )
    # Copies of a text have the same keys, so they are one document here.
    held = (
        docs.where(t.isNotNull())
        .select(_text_key(h, t).alias("text_key"), F.explode(F.array_distinct(lines)).alias("l"))
        .groupBy("text_key", F.col("l.line").alias("line"))
        .agg(F.max("l.n").alias("n"))
        .transform(stored)
    )
    counted = held.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
    above = held.join(
        counted.where(F.col("documents") > max_documents).select("line"), "line"
    ).transform(stored)
    texts = docs.where(t.isNotNull()).select(_text_key(h, t).alias("text_key"), t.alias("text"))
    families = _near_copies(texts, above.select("text_key").distinct())
    frequent = (
        above.join(families, "text_key", "left")
        .select("line", F.coalesce("family", "text_key").alias("document")).distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_documents).select("line")
    )
    words = held.groupBy("text_key").agg(F.sum("n").alias("words"))
    return above.join(frequent, "line").groupBy("text_key").agg(
        F.collect_list("line").alias("lines"), F.sum("n").alias("removed"),
    ).join(words, "text_key")


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text",
                    max_documents: int = 10, max_removed_share: float = 0.7) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``frequent_lines`` and ``kept``.

    ``kept`` is false when the base rules fail or when frequent lines hold more
    than ``max_removed_share`` of the words of the text's distinct lines. Rows
    with a null or empty text fail the base rules; repeated rows share one
    verdict; a null host is a host of its own. No row is added or lost.
    """
    losses = frequent_lines(docs, host, text, max_documents).select(
        F.col("text_key").alias("_text_key"), F.col("lines").alias("_lines"),
        (F.col("removed") > max_removed_share * F.col("words")).alias("_depleted"),
    )
    judged = with_text_counts(docs, text).withColumn("_text_key", _text_key(F.col(host), F.col(text)))
    return (
        judged.join(losses, "_text_key", "left")
        .withColumn("base_failed", fails_base_rules())
        .withColumn("frequent_lines", F.coalesce("_lines", F.array().cast("array<bigint>")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("_depleted", F.lit(False)))
        .drop("_text_key", "_lines", "_depleted")
    )


def clean_documents(docs: DataFrame, host: str = "source", text: str = "text", **limits) -> DataFrame:
    """The kept documents without their frequent lines; columns as in ``docs``.

    An ``n_chars`` column is brought up to date with the shorter text.
    """
    judged = judge_documents(docs, host, text, **limits).where("kept")
    rest = F.filter(
        F.split(F.col(text), "\n", -1),
        lambda line: ~F.array_contains("frequent_lines", _line_key(F.col(host), line)),
    )
    shorter = F.when(F.size("frequent_lines") > 0, F.array_join(rest, "\n")).otherwise(F.col(text))
    cleaned = judged.withColumn(text, shorter)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.length(text).cast(kind))
    return cleaned.select(*docs.columns)
