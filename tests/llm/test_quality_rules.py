"""Text counts against plain Python, and line frequency on small hosts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dockstat.llm.quality_rules import clean_documents, judge_documents, with_text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars int, extra string"


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines, seen, again = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        again += line in seen
        seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered))


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a", "a b c a b c d", "x y\nx y\n\nx y",
             "p q r s p q r t q r s", "## <b> 50% | é è 😀  x", "one\x0btwo\x0cthree\rfour"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for r in with_text_counts(df).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == _counts(r.text), repr(r.text)


def _own(i: int, words: int) -> str:
    """Words that no other page has; digits would be treated alike in lines."""
    return " ".join(chr(97 + i % 26) * (1 + i // 26) + chr(97 + j % 26) * (1 + j // 26) for j in range(words))


def _page(i: int, own_words: int) -> str:
    return f"Home About Contact\n{_own(i, own_words)}\nAll rights 2024"


def _judged(spark, rows, **limits):
    df = spark.createDataFrame([(i, t, s, len(t or ""), "x") for i, (t, s) in enumerate(rows)], SCHEMA)
    return df, {r.doc_id: r for r in judge_documents(df, **limits).collect()}


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    menu = "\n".join(f"menu entry {c} leads to page {c}" for c in "abcdefghij")
    rows = [(_page(i, 60), "a") for i in range(12)]
    rows += [(f"{menu}\n{_own(i + 26, 120)}", "a") for i in range(12)]
    rows += [(menu, "a"), (_page(99, 60), "b"), (None, "a"), ("", None)]
    df, got = _judged(spark, rows, max_documents=10)
    assert all(got[i].kept and len(got[i].frequent_lines) == 2 for i in range(12))
    assert not got[24].kept and not got[24].base_failed
    assert got[25].kept and not got[25].frequent_lines  # another host has its own counts
    assert got[26].base_failed and got[27].base_failed
    cleaned = {r.doc_id: r for r in clean_documents(df).collect()}
    assert cleaned[3].text == _own(3, 60)
    assert cleaned[3].n_chars == len(cleaned[3].text)
    assert clean_documents(df).columns == df.columns and 24 not in cleaned


def test_copies_are_not_boilerplate(spark):
    body = [" ".join(f"l{k}w{j}" for j in range(12)) for k in range(8)]
    exact = [("\n".join(body), "a")] * 30
    near = [("\n".join(body[:k % 8] + [f"changed {k} here"] + body[k % 8 + 1:]), "a") for k in range(30)]
    _, got = _judged(spark, exact + near)
    assert all(r.kept for r in got.values())


def test_pages_that_are_mostly_menu_count_in_full(spark):
    menu = "\n".join(" ".join(f"entry{c}{d}" for d in "abcdefgh") for c in "abcdefghij")
    pages = [(f"{menu}\n{_own(i, 30)}", "a") for i in range(60)]
    # Near copies of one text are one document, so its lines aren't frequent.
    copies = [(f"{_own(99, 200)}\nprinted by {c}", "a") for c in "abcdefghijklmnopqrstuvwxyz"]
    _, got = _judged(spark, pages + copies)
    assert all(len(got[i].frequent_lines) == 10 and not got[i].kept for i in range(60))
    assert all(got[i].kept and not got[i].frequent_lines for i in range(60, len(got)))


def test_empty_table_and_name_clashes(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert judge_documents(df).count() == 0 and clean_documents(df).count() == 0
    clash = spark.createDataFrame([(1, "a b", "s", 3, "x")], SCHEMA).withColumn("n_words", F.lit("?"))
    assert judge_documents(clash).first().n_words == 2
