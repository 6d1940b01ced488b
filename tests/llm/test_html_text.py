"""Main texts of small pages, and cuts against trying every labelling."""

from __future__ import annotations

import itertools
import random

from dockstat.llm.html_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<!-- <p>hidden</p> --><main><article><h1>Head &amp; line</h1><p><b>First
  part<br>goes on.<p>Short.</p><div class="ad">Buy a great many very useful things here today</div>
<script>var t = "</p>";</script><p title="a>b">Caf&eacute; &lt;end&gt;</p></article>
<section id="comments"><article><p>I read this with great interest, thank you all.</p></article></section></main>
<aside>Related</aside><form><p>Sign up</p></form><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Head & line First part goes on. Short. Café <end>"
    assert [main_text(h) for h in (None, "", "<nav>Menu</nav>", "<script>never closed")] == [""] * 4


def test_wrappers_and_open_elements_lose_no_article():
    article = "<article><p>The whole story is told here in a few words.</p></article>"
    comments = "<div class='comments'><article><p>I read this with great interest, thank you all.</p></article></div>"
    text = "The whole story is told here in a few words."
    for page in (f"<body><form id=aspnetForm><nav>Menu</nav>{article}{comments}</form>",
                 f"<body><div class='layout has-sidebar'>{article}{comments}<aside>Related</aside></div>",
                 f"<html><head><title>Title</title><body>{article}",
                 f"<head><meta charset=utf-8><title>Title</title>{article}",
                 f"<svg class='x'/>{article}<svg><text>Drawn</text></svg>"):
        assert main_text(page) == text, page


def test_cut_is_the_cheapest_labelling():
    rnd = random.Random(4)
    for _ in range(40):
        n = rnd.randrange(1, 8)
        evidence = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = {(i, j): rnd.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if rnd.random() < 0.5}

        def cost(keep):
            return sum(abs(e) for e, k in zip(evidence, keep) if (e > 0) != k) + sum(
                w for (i, j), w in edges.items() if keep[i] != keep[j])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(minimum_cut(evidence, edges)) - best) < 1e-6


def test_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "u", PAGE, "x"), (1, None, None, "x")], "page_id int, url string, html string, text string")
    got = extract_main_text(df).collect()
    assert extract_main_text(df).columns == ["page_id", "url", "text", "n_chars"]
    assert [r.n_chars for r in got] == [len(r.text) for r in got] and got[1].text == ""
    assert extract_main_text(df.limit(0)).count() == 0
