"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. Cues from a block's surroundings (tags, class
and id words) and from its own text (length, share of link text) say what it
would cost to call the block content or boilerplate. Neighbouring blocks, and
more so neighbours in the same container, cost extra when their labels differ.
The cheapest labelling of the whole page is a minimum cut between a content and
a boilerplate terminal, found by maximum flow. A short paragraph amid an article
thus stays, and a wordy advert inside it goes.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|svg|iframe|object|select|button|textarea)\b[^>]*+"
    r"(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that hold other blocks; their cues count for everything inside.
CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form header "
    "main menu nav ol section table ul".split())
# Elements that only separate blocks.
BREAKS = CONTAINERS | frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li p pre summary tbody td "
    "tfoot th thead title tr".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo promotion recommended "
    "related reply replies respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget".split())

# Evidence for content (above 0) or boilerplate (below 0), and costs of a differing neighbour.
INSIDE_CONTENT, INSIDE_BOILERPLATE, PER_WORD, MOST_FOR_LENGTH, ALL_LINKS = 4.0, -8.0, 0.05, 2.0, -3.0
NO_CONTAINER = -0.5
SAME_CONTAINER, ADJACENT = 1.0, 0.25


def _cue(tag: str, attributes: str, inside: int) -> int:
    """1 for a content container, -1 for boilerplate, else what surrounds it says.

    Boilerplate holds for all that is inside it, unless it turns out to wrap the
    page's content. The header of an article is part of the article; any other
    header is the page's.
    """
    words = {w.lower() for m in LABELS.finditer(attributes) for w in LABEL_WORD.findall(m[1] or m[2] or m[3] or "")}
    if inside < 0 or tag == "body":
        return inside
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS or tag == "header" and not inside:
        return -1
    return 1 if tag in CONTENT_TAGS or words & CONTENT_WORDS else inside


def _cues(containers: list[tuple[str, str, int]], words: list[int]) -> list[int]:
    """The cue of each container (tag, attributes, parent), given the words directly in it.

    Some pages have all their content inside a form or a container named after
    its sidebar. If every article or main container lies in boilerplate, the one
    with the fewest such containers around it, or else the most words, is the
    page's content, and what surrounds it is a wrapper without a cue. Articles
    among comments thus stay comments. Elements that are boilerplate by their
    meaning, such as asides, never wrap content.
    """
    total = list(words)
    for i in range(len(containers) - 1, 0, -1):
        total[containers[i][2]] += total[i]

    def judged(wrappers: set[int]) -> list[int]:
        cues = [0]
        for i, (tag, attributes, parent) in enumerate(containers[1:], 1):
            cues.append(cues[parent] if i in wrappers else _cue(tag, attributes, cues[parent]))
        return cues

    cues = judged(set())
    if any(c > 0 and n for c, n in zip(cues, total)):
        return cues
    found = []
    for i, (tag, attributes, parent) in enumerate(containers):
        if total[i] and _cue(tag, attributes, 0) > 0:
            around = set()
            while parent:
                outer, labels, above = containers[parent]
                if _cue(outer, labels, 0) < 0:
                    around.add(parent)
                parent = above
            if not any(containers[w][0] in BOILERPLATE_TAGS - {"form"} for w in around):
                found.append((tag not in CONTENT_TAGS, len(around), -total[i], i, around))
    if found:
        return judged(min(found)[-1])
    # A form around most of the page's words is a wrapper too.
    return judged({i for i, c in enumerate(containers) if c[0] == "form" and 2 * total[i] > total[0]
                   and any(p == i for _, _, p in containers)})


def text_blocks(html: str) -> list[tuple[str, int, int, float]]:
    """(text, container number, cue, share of link text) of each block with text."""
    blocks, parts, linked, length = [], [], 0, 0
    stack, containers, links, at = [("", 0)], [("", "", 0)], 0, 0

    def close() -> None:
        nonlocal linked, length
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1][1], linked / max(length, 1)))
        parts.clear()
        linked = length = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            length += m.start() - at
            linked += (m.start() - at) * bool(links)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            close()
            links = 0
            if tag in CONTAINERS and not m[2]:
                containers.append((tag, m[4], stack[-1][1]))
                stack.append((tag, len(containers) - 1))
            elif m[2] and any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    parts.append(html[at:])
    close()
    words = [0] * len(containers)
    for text, container, _ in blocks:
        words[container] += text.count(" ") + 1
    cues = _cues(containers, words)
    return [(text, container, cues[container], share) for text, container, share in blocks]


def _evidence(text: str, cue: int, linked: float) -> float:
    surroundings = INSIDE_CONTENT if cue > 0 else INSIDE_BOILERPLATE if cue < 0 else NO_CONTAINER
    return surroundings + min(MOST_FOR_LENGTH, PER_WORD * (text.count(" ") + 1)) + ALL_LINKS * linked


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (True: content) that minimise the evidence against them plus cut edges.

    Maximum flow from the content terminal to the boilerplate terminal along
    shortest augmenting paths; blocks still reachable from the source are content.
    """
    n = len(evidence)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, e in enumerate(evidence):
        a, b = (source, i) if e > 0 else (i, sink)
        room[a][b], room[b][a] = abs(e), 0.0
    for (i, j), w in edges.items():
        room[i][j] = room[j][i] = w
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return [i in came for i in range(n)]
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] += flow


def _neighbours(blocks: list[tuple]) -> dict[tuple[int, int], float]:
    """Each block is tied to the one before it, and to the one before in its container."""
    edges, last = {}, {}
    for i, (_, container, _, _) in enumerate(blocks):
        if i:
            edges[i - 1, i] = ADJACENT
        if container in last:
            edges[last[container], i] = SAME_CONTAINER
        last[container] = i
    return edges


def _settled(evidence: list[float], edges: dict[tuple[int, int], float]) -> bool:
    """Whether each block's own evidence outweighs all that its neighbours could add."""
    pull = [0.0] * len(evidence)
    for (i, j), w in edges.items():
        pull[i] += w
        pull[j] += w
    return all(abs(e) > p for e, p in zip(evidence, pull))


def main_text(html: str | None) -> str:
    """The page's main text: its content blocks in page order, joined by one space."""
    blocks = text_blocks(html or "")
    evidence = [_evidence(text, cue, linked) for text, _, cue, linked in blocks]
    edges = _neighbours(blocks)
    # No cut can then be cheaper than following the evidence.
    keep = [e > 0 for e in evidence] if _settled(evidence, edges) else minimum_cut(evidence, edges)
    return " ".join(b[0] for b, k in zip(blocks, keep) if k)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row of ``pages`` with ``text`` (empty if none) in place of its html, and ``n_chars``.

    A null or empty page has an empty text. Other columns pass through; columns
    of the two names are replaced.
    """
    rest = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("_html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*rest, "text", "n_chars"])

    source = pages.select(*rest, F.col(html).alias("_html"))
    kinds = "".join(f"`{c}` {source.schema[c].dataType.simpleString()}, " for c in rest)
    return source.mapInArrow(extract, f"{kinds}text string, n_chars long")
