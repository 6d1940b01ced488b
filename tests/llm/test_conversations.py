"""Conversation repair against trying every sequence of edits. All turns are made up for the tests."""

import hashlib
import random
from heapq import heappop, heappush

import pytest

from dockstat.llm import conversations as C


def by_trying_everything(rows: list[C.Row]) -> tuple[int, str]:
    """The cheapest (cost, audit) from a queue of all edit sequences in order."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, i, roles = heappop(queue)
        if i == len(rows) and roles[roles[:1] == "s":] == "ua" * (len(roles) // 2) and roles != "s":
            return cost, audit
        if roles[1:].count("s") or "uu" in roles or "aa" in roles or roles[:1] == "a" or "sa" in roles:
            continue
        if len(roles) < len(rows) + 3:
            for r in "ua":
                heappush(queue, (cost + 3, audit + "I", i, roles + r))
        if i < len(rows):
            heappush(queue, (cost + 4, audit + "D", i + 1, roles))
            if not rows[i].must_go:
                extra = rows[i].surcharge
                heappush(queue, (cost + extra, audit + "K", i + 1, roles + (rows[i].role[:1] or "?")))
                for r in "ua":
                    heappush(queue, (cost + 3 + extra, audit + "R", i + 1, roles + r))
            else:
                continue
    raise AssertionError


def drawn_rows(draw: random.Random, n: int) -> list[C.Row]:
    return [C.Row(draw.choice(["user", "assistant", "system", "tool", "", "user", "assistant"]), str(i),
                  draw.choice(["", "", "", "truncated", "blank"])) for i in range(n)]


@pytest.mark.parametrize("run", [1, 2, 48])
def test_search_equals_trying_everything(run):
    draw = random.Random(run)
    for _ in range(150):
        rows = drawn_rows(draw, draw.randrange(6))
        prefixes = [C.Prefix(0, C.START, None, hashlib.sha256())]
        cuts = list(range(0, max(len(rows), 1), run))
        for at in cuts:
            prefixes = C.extend(prefixes, rows[at:at + run], last=at == cuts[-1])
        assert (prefixes[0].cost, C._joined(prefixes[0].audits)) == by_trying_everything(rows), rows


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    return {r.conv_id: r for r in C.repair_conversations(table).collect()}


def test_report_of_faulty_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", None), (1, 1, "assistant", "Hello.", None),
        (2, 5, "user", "Hi.", None), (2, 7, "user", "Still there?", None), (2, 9, "assistant", "Yes", None),
        (3, 0, "user", "Twice.", None), (3, 0, "user", "Twice.", None), (3, 1, "assistant", "Once.", None),
        (None, None, None, None, None), (None, None, "user", "x.", "y"),
    ]
    got = repaired(spark, rows)
    assert len(got) == 4
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello."))
    assert got[2][1:] == (2, 0, 0, 1, 1, 6, "KIKK", digest("user:Hi.\nassistant:\nuser:Still there?\nassistant:Yes"))
    assert got[3][1:] == (0, 0, 1, 0, 1, 4, "KDK", digest("user:Twice.\nassistant:Once."))
    assert got[None][1:] == (0, 1, 0, 0, 1, 7, "DKI", digest("user:x.\nassistant:"))


def test_a_very_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"{i % 5000}.", None) for i in range(20_000)]
    got = repaired(spark, rows)[1]
    assert got.duplicate > 0 and len(got.audit.replace("I", "")) == 20_000
    assert repaired(spark, []) == {}
