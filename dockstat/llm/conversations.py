"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn, then user and assistant in
turns, ending with the assistant. Each row may be kept, given another role or
deleted, and empty turns may be inserted. The cheapest sequence of edits is found
by depth-first branch and bound:

* An explicit stack holds prefixes of edits, the most promising on top.
* Suffix lower bounds say what the remaining rows cost at least.
* The incumbent, the best complete repair so far by (cost, audit), cuts off
  prefixes that can't beat it.
* A dominance table keeps the best prefix per node, which is a row and the state
  of the conversation before it. Worse prefixes to a node are dropped. When the
  stack is empty, the incumbent is proven best.

Conversations are searched in runs of ``RUN`` rows. The best prefix per state at
the end of a run starts the next one and carries a hash of its repaired text, so
a conversation of any length streams through its task in bounded memory. One
conversation is one sequence whose hash covers its texts in order, and can't be
shared among tasks; different conversations are spread over all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockstat.llm.text import group_key

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
# States of a repaired conversation: nothing yet, after the system turn, after a user turn, after an answer.
START, OPENED, ASKED, ANSWERED = range(4)
FOLLOWS = {"su", "ua", "au"}
RUN = 48  # rows searched together
# An end state of a run can be turned into any other for less than this.
DETOUR = 2 * INSERT_COST + DELETE_COST
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@dataclass(frozen=True)
class Row:
    role: str
    text: str
    fault: str  # "", "blank", "duplicate" or "truncated"

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def surcharge(self) -> int:
        return TRUNCATED_COST if self.fault == "truncated" else 0


@dataclass(frozen=True)
class Prefix:
    """Edits up to the end of a run: their cost, the state they lead to and the text they give."""

    cost: int
    state: int
    audits: tuple  # (earlier audits, audit of this run), nested
    digest: object


def _next(state: int) -> tuple[int, str]:
    """The state after the turn that has to come next, and that turn's role."""
    return (ANSWERED, "assistant") if state == ASKED else (ASKED, "user")


def _kept(state: int, role: str) -> int | None:
    """The state after keeping a row, or None where its role can't stand."""
    if role[:1] == "s":
        return OPENED if state == START else None
    after, wanted = _next(state)
    return after if role[:1] == wanted[0] else None


def lower_bounds(rows: list[Row]) -> list[int]:
    """What the rows from each place on cost at least, whatever comes before.

    Every row has a price of its own. Two neighbours whose roles can't follow
    each other cost an edit, even if both are sound.
    """
    def least(row: Row) -> int:
        if row.must_go:
            return DELETE_COST
        return min(DELETE_COST, row.surcharge + (0 if row.role[:1] in ("s", "u", "a") else REROLE_COST))

    bounds = [0] * (len(rows) + 2)
    for i in range(len(rows) - 1, -1, -1):
        bounds[i] = least(rows[i]) + bounds[i + 1]
        if i + 1 < len(rows) and rows[i].role[:1] + rows[i + 1].role[:1] not in FOLLOWS:
            bounds[i] = max(bounds[i], min(REROLE_COST, INSERT_COST) + bounds[i + 2])
    return bounds


def search(rows: list[Row], entries: list[tuple[int, int]], last: bool) -> dict[int, tuple[int, int, str]]:
    """The best edits of a run that lead to each end state, as (cost, entry, audit).

    ``entries`` are (cost, state) of the prefixes that lead here, in order of
    their audits. The ``last`` run ends in sound conversations only.
    """
    bounds = lower_bounds(rows)
    table: dict[tuple[int, int], tuple[int, int, str]] = {}
    incumbent = None
    stack = []

    def reach(i: int, state: int, prefix: tuple[int, int, str]) -> None:
        if (i, state) not in table or prefix < table[i, state]:
            table[i, state] = prefix
            found.append((i, state, prefix))

    found: list = []
    for entry, (cost, state) in enumerate(entries):
        reach(0, state, (cost, entry, ""))
    while found or stack:
        # The cheapest continuation goes on top.
        stack += sorted(found, key=lambda node: (node[2][0] + bounds[node[0]], node[2]), reverse=True)
        found.clear()
        i, state, prefix = stack.pop()
        cost, entry, audit = prefix
        slack = 0 if last else DETOUR
        if table[i, state] < prefix or (incumbent and cost + bounds[i] > incumbent[0] + slack):
            continue
        if i == len(rows) and (not last or state in (START, ANSWERED)):
            incumbent = min(incumbent or prefix, prefix)
        after, _ = _next(state)
        if i < len(rows):
            row = rows[i]
            reach(i + 1, state, (cost + DELETE_COST, entry, audit + DELETE))
            if row.must_go:
                continue  # an insertion can as well follow the deletion
            kept = _kept(state, row.role)
            if kept is not None:
                reach(i + 1, kept, (cost + row.surcharge, entry, audit + KEEP))
            reach(i + 1, after, (cost + REROLE_COST + row.surcharge, entry, audit + REROLE))
        if i < len(rows) or last:
            reach(i, after, (cost + INSERT_COST, entry, audit + INSERT))
    ends = {state: prefix for (i, state), prefix in table.items() if i == len(rows)}
    if last:
        return {state: prefix for state, prefix in ends.items() if prefix == incumbent and state in (START, ANSWERED)}
    return ends


def _apply(rows: list[Row], audit: str, state: int, digest) -> None:
    """Add the repaired rows to a digest, one line each."""
    at = iter(rows)
    for edit in audit:
        row = None if edit == INSERT else next(at)
        if edit == DELETE:
            continue
        if edit == KEEP:
            after, role = _kept(state, row.role), row.role
        else:
            after, role = _next(state)
        line = f"{role}:{row.text if row else ''}"
        digest.update((line if state == START else "\n" + line).encode())
        state = after


def extend(prefixes: list[Prefix], rows: list[Row], last: bool) -> list[Prefix]:
    """The best prefixes after a further run of rows, in order of their audits."""
    ends = search(rows, [(p.cost, p.state) for p in prefixes], last)
    out = []
    for state, (cost, entry, audit) in sorted(ends.items(), key=lambda e: e[1][1:]):
        digest = prefixes[entry].digest.copy()
        _apply(rows, audit, prefixes[entry].state, digest)
        out.append(Prefix(cost, state, (prefixes[entry].audits, audit), digest))
    return out


def _joined(audits: tuple | None) -> str:
    parts = []
    while audits:
        audits, part = audits
        parts.append(part)
    return "".join(reversed(parts))


def _report(turns: Iterator[tuple]) -> tuple:
    """Counts and best repair of one conversation given as ordered (turn, role, text, seen)."""
    prefixes = [Prefix(0, START, None, hashlib.sha256())]
    faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
    held: list[Row] = []
    first = before = None
    distinct = illegal = 0
    role_before = None
    for turn, role, text, seen in turns:
        if turn is not None and turn != before:
            first, before, distinct = turn if first is None else first, turn, distinct + 1
        if role_before is not None and role_before[:1] + role[:1] not in FOLLOWS:
            illegal += 1
        role_before = role
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if seen > 1 else "" if end in ".!?" else "truncated"
        faults[fault] += 1
        if len(held) == RUN:
            prefixes, held = extend(prefixes, held, last=False), []
        held.append(Row(role, text, fault))
    best = extend(prefixes, held, last=True)[0]
    gaps = before - first + 1 - distinct if distinct else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, best.cost,
            _joined(best.audits), best.digest.hexdigest())


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    Rows are taken by turn (whole numbers, null first), then role and text. The
    first fault of a row counts: blank, duplicate (role and text came before) or
    truncated (its last visible character doesn't end a sentence). ``gaps`` are
    missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has one letter per edit in order: Keep, Rerole, Delete,
    Insert; of equally cheap repairs the first by alphabet wins.
    ``repaired_sha256`` hashes the repaired lines ``role:text``. A null role or
    text is one space, a null id is a conversation of its own, repeated rows are
    duplicates, other columns are ignored, and an empty table gives no rows.
    """
    columns = ["conv_id", "turn", "role", "text"]
    plain = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # Hashing rows by conversation serves the window, the order and the search.
    seen = F.row_number().over(Window.partitionBy("_conv", "role", "text").orderBy("turn"))
    ordered = (
        plain.withColumn("_conv", group_key(F.col("conv_id"))).repartition("_conv").withColumn("_seen", seen)
        .sortWithinPartitions("_conv", "turn", "role", "text", "_seen").select("_conv", *columns, "_seen")
    )
    kind = plain.schema["conv_id"].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"conv_id {kind}, {REPORT}"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)

        for (_, conv), own in groupby(rows(batches), key=lambda row: row[:2]):
            done.append((conv, *_report(row[2:] for row in own)))
            if len(done) == 1000:
                yield packed()
                done = []
        yield packed()

    return ordered.mapInArrow(repair, f"conv_id {kind}, {REPORT}")
