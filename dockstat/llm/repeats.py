"""Long passages that repeat across documents or within one, to the byte.

A passage is repeated if ``LENGTH`` bytes of it also start somewhere else; on
request, 50 whole words are enough where they are shorter than that. A
suffix array of the corpus would put equal starts side by side; prefix-free
parsing makes that affordable for repetitive text by sorting phrases in place of
bytes. The same idea is spread over a cluster here:

* A rolling hash triggers phrase ends: of the hashes after a byte, the smallest
  one anchors it. Equal passages have equal anchors, so they are cut alike.
* Neighbouring starts with one anchor form a phrase. It has a key, the text that
  all its starts share, and an extent, all the text that they cover.
* Phrases are put in order by key. A key seen once ends the matter: none of its
  starts repeats. An extent seen twice does too: all of its starts repeat.
* Only phrases with one key and several extents, the edges of repeated passages,
  are cut finer and ordered again. The last level has single starts, whose key is
  the passage itself.

Bytes and words have phrases of their own, which are ordered together. Texts travel as phrase hashes (64 bits); whole texts move only where a document
holds repeats. Memory is bounded by blocks, also for a single long text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm.memory import tidy
from dockstat.llm.shingles import scramble
from dockstat.session import checkpoint_root, stored



@dataclass(frozen=True)
class Unit:
    """What passages are measured in."""

    length: int  # of a passage
    reach: int  # starts that one anchor can serve, a power of two
    rolling: int  # units of the rolling hash
    steps: tuple[int, ...]  # starts per phrase from coarse to fine


BYTES = Unit(400, 256, 16, (256, 16, 1))
WORDS = Unit(50, 32, 2, (32, 4, 1))
LENGTH = BYTES.length
BLOCK = 1 << 21  # bytes hashed together
PLACE = np.uint64((1 << 23) - 1)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Starts lie in the bytes from ``start`` to before ``end``; their passages end ``tail`` bytes later.
PHRASES = "id long, start long, end long, tail long, words boolean, key long, extent long"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and powers of an odd base and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    size = BLOCK + 2 * (LENGTH + BYTES.reach) + 2

    def powers(x: int) -> np.ndarray:
        out = np.full(size, np.uint64(x))
        out[0] = 1
        return np.multiply.accumulate(out)

    values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    return values, powers(base), powers(pow(base, -1, 1 << 64))


def _words(text: np.ndarray, begins: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """First byte of each word, the byte after it, and whether a passage shorter than ``LENGTH`` starts there."""
    gap = np.concatenate([[True], SPACE[text], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    begin, end = edges[::2], edges[1::2]
    fits = np.zeros(len(begin), bool)
    if len(begin) >= WORDS.length:
        first, last = begin[:len(begin) - WORDS.length + 1], end[WORDS.length - 1:]
        own = np.searchsorted(begins, first, "right") == np.searchsorted(begins, last - 1, "right")
        fits[:len(first)] = valid[first] & own & (last - first < LENGTH)
    return begin, end, fits


def _phrases(text: np.ndarray, begins: np.ndarray, valid: np.ndarray, unit: Unit, step: int) -> tuple[np.ndarray, ...]:
    """Start, end, tail, key and extent of each phrase of the ``valid`` starts; segments start at ``begins``."""
    values, power, inverse = _tables()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * power[:len(text)], out=sums[1:])
    if unit == WORDS:
        begin, end, valid = _words(text, begins, valid)
        before, upto, shift = sums[begin], sums[end], inverse[begin]
    else:
        begin = np.arange(len(text))
        end = begin + 1
        before, upto, shift = sums[:-1], sums[1:], inverse[:len(text)]
    if not valid.any():
        return (np.empty(0, np.int64),) * 5

    def span(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the bytes from unit a to before unit b."""
        return (upto[b - 1] - before[a]) * shift[a]

    whole = len(begin) - unit.rolling + 1
    rolling = scramble((upto[unit.rolling - 1:] - before[:whole]) * shift[:whole])
    # The smallest hash of each window, with its place in the low bits.
    least = (rolling & ~PLACE) | np.arange(len(rolling), dtype=np.uint64)
    width = 1
    while width < unit.reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    at = np.flatnonzero(valid[:len(least)])
    anchor = (least[at] & PLACE).astype(np.int64)
    part = (anchor - at) // step
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(part) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    last = at[np.append(first[1:], len(at)) - 1]
    first, anchor, part = at[first], anchor[first], part[first]
    core = anchor - part * step
    key = scramble(span(core, core + unit.length - step + 1) + (part + (unit.length << 32)).astype(np.uint64))
    extent = scramble(span(first, last + unit.length) + (anchor - first).astype(np.uint64))
    stop = begin[last] + 1
    return begin[first], stop, end[last + unit.length - 1] - stop, key.view(np.int64), extent.view(np.int64)


def _segments(ids, texts, ranges, unit: Unit) -> Iterator[tuple]:
    """(id, place of the first byte, bytes, first and last start within them), a block at most.

    A byte before the starts tells whether a word begins there, and a space ends the last word.
    """
    for i, text, own in zip(ids, texts, ranges):
        last = len(text) - (0 if unit == WORDS else LENGTH - 1)
        for a, b in [(0, last)] if own is None else own:
            for at in range(a, min(b, last), BLOCK // 4):
                end = min(at + BLOCK // 4, b, last)
                before = min(at, 1)
                yield i, at - before, text[at - before:end + LENGTH - 1] + b" ", before, end - at + before


def _hash_phrases(ids: list, texts: list[bytes], ranges: list, unit: Unit, step: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def hashed() -> pa.RecordBatch:
        text = np.frombuffer(b"".join(s[2] for s in held), np.uint8)
        begins = np.cumsum([0, *(len(s[2]) for s in held)])[:-1]
        valid = np.zeros(len(text) + 1, np.int8)
        np.add.at(valid, begins + [s[3] for s in held], 1)
        np.add.at(valid, begins + [s[4] for s in held], -1)
        start, end, tail, key, extent = _phrases(text, begins, np.cumsum(valid)[:-1] > 0, unit, step)
        own = np.searchsorted(begins, start, "right") - 1
        shift = np.array([s[1] for s in held])[own] - begins[own]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([s[0] for s in held])[own]), pa.array(start + shift), pa.array(end + shift),
             pa.array(tail), pa.array(np.full(len(own), unit == WORDS)), pa.array(key), pa.array(extent)],
            names=["id", "start", "end", "tail", "words", "key", "extent"])

    for segment in _segments(ids, texts, ranges, unit):
        if held and size + len(segment[2]) > BLOCK:
            yield hashed()
            held, size = [], 0
        held.append(segment)
        size += len(segment[2])
    if held:
        yield hashed()


def _phrase_table(texts: DataFrame, units: tuple[Unit, ...], level: int) -> DataFrame:
    """Phrases of ``texts`` (id, text, ranges); null ranges stand for the whole text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids, ranges = some.column("id").to_pylist(), some.column("ranges").to_pylist()
                raw = some.column("text").cast(pa.binary()).to_pylist()
                for unit in units:
                    own = [r if r is None else sorted((x["start"], x["end"]) for x in r if x["words"] == (unit == WORDS))
                           for r in ranges]
                    yield from _hash_phrases(ids, raw, own, unit, unit.steps[level])
        _tables.cache_clear()

    return texts.select("id", "text", "ranges").mapInArrow(tidy(cut), PHRASES)


def _shared_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases whose key occurs twice or more, marked as ``settled`` or to be cut ``finer``.

    One shuffle by key serves all counts.
    """
    place = F.xxhash64("id", "start")  # narrower than both; equal hashes only add partners
    key, extent = Window.partitionBy("key"), Window.partitionBy("key", "extent")
    known = phrases.withColumns({
        "total": F.count(F.lit(1)).over(key),
        "several": F.min("extent").over(key) != F.max("extent").over(key)}).where("total > 1").withColumns({
            "n": F.count(F.lit(1)).over(extent), "example": F.min(place).over(extent)})
    # One example of a settled extent goes on, as a partner for the others.
    return known.select(
        "id", "start", "end", "tail", "words", (F.col("n") > 1).alias("settled"),
        (F.col("several") & ((F.col("n") == 1) | (place == F.col("example")))).alias("finer"))


def repeated_spans(docs: DataFrame, text: str = "text", words: bool = False) -> DataFrame:
    """Distinct texts that hold repeats: ``id`` (hash of the text), ``text`` and ``spans``.

    Spans are structs (``start``, ``end``) of byte places; they may overlap and
    together cover exactly the bytes of all repeated passages. With ``words``, 50 whole
    words in a row are a passage too.
    """
    checkpoint_root(docs.sparkSession)
    units = (BYTES, WORDS) if words else (BYTES,)
    shortest = 2 * WORDS.length - 1 if words else LENGTH
    everything = F.lit(None).cast("array<struct<start:bigint,end:bigint,words:boolean>>")
    long_enough = docs.where(F.octet_length(text) >= shortest).select(
        F.xxhash64(text).alias("id"), F.col(text).alias("text"))
    shared = _shared_phrases(_phrase_table(long_enough.withColumn("ranges", everything), units, 0)).transform(stored)
    texts = long_enough.groupBy("id").agg(F.first("text").alias("text")).join(
        shared.select("id").distinct(), "id", "left_semi").transform(stored)
    settled = shared.where("settled")
    for level in range(1, len(BYTES.steps)):
        open_ranges = shared.where("finer").groupBy("id").agg(
            F.collect_set(F.struct("start", "end", "words")).alias("ranges"))
        shared = _shared_phrases(_phrase_table(texts.join(open_ranges, "id"), units, level)).transform(stored)
        settled = settled.unionByName(shared.where("settled"))
    spans = settled.groupBy("id").agg(F.collect_set(
        F.struct("start", (F.col("end") + F.col("tail")).alias("end"))).alias("spans"))
    return texts.join(spans, "id")


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _whole_characters(text: bytes, a: int, b: int) -> tuple[int, int]:
    """The span shrunk to whole UTF-8 characters."""
    while a < b and text[a] & 0xC0 == 0x80:
        a += 1
    while a < b < len(text) and text[b] & 0xC0 == 0x80:
        b -= 1
    return a, b


def _shortened(docs: DataFrame, text: str, words: bool = False) -> DataFrame:
    """id, n_removed, n_spans, kept_sha256 and rest for each distinct text with repeats."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, body, spans in zip(*(batch.column(c) for c in ("id", "text", "spans"))):
                raw, own = body.as_py().encode(), _merged(spans.as_py())
                kept = _without(raw, own)
                rest = _without(raw, [_whole_characters(raw, a, b) for a, b in own]).decode()
                yield pa.RecordBatch.from_pylist([{
                    "id": i.as_py(), "n_removed": len(raw) - len(kept), "n_spans": len(own),
                    "kept_sha256": hashlib.sha256(kept).hexdigest(), "rest": rest}])

    return repeated_spans(docs, text, words).select("id", "text", "spans").mapInArrow(
        tidy(shorten), "id long, n_removed long, n_spans long, kept_sha256 string, rest string")


def repeat_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with n_bytes, n_removed, n_spans and kept_sha256.

    ``n_removed`` bytes in ``n_spans`` runs are covered by repeated passages;
    ``kept_sha256`` is the hash of all other bytes in a row. Null texts are
    empty, texts below ``LENGTH`` bytes hold no passage, and repeated rows
    repeat each other. Columns of these names are replaced.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    body = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(
        *[c for c in docs.columns if c not in (text, *added)], F.xxhash64(text).alias("_id"),
        F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("_whole"))
    cut = _shortened(docs, text).withColumnRenamed("id", "_id").drop("rest")
    none = F.lit(0).cast("long")
    return plain.join(cut, "_id", "left").withColumns({
        "n_removed": F.coalesce("n_removed", none), "n_spans": F.coalesce("n_spans", none),
        "kept_sha256": F.coalesce("kept_sha256", "_whole")}).drop("_id", "_whole")


def remove_repeats(docs: DataFrame, text: str = "text", words: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, whole characters only.

    With ``words``, passages of 50 whole words go even if they are shorter than ``LENGTH``
    bytes. All rows stay, and an ``n_chars`` column follows the text.
    """
    cut = _shortened(docs, text, words).select(F.col("id").alias("_id"), F.col("rest").alias("_rest"))
    shorter = docs.withColumn("_id", F.xxhash64(text)).join(cut, "_id", "left").withColumn(
        text, F.coalesce("_rest", text))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)
