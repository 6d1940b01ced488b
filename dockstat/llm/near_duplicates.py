"""Near-duplicate documents from bottom-k sketches of their word shingles.

Every shingle is hashed once, and a document's sketch keeps its k smallest
hashes. Of the k smallest hashes of two documents together, a share equal to
their similarity is in both sketches, so similar documents share many retained
values. The steps:

1. Documents with equal shingle sets are one class; one of them goes on.
2. Inverted lists of retained values bring classes together. A document enters
   only the lists of its rarest values, as many as it takes to meet every
   document that shares ``MIN_SHARED`` of the sketch with it. Values of a common
   passage therefore bring nobody together unless they make up most of a text.
3. Short lists yield all their pairs. Members of long lists are listed again by
   the rarest quarter of their whole shingle sets, which passages that many
   texts share don't reach. A list that is still long is mostly one family of
   near copies; there each document meets a few others drawn anew per list.
4. The union of two sketches estimates similarity and drops unlikely pairs.
5. Full shingle sets confirm links: first each document's likeliest one, then
   all pairs that still lie between components.
6. In families, whoever is not linked to the main component is compared with the
   whole family, in blocks of full sets that yield only links. This completes
   step 3, so no link depends on the draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm.components import as_links, connected_components
from dockstat.llm.memory import tidy
from dockstat.llm.shingles import shingle_sets
from dockstat.llm.tokens import blocks
from dockstat.session import checkpoint_root, stored

WIDTH = 5  # words per shingle
SIMILAR = 75  # percent
SKETCH = 48
# Two documents at the threshold share fewer than this part of their sketches
# with a chance below 1e-7.
MIN_SHARED = 0.375
LIKELY = MIN_SHARED  # estimates of linked pairs fall below it as rarely
SHORT_LIST = 32
CHUNK = 64
BLOCK = 1 << 19  # shingles compared together, at most; each document counts for DOCUMENT more
DOCUMENT = 256
COLUMNS = 4096
BROADCAST = 4_000_000  # keys sent to all executors, at most, to spare moving the texts


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, marked for a broadcast unless there are too many."""
    return F.broadcast(keys) if keys.count() <= BROADCAST else keys


def sketches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id, n_shingles, digest of the shingle set (null if empty) and sketch of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            sizes, digests, kept = [], [], []
            for own in shingle_sets(batch.column("text"), WIDTH):
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own) if len(own) else None)
                kept.append(own[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(kept, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "sketch"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        tidy(sketch), "id long, n_shingles long, digest binary, sketch array<long>")


def full_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id and ``shingles``, the whole shingle set, of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            sets = list(shingle_sets(batch.column("text"), WIDTH))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        tidy(hashed), "id long, shingles array<long>")


def inverted_lists(classes: DataFrame, min_shared: float) -> DataFrame:
    """value, id, n and ``held`` (documents in the value's list) for each class's rarest values.

    Any two classes with ``min_shared`` of either's ``sketch`` in common meet in a list.
    """
    entries = classes.select("id", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    rarest = Window.partitionBy("id", "n").orderBy("held", "value")
    everyone = Window.partitionBy("id", "n")
    # Values that no other document retains are the rarest and need no list.
    alone = F.col("k") - F.count(F.lit(1)).over(everyone)
    enough = F.col("k") - F.ceil(F.col("k") * min_shared) + 1
    return (
        entries.join(shared, "value")
        .withColumn("_rank", alone + F.row_number().over(rarest))
        .where(F.col("_rank") <= enough).select("value", "id", "n", "held")
    )


def _fits(n: Column, m: Column) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(n, m) >= SIMILAR * F.greatest(n, m)


def _short(lists: DataFrame) -> DataFrame:
    """All pairs of the short lists."""
    short = lists.where(F.col("held") <= SHORT_LIST)
    a = short.select("value", F.col("id").alias("a"), F.col("n").alias("na"))
    b = short.select("value", F.col("id").alias("b"), F.col("n").alias("nb"))
    return a.join(b, "value").where((F.col("a") < F.col("b")) & _fits(F.col("na"), F.col("nb"))).select("a", "b")


def _drawn(lists: DataFrame) -> DataFrame:
    """A few pairs for each member of the long lists."""
    draw = F.xxhash64("value", "id")
    chunks = F.floor(F.col("held") / CHUNK) + 1
    near = Window.partitionBy("value", "_chunk").orderBy("_draw")
    return (
        lists.where(F.col("held") > SHORT_LIST)
        .withColumns({"_draw": draw, "_chunk": F.pmod(F.xxhash64(draw), chunks)})
        .withColumn("others", F.collect_list(F.struct("id", "n")).over(near.rowsBetween(1, 2)))
        .select("id", "n", F.explode("others").alias("o"))
        .where(_fits(F.col("n"), F.col("o.n")))
        .select(F.least("id", "o.id").alias("a"), F.greatest("id", "o.id").alias("b"))
    )


def listed_pairs(lists: DataFrame) -> DataFrame:
    """Distinct pairs from lists of any length: all of the short ones, a few per member of the long ones."""
    return _short(lists).unionByName(_drawn(lists)).distinct()


def likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose similarity, estimated from the union of their sketches, is ``LIKELY``."""
    own = classes.select(F.col("id").alias("a"), F.col("sketch").alias("sa"))
    other = classes.select(F.col("id").alias("b"), F.col("sketch").alias("sb"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect("sa", "sb"), union)
    return (
        pairs.join(own, "a").join(other, "b").withColumn("estimate", F.size(both) / F.size(union))
        .where(F.col("estimate") >= LIKELY).select("a", "b", "estimate")
    )


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    own = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(own, "a").join(other, "b").select(
        "a", "b", both.alias("i"), (F.size("sa") + F.size("sb")).alias("n")
    ).where(100 * F.col("i") >= SIMILAR * (F.col("n") - F.col("i"))).select("a", "b")


def _between(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose ends lie in different components."""
    a = components.select(F.col("node").alias("a"), F.col("component").alias("ca"))
    b = components.select(F.col("node").alias("b"), F.col("component").alias("cb"))
    return pairs.join(a, "a", "left").join(b, "b", "left").where(
        F.coalesce("ca", "a") != F.coalesce("cb", "b")).drop("ca", "cb")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common values of each set on the left with each on the right."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), COLUMNS):
        some = common[at:at + COLUMNS]
        sides = []
        for sets in (left, right):
            marks = np.zeros((len(sets), len(some)), np.float32)
            for row, own in zip(marks, sets):
                where = np.minimum(np.searchsorted(some, own), len(some) - 1)
                row[where[some[where] == own]] = 1
            sides.append(marks)
        out += sides[0] @ sides[1].T
    return out


def _link_blocks(table: pa.Table) -> pa.Table:
    """For each stranger, one link to each other component that it is similar to."""
    def side(stranger: bool) -> tuple:
        own = table.filter(pa.array(np.array(table["stranger"]) == stranger))
        return own["id"].to_numpy(), own["component"].to_numpy(), [
            s.values.to_numpy() for s in own["shingles"]]

    (a, ca, left), (b, cb, right) = side(True), side(False)
    found: list[tuple[int, int]] = []
    if left and right:
        both = _overlaps(left, right).astype(np.int64)
        sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
        similar = (100 * both >= SIMILAR * (sizes - both)) & (ca[:, None] != cb)
        for i in np.flatnonzero(similar.any(axis=1)):
            others = np.flatnonzero(similar[i])
            _, first = np.unique(cb[others], return_index=True)
            found += [(a[i], b[j]) for j in others[first]]
    ends = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})


def _strangers(lists: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between each family's main component and the rest of the family, and within the rest.

    A family is all members of the long lists with the same main component.
    Strangers and family are dealt into blocks, and every block of the one
    meets every block of the other.
    """
    placed = lists.where(F.col("held") > SHORT_LIST).join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("value", "component").agg(F.count(F.lit(1)).alias("members"))
    main = sizes.groupBy("value").agg(F.max(F.struct("members", "component"))["component"].alias("main"))
    family = placed.join(main, "value").select("main", "id", "n", "component").distinct().transform(stored)
    stranger = F.col("component") != F.col("main")
    weight = F.col("n") + DOCUMENT
    blocks_of = family.groupBy("main").agg(
        F.ceil(F.sum(F.when(stranger, weight)) / BLOCK).alias("rows"),
        F.ceil(F.sum(weight) / BLOCK).alias("columns")).where("rows > 0")
    dealt = family.join(blocks_of, "main").join(sets, ["id", "n"])

    def copies(side: DataFrame, is_stranger: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).alias(f"{own}_at")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_at")
        return side.select("main", "id", "component", "shingles", F.lit(is_stranger).alias("stranger"), block, every)

    met = copies(dealt.where(stranger), True, "rows", "columns").unionByName(
        copies(dealt, False, "columns", "rows"))
    return met.groupBy("main", "rows_at", "columns_at").applyInArrow(_link_blocks, "a long, b long")


def near_duplicate_links(docs: DataFrame, classes: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Links (a, b) that connect each component of similar classes, and no others."""
    lists = inverted_lists(classes, MIN_SHARED).transform(stored)

    def sets_for(ids: DataFrame) -> DataFrame:
        needed = ids.select(F.col("id").alias(doc_id)).distinct().transform(stored).transform(sent_if_few)
        return full_sets(docs.select(doc_id, text).join(needed, doc_id, "left_semi"), doc_id, text)

    # Repeated rows would take up each other's places in the lists.
    crowd = sets_for(lists.where(F.col("held") > SHORT_LIST)).withColumn(
        "n", F.size("shingles")).dropDuplicates(["id", "n"]).transform(stored)
    families = inverted_lists(crowd.withColumnRenamed("shingles", "sketch"), SIMILAR / 100).transform(stored)
    pairs = _short(lists).unionByName(_short(families)).unionByName(_drawn(families)).distinct()
    likely = likely_pairs(pairs, classes).transform(stored)
    ends = likely.select("a", "b", F.explode(F.array("a", "b")).alias("id"), "estimate")
    sets = sets_for(ends).transform(stored)
    best = ends.groupBy("id").agg(F.max(F.struct("estimate", -F.col("a"), -F.col("b"), "a", "b")).alias("p")).select(
        "p.a", "p.b").distinct()
    found = connected_components(confirmed(best, sets))
    rest = _between(likely.select("a", "b"), found).join(best, ["a", "b"], "left_anti")
    found = connected_components(as_links(found).unionByName(confirmed(rest, sets)))
    return as_links(found).unionByName(_strangers(families, found, crowd))


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when at least 75 % of the union of their 5-word shingle
    sets is common to both. ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks that document. Null texts and texts without words
    have no shingles and no links. Ids are whole numbers; rows that share an id
    count as one document if their texts are alike, and rows without an id are
    kept with a null component.
    """
    checkpoint_root(docs.sparkSession)
    sketched = sketches(docs, doc_id, text).transform(stored)
    by_set = sketched.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")).transform(stored)
    links = near_duplicate_links(docs, by_set, doc_id, text)
    found = connected_components(links).withColumnRenamed("node", "id")
    classes = by_set.select("digest", "id").join(found, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        sketched.select("id", "n_shingles", "digest").join(classes, "digest", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are
    judged on their own. Rows without an id take part and come last in the
    choice. Of rows that repeat both id and text, one stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64(doc_id, text))
    rows = keyed.groupBy("_key").agg(F.min(doc_id).alias("_id"), F.count(F.lit(1)).alias("_rows"))
    groups = near_duplicate_components(keyed.select("_key", text), "_key", text).select(
        F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).distinct()
    members = rows.join(groups, "_key").transform(stored)
    first = members.groupBy("_group").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_key"))["_key"].alias("_first"))
    marked = members.join(first, "_group").select(
        "_key", (F.col("_key") != F.col("_first")).alias("_gone"), (F.col("_rows") > 1).alias("_repeated")
    ).where("_gone OR _repeated").transform(stored).transform(sent_if_few)
    others = keyed.join(marked, "_key", "left_anti")
    repeated = keyed.join(marked.where("NOT _gone"), "_key", "left_semi").dropDuplicates(["_key"])
    return others.unionByName(repeated).select(*docs.columns)
