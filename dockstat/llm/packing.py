"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; the pieces that fill a sequence are
done. The rest are dealt into groups of bounded size, by hash or in training
order, and each group is packed on its own: best-fit decreasing first, then local
search between underfull sequences. A swap of one piece for one, or of two for
one, or a move is made when it raises the sum of squared fills. Space thus
gathers in few sequences until one of them is empty and goes.

Only lengths and checksums travel; a group loses less than one sequence against
packing everything at once.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.llm.memory import tidy
from dockstat.llm.tokens import blocks, token_ids
from dockstat.operators.ordering import with_global_position

PIECES = "piece int, start long, length long, ids_crc32 long"
GROUP_ROWS = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int, doc_id: str = "doc_id",
                 text: str = "text", end_id: int = 0, position: str | None = None) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of at most ``length``.

    All pieces but the first are full. Null and empty texts are one piece that
    holds the end id. Returns doc_id, piece, start, length and ids_crc32, and the
    document's ``position`` (long) if that column is given.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    carried = [position] if position else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            row, piece, start, size, crc = [], [], [], [], []
            for i, ids in enumerate(token_ids(batch.column("text"), tokenizer)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                head = (len(ids) - 1) % length + 1
                edges = [0, *range(head, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i), piece.append(k), start.append(a), size.append(b - a)
                    crc.append(zlib.crc32(ids[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, size, crc)),
                 *(batch.column(c).take(pa.array(row, pa.int64())) for c in carried)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", *carried])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *carried)
    return narrow.mapInArrow(tidy(cut), ", ".join([f"doc_id {kind}", PIECES, *(f"{c} long" for c in carried)]))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, b = room.pop(at)
            bins[b].append(i)
        else:
            free, b = capacity, len(bins)
            bins.append([i])
        if free > lengths[i]:
            insort(room, (free - lengths[i], b))
    return bins


class _Pieces:
    """Pieces in order of length, to find exchange partners by the space they need."""

    def __init__(self, pieces: list[tuple[int, int]]):
        self.sorted = sorted(pieces)

    def add(self, length: int, i: int) -> None:
        insort(self.sorted, (length, i))

    def remove(self, length: int, i: int) -> None:
        del self.sorted[bisect_left(self.sorted, (length, i))]

    def largest(self, above: int, upto: int) -> Iterator[tuple[int, int]]:
        """Pieces longer than ``above`` and not longer than ``upto``, longest first."""
        at = bisect_left(self.sorted, (upto + 1, -1))
        while at and self.sorted[at - 1][0] > above:
            at -= 1
            yield self.sorted[at]


def _best_exchange(full: list[int], fill: list[int], k: int, home: list[int], lengths: list[int], free: int,
                   others: _Pieces) -> tuple[int, tuple[int, ...], int] | None:
    """The exchange that fills bin ``k`` most: tokens gained, pieces given away, piece taken."""
    best = None
    by_size: dict[int, tuple[int, ...]] = {0: ()}
    alike: dict[int, list[int]] = {}
    for i in full:
        alike.setdefault(lengths[i], []).append(i)
    some = [i for own in alike.values() for i in own[:2]]  # equal lengths give equal sums
    for n in (1, 2):
        for out in combinations(some, n):
            by_size.setdefault(sum(lengths[i] for i in out), out)
    for size, out in by_size.items():
        for length, j in others.largest(size + (best[0] if best else 0), size + free):
            gain = length - size
            if fill[k] + gain > fill[home[j]]:  # squared fills rise
                best = gain, out, j
                break
        if best and best[0] == free:
            break
    return best


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search among underfull bins until no exchange helps or no bin can be saved.

    The fullest bins choose first, among all pieces of bins that come after them.
    Every exchange raises the sum of squared fills, a whole number with a limit,
    so the search ends. All tokens divided by ``capacity`` is the fewest bins
    there can be.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    home = [0] * len(lengths)
    for k, b in enumerate(bins):
        for i in b:
            home[i] = k
    fewest = -(-sum(fill) // capacity)
    changed = True
    while changed and sum(map(bool, bins)) > fewest:
        changed = False
        loose = sorted((k for k, f in enumerate(fill) if 0 < f < capacity), key=lambda k: -fill[k])
        others = _Pieces([(lengths[i], i) for k in loose for i in bins[k]])
        for k in loose:
            for i in bins[k]:
                others.remove(lengths[i], i)
            while 0 < fill[k] < capacity:
                exchange = _best_exchange(bins[k], fill, k, home, lengths, capacity - fill[k], others)
                if not exchange:
                    break
                gain, out, j = exchange
                other = home[j]
                bins[other].remove(j)
                others.remove(lengths[j], j)
                for i in out:
                    bins[k].remove(i)
                    others.add(lengths[i], i)
                    home[i] = other
                bins[other].extend(out)
                bins[k].append(j)
                home[j] = k
                fill[k] += gain
                fill[other] -= gain
                changed = True
    return [b for b in bins if b]


def keep_apart(bins: list[list[int]], lengths: list[int], capacity: int, owners: list) -> list[list[int]]:
    """Move pieces so that no bin holds two of one owner.

    A piece changes places with one of its length, goes to the fullest bin that has
    room, or opens a bin.
    """
    bins = [list(b) for b in bins]
    held = [Counter(owners[i] for i in b) for b in bins]
    home = {i: k for k, b in enumerate(bins) for i in b}
    alike: dict[int, list[int]] = {}
    for i in home:
        alike.setdefault(lengths[i], []).append(i)

    def put(i: int, k: int) -> None:
        bins[home[i]].remove(i)
        held[home[i]][owners[i]] -= 1
        bins[k].append(i)
        held[k][owners[i]] += 1
        home[i] = k

    for i in [i for k, b in enumerate(bins) for i in b if held[k][owners[i]] > 1]:
        k, own = home[i], owners[i]
        if held[k][own] < 2:
            continue
        partner = next((j for j in alike[lengths[i]] if not held[home[j]][own] and not held[k][owners[j]]), None)
        if partner is not None:
            other = home[partner]
            put(partner, k)
        else:
            room = [(fill, o) for o, b in enumerate(bins) if not held[o][own]
                    and (fill := sum(lengths[j] for j in b)) + lengths[i] <= capacity]
            other = max(room)[1] if room else len(bins)
            if not room:
                bins.append([])
                held.append(Counter())
        put(i, other)
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int, group_rows: int = GROUP_ROWS, order: str | None = None,
         apart: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``length``; other columns pass through, but columns with the
    two added names are replaced. Each sequence is filled without gaps from
    offset 0. Repeated rows are packed as often as they occur. With ``order``,
    pieces that follow each other in that column are packed together, and
    sequence ids rise with it. With ``apart``, no sequence holds two pieces of
    one value of that column, unless one piece fills it.
    """
    # Both ways read the pieces twice, and tokens are costly.
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    if order:
        numbered = with_global_position(pieces, [order], "_group")
        grouped = numbered.withColumn("_group", F.floor((F.col("_group") - 1) / group_rows))
    else:
        groups = -(-pieces.count() // group_rows) or 1
        # Every column takes part in the hash, so rows without an id spread as well.
        grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        base = table.column("_group")[0].as_py() << 40
        packed = improve(best_fit(lengths, capacity), lengths, capacity)
        if apart:
            packed = keep_apart(packed, lengths, capacity, table.column(apart).to_pylist())
        if order:
            rank = np.empty(len(lengths), np.int64)
            rank[pc.sort_indices(table, sort_keys=[(order, "ascending")]).to_numpy()] = np.arange(len(lengths))
            packed = sorted(([int(i) for i in sorted(b, key=rank.__getitem__)] for b in packed),
                            key=lambda b: rank[b].mean())
        for number, members in enumerate(packed):
            at = 0
            for i in members:
                sequence[i], offset[i] = base + number, at
                at += lengths[i]
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return grouped.groupBy("_group").applyInArrow(place, schema)
