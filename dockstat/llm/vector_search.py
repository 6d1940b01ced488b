"""Exact top-k search by inner product, pruned with segment statistics.

For two vectors cut into equal segments, the squared distance is at least the
sum over segments of ``length * ((mean gap)^2 + (deviation gap)^2)``. With the
vectors' norms this lower bound on distance is an upper bound on the inner
product. Bounds with one segment are cheapest and loosest; finer ones follow for
the candidates that are left, and survivors get their exact integer product.

Queries meet all candidates in blocks of bounded size, so a task holds one block
of each whatever the table's size. Every block pair keeps k rows per query, and
a ranking of those rows gives the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
CHUNK = 64  # queries bounded together


def scaled_vectors(df: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``: the vector's components as floor(scale * x), long.

    Rows without an id, null or empty vectors, and vectors with a null, NaN or
    infinite component are left out.
    """
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(v, lambda x: F.floor(x * F.lit(float(scale))).cast("long")).alias("v"),
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def _levels(width: int) -> list[int]:
    """Segment counts from coarse to fine; the finest has about four components each."""
    return [s for s in (1, 2, 4, 8, 16, 32) if s * 4 <= width]


def _summary(m: np.ndarray, segments: int) -> np.ndarray:
    """Per segment sqrt(length) * mean and sqrt(length) * deviation.

    The inner product of two summaries bounds that of the vectors from above.
    """
    parts = np.array_split(m, segments, axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(axis=1) for p in parts], 1) * root,
                      np.stack([p.std(axis=1) for p in parts], 1) * root])


def _best(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple]:
    """(query id, row of the candidate, score) of each query's k best in this block."""
    exact = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2**53
    q, c = (queries.astype(float), vectors.astype(float)) if exact else (queries, vectors)
    levels = _levels(q.shape[1])
    of_query = [_summary(queries.astype(float), s) for s in levels]
    of_candidate = [_summary(vectors.astype(float), s) for s in levels]
    slack = 1e-9 * (1 + np.linalg.norm(queries.astype(float), axis=1)
                    * np.linalg.norm(vectors.astype(float), axis=1).max())
    lowest = np.iinfo(np.int64).min
    for at in range(0, len(q), CHUNK):
        rows = slice(at, at + CHUNK)
        own = query_ids[rows, None]
        left = np.arange(len(c))
        if levels and len(c) > 4 * k:
            # Exact scores of the most promising candidates set the bar.
            bound = of_query[-1][rows] @ of_candidate[-1].T
            first = np.unique(np.argpartition(-bound, k, axis=1)[:, : k + 1])
            known = np.where(ids[first] == own, -np.inf, (q[rows] @ c[first].T).astype(float))
            bar = np.partition(known, -k, axis=1)[:, -k] - slack[rows]
            for a, b in zip(of_query, of_candidate):
                left = left[(a[rows] @ b[left].T >= bar[:, None]).any(axis=0)]
        score = (q[rows] @ c[left].T).astype(np.int64)
        score[ids[left] == own] = lowest
        if score.shape[1] > k:
            kth = np.partition(score, -k, axis=1)[:, -k][:, None]
        else:
            kth = np.full((len(score), 1), lowest)
        i, j = np.nonzero((score >= kth) & (score > lowest))
        order = np.lexsort((ids[left[j]], -score[i, j], i))
        i, j = i[order], j[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        i, j = i[rank < k], j[rank < k]
        yield query_ids[at + i], ids[left[j]], score[i, j]


def top_k(df: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding",
          scale: int = 64) -> DataFrame:
    """For each query row its ``k`` highest inner products among all other rows.

    Returns query_id, rank (int, from 1), vec_id and score (long); ties go to the
    smaller id, and a query with fewer than ``k`` other rows returns all of them.
    ``is_query`` is a condition on ``id``. Vectors that ``scaled_vectors`` leaves
    out take no part; only vectors of one length are compared. Rows that repeat
    an id are candidates of their own, except for queries of that id.
    """
    vectors = scaled_vectors(df, vec_id, vector, scale).withColumn("width", F.size("v"))
    queries = vectors.where(is_query)
    counts = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    n_candidate, n_query = -(-counts[0] // CANDIDATE_BLOCK) or 1, -(-counts[1] // QUERY_BLOCK) or 1

    # Block numbers have one type on both sides: equal numbers of different types hash to different tasks.
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("qb", block(n_query)).withColumn("cb", spread(n_candidate))
    right = vectors.withColumn("cb", block(n_candidate)).withColumn("qb", spread(n_query))
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        if not q.num_rows or not c.num_rows:
            return out.empty_table()
        found = list(_best(*_matrix(q), *_matrix(c), k))
        return pa.table([np.concatenate(x) for x in zip(*found)], schema=out)

    keys = ("width", "qb", "cb")
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
