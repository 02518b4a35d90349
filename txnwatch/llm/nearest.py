"""Nearest vectors by cosine: a block matrix join with quantised products.

Queries and candidates are dealt to blocks, and every query block meets every
candidate block in one task. There the vectors' 8-bit forms are multiplied tile by
tile. What rounding took from each vector is known, so each product comes with sure
bounds; only pairs that may still belong to the nearest are computed in double
precision. A heap per query merges the tiles, and a ranking merges the blocks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block at most, on average; queries and candidates multiplied at once; and
#: pairs computed in double precision at once.
BLOCK_VECTORS, TILE, PAIRS = 32_768, 1024, 1 << 16


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block, ordered by id."""
    table = table.sort_by([("id", "ascending")]).combine_chunks()
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    return ids, values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit forms, their scales, and the length of what rounding took away."""
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1) + 1e-6


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """The k nearest of the block to each query: (query id, vector id, cosine)."""
    query_norm, norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    small = quantised(vectors / norm[:, None])
    found = []
    for start in range(0, len(query_ids), TILE):
        tile = slice(start, start + TILE)
        found += _nearest_to_tile(query_ids[tile], queries[tile], query_norm[tile], ids, vectors, norm, small, k)
    return found


def _nearest_to_tile(
    query_ids: np.ndarray, queries: np.ndarray, query_norm: np.ndarray, ids: np.ndarray, vectors: np.ndarray, norm: np.ndarray, small: tuple, k: int
) -> list[tuple]:
    q8, q_scale, q_lost = quantised(queries / query_norm[:, None])
    c8, c_scale, c_lost = small
    exact = np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds every sum of products
    q8 = q8.astype(exact)
    heaps: list[list] = [[] for _ in query_ids]
    sure = np.full(len(query_ids), -np.inf)  # k candidates at least are as near as this
    for start in range(0, len(ids), TILE):
        tile = slice(start, start + TILE)
        about = (q8 @ c8[tile].astype(exact).T).astype(np.float64) * q_scale[:, None] * c_scale[tile]
        lost = q_lost[:, None] * (1 + c_lost[tile]) + c_lost[tile] * (1 + q_lost[:, None]) + q_lost[:, None] * c_lost[tile]
        about[query_ids[:, None] == ids[tile]] = -np.inf
        if about.shape[1] >= k:
            sure = np.maximum(sure, np.partition(about - lost, -k, axis=1)[:, -k])
        row, column = np.nonzero((about + lost >= sure[:, None]) & (about > -np.inf))
        column += start
        scores = np.empty(len(row))
        for at in range(0, len(row), PAIRS):
            i, j = row[at : at + PAIRS], column[at : at + PAIRS]
            scores[at : at + PAIRS] = np.einsum("ij,ij->i", queries[i], vectors[j]) / (query_norm[i] * norm[j])
        for i, score, other in zip(row.tolist(), scores.tolist(), ids[column].tolist()):
            heap = heaps[i]
            if len(heap) < k:
                heapq.heappush(heap, (score, -other))
            elif (score, -other) > heap[0]:
                heapq.heapreplace(heap, (score, -other))
        for i in np.unique(row).tolist():
            if len(heaps[i]) == k:
                sure[i] = max(sure[i], heaps[i][0][0] - 1e-12)
    return [(q, -other, score) for q, heap in zip(query_ids.tolist(), heaps) for score, other in heap]


def nearest_vectors(
    queries: DataFrame, candidates: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 5
) -> DataFrame:
    """The ``k`` candidates of largest cosine to each query, the query's own id apart.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties going to the
    smaller id; all candidates where there are fewer than ``k``. The result is exact.

    Rows whose id or vector is null, whose vector is empty, zero, or holds null or
    non-finite components take no part. Only vectors of equal length are compared.
    Rows equal in id and vector count once. Other columns are not read.
    """
    spark = candidates.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        df = df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        good = ~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0)
        return df.where("id is not null and vector is not null").where(good).distinct().withColumn("size", F.size("vector"))

    queries, candidates = usable(queries), usable(candidates)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = -(-queries.count() // BLOCK_VECTORS) or 1
    blocks = max(parts, -(-candidates.count() // BLOCK_VECTORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))
    right = candidates.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    keys = ("size", "query_block", "block")

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        found = nearest_in_block(*_matrix(a), *_matrix(b), k) if a.num_rows and b.num_rows else []
        q, other, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
