"""Nearest neighbours by inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks of bounded size, and every pair of
blocks is multiplied in 8-bit numbers. The quantisation error of each product
has a bound, so candidates that cannot be among the nearest are dropped safely.
The rest are computed again from the original vectors. A heap for each query
merges the results of its blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.vectors import comparable, matrix

BLOCK_ROWS = 4096


def quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as whole numbers from -127 to 127 and the factor that scales them back."""
    scale = np.abs(rows).max(1, initial=0) / 127
    return np.rint(rows / scale[:, None]).astype(np.int8), scale


def block_nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of query and row and the exact product for the ``k`` nearest rows of each query in one block."""
    q8, q_scale = quantised(queries)
    r8, r_scale = quantised(rows)
    # Sums of 8-bit products are whole numbers, exact in single precision up to 2^24.
    kind = np.float32 if rows.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    product = (q8.astype(kind) @ r8.astype(kind).T).astype(np.float64)
    # Rounding moves each component by half a step at most.
    error = (np.abs(q8.astype(np.int64)).sum(1)[:, None] + np.abs(r8.astype(np.int64)).sum(1)) / 2 + rows.shape[1] / 4
    steps = q_scale[:, None] * r_scale
    high, low = (product + error * (1 + 1e-9)) * steps, (product - error * (1 + 1e-9)) * steps
    own = query_ids[:, None] == ids
    high[own] = low[own] = -np.inf
    if len(ids) > k:
        least = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
        at, row = np.nonzero((high >= least[:, None]) & ~own)
    else:
        at, row = np.nonzero(~own)
    exact = np.concatenate([np.zeros(0), *((queries[at[i:i + BLOCK_ROWS]] * rows[row[i:i + BLOCK_ROWS]]).sum(1)
                                           for i in range(0, len(at), BLOCK_ROWS))])
    order = np.lexsort((ids[row], -exact, at))
    at, row, exact = at[order], row[order], exact[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    best = place < k
    return at[best], row[best], exact[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` other rows with the largest inner product.

    Queries are the rows of ``vectors(vec_id, embedding)`` for which ``is_query``
    holds; candidates are all rows with another ``vec_id``. Ties go to the smaller
    ``vec_id``. Vectors of different lengths have no product, so each is compared
    with those of its own length. Rows that cannot be compared take no part (see
    :func:`~tradebook.llm.vectors.comparable`), nor do rows without an id. Each
    repeated query row gets its own ranks.
    """
    rows = comparable(vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")))
    # Row numbers deal rows evenly, whatever their ids and values.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("length", F.size("embedding"))
    size = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    row_blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in size)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tiles = rows.withColumn("is_query", F.lit(False)).withColumn("b", block(row_blocks)).withColumn(
        "a", every(query_blocks)).unionByName(
        rows.where("is_query").withColumn("a", block(query_blocks)).withColumn("b", every(row_blocks)))

    def compare(tile: pa.Table) -> pa.Table:
        asks = tile.column("is_query").to_numpy()
        ids, numbers, values = tile["vec_id"].to_numpy(), tile["row"].to_numpy(), matrix(tile["embedding"])
        if asks.any() and not asks.all():
            at, row, score = block_nearest(values[asks], ids[asks], values[~asks], ids[~asks], k)
        else:
            at, row, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        return pa.table({"query_row": numbers[asks][at], "query_id": ids[asks][at], "vec_id": ids[~asks][row],
                         "score": score})

    found = tiles.groupBy("length", "a", "b").applyInArrow(compare, "query_row long, query_id long, vec_id long, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the best ``k`` of each query in a heap; the rows of a query follow each other."""
        query, heap = None, []

        def ranked() -> pa.RecordBatch:
            best = sorted(heap, reverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([query[1]] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
                 pa.array([-i for _, i in best], pa.int64()), pa.array([s for s, _ in best], pa.float64())],
                ["query_id", "rank", "vec_id", "score"])

        for batch in batches:
            for number, query_id, vec_id, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if query != (number, query_id):
                    if heap:
                        yield ranked()
                    query, heap = (number, query_id), []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
        if heap:
            yield ranked()

    return found.repartition("query_row").sortWithinPartitions("query_row").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double")
