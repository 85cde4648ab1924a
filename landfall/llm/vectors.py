"""Dealing a set of query vectors and all candidates into bounded cells to search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most queries and candidates, on average, that meet in one cell.
QUERIES, CANDIDATES = 2048, 16384


def usable(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (id, vector) whose vectors hold neither null nor non-finite components, nor are null or empty.

    A null id is left out; of rows that repeat an id the smallest vector stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
            .groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("vector")))


class Best:
    """The k best candidates found so far for each query: highest score, then smallest id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.query = np.zeros(0, np.int64)
        self.score, self.id = np.zeros(0), np.zeros(0, np.int64)
        #: Each query's current k-th score, which a candidate must reach.
        self.bar = np.full(n, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in
                             ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]
        last = rank[kept] == self.k - 1
        self.bar[self.query[last]] = self.score[last]


def _matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows whose vectors have a size."""
    rows = table.filter(pa.compute.equal(pa.compute.list_value_length(table["vector"]), size))
    flat = rows["vector"].combine_chunks().flatten()
    return rows["id"].to_numpy(), flat.to_numpy(zero_copy_only=False).reshape(-1, size)


def search(vectors: DataFrame, is_query: Column, k: int,
           find: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], Best]) -> DataFrame:
    """The k best of all vectors, each query's own id aside, as found in every cell by ``find``.

    ``find(query ids, queries, candidate ids, candidates, k)`` searches one cell.
    Vectors of different lengths are never compared. Returns query_id, rank, vec_id
    and score; queries without any candidate have no row.
    """
    counts = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-counts[0] // CANDIDATES) or 1, -(-counts[1] // QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    queries = vectors.where(is_query).select("*", dealt(blocks).alias("block")).withColumn("shard", every(shards))
    others = vectors.select("*", dealt(shards).alias("shard")).withColumn("block", every(blocks))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for size in set(pa.compute.list_value_length(left["vector"]).to_pylist()):
            (ids, points), (own, rows) = _matrix(left, size), _matrix(right, size)
            if len(own):
                best = find(ids, points, own, rows, k)
                found.append((ids[best.query], best.id, best.score))
        query, vec, score = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0))
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = queries.groupBy("block", "shard").cogroup(others.groupBy("block", "shard")).applyInArrow(
        cell, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
