"""Exact top-k search by inner product over an impact-ordered index.

Vectors are small integers. A block of vectors is indexed like documents in a
text index: for each dimension, postings sorted by value and cut into segments.
A query multiplies a segment's values by its own component; the largest product
is the segment's impact. Segments with the highest impacts add their products to
the vectors' scores; for the others, a vector gets the impact of the segment it is
in, which is at least what it is missing. So once that sum is below the k-th best
score known, the vector is out. The few that are left are scored exactly.

A block's postings are kept as matrices, one for each level of segments, so many
queries are answered at a time by matrix products.

Queries and candidates meet in blocks, so tasks stay small and even. Vectors
that are null or hold a null or a number that isn't finite take no part; missing
trailing components count as 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import EMBEDDINGS, read_table

TOP = 20
SCALE = 64
#: Vectors and queries in a block, and queries answered at a time.
BLOCK, QUERIES, AT_ONCE = 8_192, 4_096, 256
#: Segments of each dimension's postings.
SEGMENTS = 4
#: Share of the segments whose products are added; the others count by their impact. It changes speed only.
ADDED = 0.75


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros to ``width``."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(vectors.flatten())
    return out


class ImpactIndex:
    """The postings of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, width = vectors.shape
        self.largest = np.abs(vectors).max(axis=0, initial=0).astype(float)
        order = np.argsort(vectors, axis=0, kind="stable")
        edges = np.linspace(0, n, min(SEGMENTS, max(1, n)) + 1).astype(int)
        bounds = [np.take_along_axis(vectors, order[[a, b - 1]], axis=0) for a, b in zip(edges[:-1], edges[1:]) if b > a]
        self.low, self.high = (np.array([x[end] for x in bounds]).reshape(-1, width) for end in (0, 1))
        level = np.empty(order.shape, np.int8)
        np.put_along_axis(level, order, np.repeat(np.arange(len(edges) - 1, dtype=np.int8), np.diff(edges))[:, None], axis=0)
        self.level = level
        self.postings = {}

    def _levels(self, number: type) -> list[np.ndarray]:
        """For each level of segments the values of its vectors, and which vectors it holds, by dimension."""
        if number not in self.postings:
            held = [self.level == k for k in range(len(self.low))]
            self.postings[number] = [np.hstack([self.vectors * h, h]).astype(number) for h in held]
        return self.postings[number]

    def _at_most(self, queries: np.ndarray, number: type) -> np.ndarray:
        """For each query and vector a sum that its score can't exceed."""
        impact = np.maximum(queries[:, None] * self.low, queries[:, None] * self.high)
        by_impact = np.argsort(-impact.reshape(len(queries), -1), axis=1, kind="stable")
        added = np.zeros(by_impact.shape, bool)
        np.put_along_axis(added, by_impact[:, : int(ADDED * by_impact.shape[1])], True, axis=1)
        added = added.reshape(impact.shape)
        total = np.zeros((len(queries), len(self.ids)), number)
        for k, level in enumerate(self._levels(number)):
            total += np.hstack([queries * added[:, k], impact[:, k] * ~added[:, k]]).astype(number) @ level.T
        return total

    def _exact(self, queries: np.ndarray, asking: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The score of each of the ``rows`` for the query whose number stands beside it."""
        parts = range(0, len(rows), BLOCK)
        return np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[asking[i : i + BLOCK]], self.vectors[rows[i : i + BLOCK]]) for i in parts)])

    def _possible(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries and of vectors that may be among their k best."""
        n, largest = len(self.ids), (np.abs(queries) @ self.largest).max(initial=0)
        others = self.ids != query_ids[:, None]
        if n <= 4 * k or largest >= 1 << 53:  # beyond it, sums of products would be rounded
            return np.nonzero(others)
        total = self._at_most(queries, np.float32 if largest < 1 << 24 else np.float64)
        total[~others] = -np.inf
        nearest = np.argpartition(total, n - 2 * k, axis=1)[:, n - 2 * k :]
        known = self._exact(queries, np.repeat(np.arange(len(queries)), 2 * k), nearest.ravel()).reshape(nearest.shape)
        # A query's own rows are no matches, so their scores say nothing about the k-th best.
        known = np.where(np.take_along_axis(others, nearest, axis=1), known, np.iinfo(np.int64).min)
        return np.nonzero(others & (total >= np.sort(known, axis=1)[:, -k, None]))

    def search_all(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every query's k best vectors the query's number, the id and the score, best first, ties to the smaller id."""
        found = []
        for i in range(0, len(queries), AT_ONCE):
            some = queries[i : i + AT_ONCE]
            asking, rows = self._possible(query_ids[i : i + AT_ONCE], some, k)
            scores = self._exact(some, asking, rows)
            order = np.lexsort((self.ids[rows], -scores, asking))
            asking = asking[order]
            best = np.arange(len(order)) - np.searchsorted(asking, asking) < k
            found.append((asking[best] + i, self.ids[rows[order[best]]], scores[order[best]]))
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors but the query's own, best first, ties to the smaller id."""
        return self.search_all(np.array([query_id]), query[None], k)[1:]


def _searched(k: int):
    def search(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        vectors = block["vector"].chunk(0) if block["vector"].num_chunks else pa.array([], pa.list_(pa.int64()))
        width = int(np.diff(np.asarray(vectors.offsets)).max(initial=1))
        asks = block["asks"].to_numpy()
        ids, matrix = block["id"].to_numpy(), _matrix(vectors, width)
        index = ImpactIndex(ids[~asks], matrix[~asks])
        asking, found, scores = index.search_all(ids[asks], matrix[asks], k)
        return pa.table([pa.array(x) for x in (ids[asks][asking], found, scores)], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """Per query its ``k`` best vectors: query_id, rank, vec_id, score. Both inputs have id and vector (integers)."""
    blocks, asking = max(1, -(-vectors.count() // BLOCK)), max(1, -(-queries.count() // QUERIES))

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.lit(asking if asks else blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit((blocks if asks else asking) - 1)))
        return rows.select(F.col("id").cast("long").alias("id"), "vector", F.lit(asks).alias("asks"), own.alias("own"), every.alias("other")).select(
            "id", "vector", "asks", F.col("other" if asks else "own").alias("block"), F.col("own" if asks else "other").alias("ask_block")
        )

    found = dealt(vectors, False).union(dealt(queries, True)).groupBy("block", "ask_block").applyInArrow(_searched(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` of every valid row, components as the floor of ``scale`` times their value."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = quantised(read_table(spark, tables_dir, EMBEDDINGS))
    return top_k(vectors, vectors.where("id % 20 = 0"))
