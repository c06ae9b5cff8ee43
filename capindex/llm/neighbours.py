"""Nearest neighbours by inner product with a permutation index.

Every vector is represented by the order of its nearest pivots. Vectors are dealt
evenly into shards of bounded size. In each shard they are posted in inverted
files, one per pivot, with the pivot's rank in their order. A query reads the files
of its own nearest pivots and adds up footrule distances between the two orders. They
tell directions apart but not lengths, so a vector's nearness above the shard's average
is multiplied by its length. The best share of the shard is then ranked by the exact
inner product.

The pivots are a fixed number of rows that lie apart, chosen from a sample by a
hash of their id. Pivots close to each other would order all vectors alike, and a
large group of near copies would fill the orders with them. All other work covers
every row. Queries are searched in blocks of bounded size.

Results: vectors that are null, all zero, or hold a null or non-finite component
take no part; nor do those whose length differs from that of most rows. A query
with fewer than ``k`` candidates gets them all. Rows that repeat an id are each
candidates; as a query the id counts once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128
PIVOT_SAMPLE = 4096
# Greatest cosine between two pivots. The next one holds when the sample has too few.
PIVOT_COSINES = (0.8, 0.9, 0.99, 1 - 1e-9)
ORDER_LENGTH = 64  # pivots of each order that are posted
SHARD_VECTORS = 8192
QUERY_BLOCK = 50_000
# How many of a shard's best by footrule distance are ranked exactly.
RERANKED_SHARE, RERANKED_LEAST = 0.15, 1000


def matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype("f8").reshape(table.num_rows, -1)


def vector_lengths(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square overflows.
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return largest[:, 0] * np.linalg.norm(vectors / largest, axis=1)


def spread_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows of ``sample`` that lie apart, early rows first."""
    # Scaled by the largest component first, so that no square overflows.
    directions = sample / np.abs(sample).max(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    chosen, nearest = [], np.full(len(sample), -1.0)
    for limit in PIVOT_COSINES:
        for row in range(len(sample)):
            if len(chosen) < PIVOTS and nearest[row] <= limit:
                chosen.append(row)
                nearest = np.maximum(nearest, directions @ directions[row])
    return sample[chosen]


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each pivot's rank in each vector's order, cut at ``ORDER_LENGTH``."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(order.shape[1])[None, :], axis=1)
    return np.minimum(ranks, ORDER_LENGTH)


class InvertedFiles:
    """One shard's vectors, posted under their nearest pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.pivots = ids[by_id], vectors[by_id], pivots
        self.lengths = vector_lengths(self.vectors)
        self.lengths /= self.lengths.max()
        ranks = pivot_ranks(self.vectors, pivots)
        self.posted = [np.flatnonzero(ranks[:, p] < ORDER_LENGTH) for p in range(len(pivots))]
        self.ranks = [ranks[rows, p] for p, rows in enumerate(self.posted)]

    def search(self, query_id: int, query: np.ndarray, ranks: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found."""
        # How far each shared pivot takes the footrule distance below its greatest
        # value, in which no pivot is shared.
        shared = np.zeros(len(self.ids), "i8")
        for pivot in np.flatnonzero(ranks < ORDER_LENGTH):
            shared[self.posted[pivot]] += ORDER_LENGTH - np.maximum(self.ranks[pivot], ranks[pivot])
        promise = (shared - shared.mean()) * self.lengths
        kept = min(len(promise), max(4 * k + 1, RERANKED_LEAST, ceil(RERANKED_SHARE * len(promise))))
        least = np.partition(promise, -kept)[-kept]
        above = np.flatnonzero(promise > least)
        # Equal ones go to the smaller id, so that copies are not cut at random.
        best = np.concatenate([above, np.flatnonzero(promise == least)[: kept - len(above)]])
        best = best[self.ids[best] != query_id]
        # Summed row by row: equal vectors get equal scores.
        scores = (self.vectors[best] * query).sum(axis=1)
        first = np.lexsort((self.ids[best], -scores))[:k]
        return self.ids[best][first], scores[first]


def usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For the rows of ``df`` (vec_id, embedding) where ``is_query`` holds, their
    ``k`` nearest other rows: query_id, rank, vec_id, score."""
    valid = df.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = valid.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length, total = (most["length"], most["count"]) if most else (0, 0)
    rows = valid.filter(F.size("embedding") == length).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")
    )
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("embedding").toArrow()
    pivots = spread_pivots(matrix(sample)) if total else np.zeros((0, 1))
    queries = rows.filter("is_query").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards, blocks = max(1, ceil(total / SHARD_VECTORS)), max(1, ceil(total / QUERY_BLOCK / 4))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = rows.select("vec_id", "embedding", dealt(shards).alias("shard"), numbers(blocks).alias("block"))
    right = queries.select("vec_id", "embedding", numbers(shards).alias("shard"), dealt(blocks).alias("block"))

    def search(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and asked.num_rows:
            files = InvertedFiles(vectors["vec_id"].to_numpy(), matrix(vectors), pivots)
            wanted = matrix(asked)
            for query_id, query, ranks in zip(asked["vec_id"].to_pylist(), wanted, pivot_ranks(wanted, pivots)):
                ids, scores = files.search(query_id, query, ranks, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "i8")] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
