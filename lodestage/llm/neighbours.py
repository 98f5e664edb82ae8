"""Nearest neighbours by collision counting on query-centred projections.

Vectors are dealt into blocks.  Each block projects its vectors on random lines and
sorts every projection.  A query projects itself too and looks at the vectors within a
window around it on each line; those that fall into the windows of enough lines are
verified by their true distance.  The windows grow (virtual rehashing of one index)
until the query has enough verified vectors within the radius they stand for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


LINES = 64
#: Window width per radius, and the share of windows that a near vector falls into.
#: A vector at the radius falls into each with a chance of 0.55.
WIDTH, COLLISIONS = 1.5, 0.46
GROWTH = 1.1
BLOCK_VECTORS, SHARE_QUERIES = 25_000, 2_000


def _lines(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, LINES))


class CollisionIndex:
    """One block of vectors with its sorted projections."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rough = vectors, vectors.astype(np.float32)
        projected = vectors @ _lines(vectors.shape[1])
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()
        self.radius = np.median(projected.std(axis=0)) / 4 + 1e-12

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the vectors found, the ``k`` nearest among them."""
        n, rough = len(self.vectors), query.astype(np.float32)
        low = high = np.array([np.searchsorted(line, at) for line, at in zip(self.sorted, query @ _lines(len(query)))])
        centre, hits = query @ _lines(len(query)), np.zeros(n, dtype=np.int64)
        seen, known, distances = np.zeros(n, dtype=bool), [], np.zeros(0, dtype=np.float32)
        radius = self.radius / GROWTH  # queries of a block tend to need similar windows
        while True:
            half = radius * WIDTH / 2
            left = np.array([np.searchsorted(line, at - half) for line, at in zip(self.sorted, centre)])
            right = np.array([np.searchsorted(line, at + half, side="right") for line, at in zip(self.sorted, centre)])
            left, right = np.minimum(left, low), np.maximum(right, high)
            fresh = [part for line, a, b, c, d in zip(self.order, left, low, high, right) for part in (line[a:b], line[c:d])]
            hits += np.bincount(np.concatenate(fresh), minlength=n)
            low, high = left, right
            near = np.flatnonzero((hits >= COLLISIONS * LINES) & ~seen)
            seen[near] = True
            apart = self.rough[near] - rough
            known.append(near)
            distances = np.concatenate([distances, np.sqrt(np.einsum("ij,ij->i", apart, apart))])
            enough = len(distances) >= k
            if len(distances) == n or enough and np.partition(distances, k - 1)[k - 1] <= radius:
                break
            radius *= GROWTH
        self.radius = radius
        rows = np.concatenate(known)
        if enough:  # the rough distances only rule out what is clearly farther
            rows = rows[distances <= np.partition(distances, k - 1)[k - 1] * 1.001 + 1e-6]
        return rows, np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))


def _search(k: int):
    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(block) and len(queries):
            width = len(block["vector"][0])
            read = lambda table: np.array(table["vector"].combine_chunks().flatten(), dtype=np.float64).reshape(-1, width)
            ids, index = block["vec_id"].to_numpy(), CollisionIndex(read(block))
            for query_id, query in zip(queries["vec_id"].to_pylist(), read(queries)):
                rows, distances = index.nearest(query, k + int((ids == query_id).sum()))
                rows, distances = rows[ids[rows] != query_id], distances[ids[rows] != query_id]
                best = np.lexsort((ids[rows], distances))[:k]
                for column, values in zip(out, ([query_id] * len(best), ids[rows[best]].tolist(), distances[best].tolist())):
                    column += values
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, block_vectors: int = BLOCK_VECTORS,
                       share_queries: int = SHARE_QUERIES) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, both (vec_id, embedding).

    Returns (query_id, rank, vec_id, score): score is the Euclidean distance, nearest
    first, ties to the smaller vec_id, and never the query's own vec_id.  Where fewer
    than k vectors qualify, all come.  Vectors of different lengths are not compared.
    Null and zero vectors, those that hold a null, NaN or infinity, and those with a null
    vec_id take no part.  Of rows that repeat a vec_id, one counts.

    Each task holds one block of vectors and one share of the queries, and gives k rows a
    query at most.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fit = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return (table.select(F.col("vec_id").cast("long"), vector.alias("vector"))
                .where(fit & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull())
                .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")))

    vectors, queries = usable(vectors), usable(queries)
    blocks, shares = (1 + table.count() // size for table, size in ((vectors, block_vectors), (queries, share_queries)))
    spread = F.xxhash64("vec_id")
    vectors = (vectors.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("long"))
               .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    queries = (queries.withColumn("share", F.pmod(spread, F.lit(shares)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    keys = ["width", "block", "share"]
    found = (vectors.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
