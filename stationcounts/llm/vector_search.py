"""Approximate nearest neighbours: one vantage-point tree for each shard of the vectors.

Vectors are scaled to length one, where the order by cosine is the order by distance. A tree
node measures its vectors' distances to one of them, the vantage point, and puts the closer half
into one branch and the farther half into the other, each with its range of distances. By the
triangle inequality a branch whose range lies further from the query's own distance than the
nearest neighbours found so far can't improve them. ``relax`` divides that bound: with 1 the
search is exact, larger values skip more branches and may miss neighbours.

Every vector is indexed. Each shard's vectors and a copy of the queries meet in one task, vectors
first, so a task holds one tree and a batch of queries at a time, however many queries there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcounts.llm.common import read_columns

#: Vectors that a leaf holds; it is searched as a whole.
LEAF = 64
#: Components in one shard, which bounds a task's memory (8 bytes each).
SHARD_VALUES = 1 << 24


class VantageTree:
    """A vantage-point tree over the rows of ``vectors``, which all have one length above 0."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.units = vectors / self.norms[:, None]
        self.order = np.arange(len(ids))
        self.root = self._build(0, len(ids))

    def _build(self, start: int, end: int) -> tuple:
        """(start, end) of a leaf, or (vantage point, (low, high, node) of both branches)."""
        if end - start <= LEAF:
            return start, end
        rows = self.order[start:end]
        # The vector farthest from the first one lies at the edge, where distances spread most.
        seen = np.linalg.norm(self.units[rows] - self.units[rows[0]], axis=1)
        vantage = self.units[rows[seen.argmax()]]
        apart = np.linalg.norm(self.units[rows] - vantage, axis=1)
        half = len(rows) // 2
        sides = np.argpartition(apart, half)
        self.order[start:end] = rows[sides]
        apart = apart[sides]
        return vantage, (
            (apart[:half].min(), apart[:half].max(), self._build(start, start + half)),
            (apart[half:].min(), apart[half:].max(), self._build(start + half, end)))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple:
        """The ``k`` nearest ids and cosines of each query, without the query's own id.

        Missing neighbours have a score of minus infinity. Equal scores go to the smaller id.
        """
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        units = queries / norms[:, None]
        scores = np.full((len(ids), k), -np.inf)
        near = np.full((len(ids), k), np.iinfo(np.int64).max)

        def leaf(start, end, active):
            rows = self.order[start:end]
            rough = units[active] @ self.units[rows].T
            # Rounding differs between products of whole matrices, so close calls are kept.
            q, r = np.nonzero((rough >= scores[active, -1:] - 1e-9)
                              & (self.ids[rows] != ids[active][:, None]))
            q, r = active[q], rows[r]
            exact = np.einsum("ij,ij->i", queries[q], self.vectors[r]) / (norms[q] * self.norms[r])
            touched = np.unique(q)
            q = np.concatenate((q, np.repeat(touched, k)))
            exact = np.concatenate((exact, scores[touched].ravel()))
            found = np.concatenate((self.ids[r], near[touched].ravel()))
            best = np.lexsort((found, -exact, q))
            rank = np.arange(len(q)) - np.searchsorted(q[best], q[best])
            best, rank = best[rank < k], rank[rank < k]
            scores[q[best], rank], near[q[best], rank] = exact[best], found[best]

        def visit(node, active):
            if len(node) == 2 and isinstance(node[0], int):
                return leaf(*node, active)
            vantage, branches = node
            apart = np.linalg.norm(units[active] - vantage, axis=1)
            middle = (branches[0][1] + branches[1][0]) / 2
            # Each query enters its own side first, which tightens its bound for the other one.
            for mine in (True, False):
                for side, (low, high, child) in enumerate(branches):
                    closer = apart < middle
                    enter = closer == ((side == 0) == mine)
                    if not mine:
                        bound = np.sqrt(np.maximum(0, 2 - 2 * scores[active, -1])) / relax
                        enter &= (low - apart <= bound + 1e-7) & (apart - high <= bound + 1e-7)
                    if enter.any():
                        visit(child, active[enter])

        visit(self.root, np.arange(len(ids)))
        return near, scores


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.15,
                       batch: int = 2048) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest ``vectors`` found for each query.

    Both tables have vec_id and embedding. The score is the cosine in double precision; the
    vector with the query's own id is no neighbour. Ids are whole numbers; of rows with the same
    id, the least embedding counts. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without an id. A query is compared only with vectors
    of its own length; with fewer than ``k`` of them, all are returned. ``relax`` of 1 makes the
    search exact.
    """
    def usable(df):
        value = F.transform("embedding", lambda x: x.cast("double"))
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long"), value.alias("vector"))
                .where("vec_id IS NOT NULL").where(whole)
                .where(F.exists("vector", lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))

    index = usable(vectors)
    size = index.agg(F.count("*").alias("n"), F.sum(F.size("vector")).alias("v")).first()
    # Small tables have 32 shards of at least 256 vectors, so that many tasks share the work.
    shards = max(1, math.ceil((size.v or 0) / SHARD_VALUES), min(32, size.n // 256))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    both = index.select(place.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector").union(
        usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                               F.lit(True).alias("asks"), "vec_id", "vector"))

    def run(batches):
        shard, rows, trees = None, [], None

        def answer(ids, values):
            lengths = np.array([len(v) for v in values])
            for length in np.unique(lengths):
                if length in trees:
                    at = np.flatnonzero(lengths == length)
                    mine = ids[at]
                    near, scores = trees[length].search(
                        mine, np.stack([values[i] for i in at]), k, relax)
                    q, r = np.nonzero(scores > -np.inf)
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": mine[q], "vec_id": near[q, r], "score": scores[q, r]})

        def plant():
            by_length: dict = {}
            for ids, values in rows:
                for i, v in zip(ids, values):
                    by_length.setdefault(len(v), []).append((i, v))
            rows.clear()
            return {n: VantageTree(np.array([i for i, _ in x]), np.stack([v for _, v in x]))
                    for n, x in by_length.items()}

        for part in batches:
            for start in range(0, part.num_rows, batch):
                cut = part.slice(start, batch)
                places = cut.column("shard").to_numpy()
                asks = cut.column("asks").to_numpy(zero_copy_only=False)
                ids = cut.column("vec_id").to_numpy()
                values = cut.column("vector").to_numpy(zero_copy_only=False)
                edges = np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(int)) != 0))
                for a, b in zip([0, *(edges + 1)], [*(edges + 1), len(ids)]):
                    if a == b:
                        continue
                    if places[a] != shard:
                        shard, trees = places[a], None
                        rows.clear()
                    if not asks[a]:
                        rows.append((ids[a:b], values[a:b]))
                        continue
                    trees = plant() if trees is None else trees
                    yield from answer(ids[a:b], values[a:b])

    found = (both.repartition(shards, "shard").sortWithinPartitions("shard", "asks", "vec_id")
             .mapInArrow(run, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
