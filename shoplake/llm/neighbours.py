"""Nearest neighbours by inner product, with a vantage-point tree per shard.

One more component makes all vectors of a shard equally long, so the largest
inner product is the smallest distance, and the triangle inequality tells which
branches can't hold a nearer vector.  Each block of queries visits each shard,
and the best of all shards remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128


class VantageTree:
    """The vectors of a shard, searched for many queries at once."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, relaxed: float = 1.0):
        self.vectors, self.ids, self.relaxed = vectors, ids, relaxed
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = self.squares.max()
        self.root = self.build(np.arange(len(ids)))

    def build(self, rows: np.ndarray):
        """A leaf's rows, or (vantage row, radius, rows within, rows beyond)."""
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = rows[len(rows) // 2]
        extra = np.sqrt(np.maximum(self.longest - self.squares[rows], 0))
        own = np.sqrt(max(self.longest - self.squares[vantage], 0))
        gaps = ((self.vectors[rows] - self.vectors[vantage]) ** 2).sum(axis=1) + (extra - own) ** 2
        distance = np.sqrt(gaps)
        radius = np.median(distance)
        within = distance <= radius
        if within.all():  # many equal vectors
            within = distance < radius
            if not within.any():
                return rows
            radius = distance[within].max()
        return vantage, radius, self.build(rows[within]), self.build(rows[~within])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors of each query, best first; the
        score is -inf where there are fewer."""
        self.queries, self.query_ids = queries, query_ids
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            self.compare(node, asking)
            return
        vantage, radius, within, beyond = node
        product = self.queries[asking] @ self.vectors[vantage]
        distance = np.sqrt(np.maximum(self.lengths[asking] + self.longest - 2 * product, 0))
        for near, far, chosen in ((within, beyond, distance <= radius), (beyond, within, distance > radius)):
            own = asking[chosen]
            self.visit(near, own)
            reach = np.sqrt(np.maximum(self.lengths[own] + self.longest - 2 * self.best[own, -1], 0))
            gap = np.abs(distance[chosen] - radius)
            self.visit(far, own[gap * self.relaxed <= reach + 1e-6])

    def compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        # einsum adds up in the same order for each pair, so equal vectors tie
        scores = np.einsum("ij,kj->ik", self.queries[asking], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores = np.where(ids == self.query_ids[asking][:, None], -np.inf, scores)
        better = (scores >= self.best[asking, -1:]).any(axis=1)
        asking, scores, ids = asking[better], scores[better], ids[better]
        scores = np.concatenate([self.best[asking], scores], axis=1)
        ids = np.concatenate([self.found[asking], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.best.shape[1]]
        self.best[asking] = np.take_along_axis(scores, order, axis=1)
        self.found[asking] = np.take_along_axis(ids, order, axis=1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, relaxed: float = 1.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors with
    the largest inner product with each query, without the query's own id.

    Ties go to the smaller id.  ``relaxed`` over 1 skips branches that are
    unlikely to hold a nearer vector; at 1 the search is exact.  Vectors that
    are null, zero or hold null or non-finite components, and rows without an
    id, take no part.  Of rows with the same id one counts.  Vectors of different length don't meet."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        df = df.where(F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
        return df.groupBy("id").agg(F.min("v").alias("v")).withColumn("length", F.size("v"))

    vectors, queries = usable(vectors), usable(queries)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    there = vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    columns = "query_id long, vec_id long, score double"

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(np.stack(rows.v.to_list()), rows.id.to_numpy(), relaxed)
        ids, scores = tree.search(np.stack(asking.v.to_list()), asking.id.to_numpy(), k)
        found = pd.DataFrame({
            "query_id": np.repeat(asking.id.to_numpy(), k), "vec_id": ids.ravel(), "score": scores.ravel()})
        return found[np.isfinite(found.score)]

    groups = ["length", "shard", "block"]
    found = there.groupBy(*groups).cogroup(asked.groupBy(*groups)).applyInPandas(search, columns)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
