"""Nearest vectors by inner product, with a vantage-point tree per shard.

An added coordinate gives all vectors the length of the longest. Among such
vectors the largest inner product with a query is the smallest distance to
it, so the triangle inequality applies. Vectors are dealt into shards of
bounded size, each with its own tree; blocks of queries visit every shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemrec.session import stage

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 8192, 256


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """A vantage-point tree as an order of the points and a radius for each.

    A node is a range of that order. Its first point is the vantage point.
    Its nearer half comes first, up to the radius that stands at the place
    where the farther half begins."""
    order, radius = np.arange(len(points)), np.zeros(len(points))
    ranges = [(0, len(points))]
    while ranges:
        low, high = ranges.pop()
        if high - low <= leaf_rows:
            continue
        distance = np.linalg.norm(points[order[low:high]] - points[order[low]], axis=1)
        distance[0] = -1.0
        half = (high - low) // 2
        nearest = np.argpartition(distance, half)
        nearest = np.concatenate([[0], nearest[nearest != 0]])
        radius[low + half] = distance[nearest[half]]
        order[low:high] = order[low:high][nearest]
        ranges += [(low, low + half), (low + half, high)]
    return order, radius


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row and in the order of the coordinates, so that equal vectors
    get equal products wherever they stand."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


class ShardSearch:
    """Searches the tree of one shard for a block of queries at a time."""

    def __init__(self, ids, vectors, radius, longest, query_ids, queries, k, pruning):
        self.ids, self.vectors, self.radius, self.k, self.pruning = ids, vectors, radius, k, pruning
        self.extra = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))
        self.query_ids, self.queries = query_ids, queries
        self.reach = longest**2 + (queries**2).sum(1)
        self.rounding = 1e-6 * longest
        self.slack = 1e-12 * longest * np.sqrt((queries**2).sum(1))
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def scan(self, low: int, high: int, active: np.ndarray) -> None:
        """Compare the active queries with all vectors of a leaf."""
        rough = self.queries[active] @ self.vectors[low:high].T
        rough[self.query_ids[active][:, None] == self.ids[low:high]] = -np.inf
        least = self.score[active, -1]
        if high - low > self.k:
            least = np.maximum(least, np.partition(rough, high - low - self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((rough >= (least - self.slack[active])[:, None]) & (rough > -np.inf))
        touched, row = np.unique(row, return_inverse=True)
        touched = active[touched]
        score = np.concatenate([self.score[touched].ravel(), inner_products(self.queries[touched[row]], self.vectors[low + column])])
        found = np.concatenate([self.found[touched].ravel(), self.ids[low + column]])
        row = np.concatenate([np.repeat(np.arange(len(touched)), self.k), row])
        best = np.lexsort((found, -score, row))
        first = np.searchsorted(row[best], np.arange(len(touched)))
        best = best[first[:, None] + np.arange(self.k)]
        self.score[touched], self.found[touched] = score[best], found[best]

    def visit(self, low: int, high: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if high - low <= LEAF_ROWS:
            self.scan(low, high, active)
            return
        half = low + (high - low) // 2
        distance = np.sqrt(np.maximum(0, self.reach[active] - 2 * self.queries[active] @ self.vectors[low]))
        near = distance < self.radius[half]
        self.visit(low, half, active[near])
        self.visit(half, high, active[~near])
        farthest = np.sqrt(np.maximum(0, self.reach[active] - 2 * self.score[active, -1]))
        open_side = self.pruning * np.abs(distance - self.radius[half]) <= farthest + self.rounding
        self.visit(half, high, active[near & open_side])
        self.visit(low, half, active[~near & open_side])


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, v, size, norm) of the vectors that can be compared: not
    null, without null, infinite or NaN components, and not all zero. Rows
    without vec_id are left out; of rows that share one, the least vector
    stands for all."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(v).alias("v"))
        .withColumn("size", F.size("v"))
        .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))
    )


def nearest_neighbors(vectors: DataFrame, is_query, k: int = 20, pruning: float = 1.0) -> DataFrame:
    """For each row of (vec_id, embedding) that meets the condition
    ``is_query``, the ``k`` other rows with the largest inner product.

    Returns (query_id, rank, vec_id, score), fewer than ``k`` rows where
    there are fewer candidates; ties go to the smaller vec_id. Vectors of
    different size are not compared. ``pruning`` multiplies the bound by
    which a branch is ruled out: 1 finds the exact result, more is faster
    and may miss neighbours."""
    spark = vectors.sparkSession
    clean = stage(spark, valid_vectors(vectors), "vectors")
    rows, longest = clean.agg(F.count("*"), F.max("norm")).first()
    shards, blocks = math.ceil(rows / SHARD_ROWS) or 1, math.ceil(rows / QUERY_ROWS / 16) or 1
    longest = longest or 0.0

    def build(points: pd.DataFrame) -> pd.DataFrame:
        ids, v = points["vec_id"].to_numpy(), np.stack(points["v"])
        extra = np.sqrt(np.maximum(0, longest**2 - (v**2).sum(1)))
        order, radius = build_tree(np.column_stack([v, extra]))
        one = {"size": v.shape[1], "shard": points["shard"].iloc[0], "ids": ids[order].tobytes()}
        return pd.DataFrame([one | {"vectors": v[order].tobytes(), "radius": radius.tobytes()}])

    sharded = clean.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = stage(
        spark,
        sharded.select("vec_id", "v", "size", "shard").groupBy("size", "shard").applyInPandas(build, "size int, shard int, ids binary, vectors binary, radius binary"),
        "index",
    )

    def search(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = np.frombuffer(tree["ids"].iloc[0], np.int64)
        shard = ShardSearch(
            ids,
            np.frombuffer(tree["vectors"].iloc[0]).reshape(len(ids), -1),
            np.frombuffer(tree["radius"].iloc[0]),
            longest,
            asked["vec_id"].to_numpy(),
            np.stack(asked["v"]),
            k,
            pruning,
        )
        shard.visit(0, len(ids), np.arange(len(asked)))
        found = shard.score > -np.inf
        query_ids = np.repeat(shard.query_ids, found.sum(1))
        return pd.DataFrame({"query_id": query_ids, "vec_id": shard.found[found], "score": shard.score[found]})

    def to_each(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    queries = clean.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    asked = queries.select("vec_id", "v", "size", "block", to_each(shards).alias("shard")).groupBy("size", "shard", "block")
    found = (
        index.withColumn("block", to_each(blocks))
        .groupBy("size", "shard", "block")
        .cogroup(asked)
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbors(embeddings, F.col("vec_id") % 20 == 0)
