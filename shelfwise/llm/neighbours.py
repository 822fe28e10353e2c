"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors of unit length are projected to a few Gaussian directions.  The squared
projected distance of two vectors, divided by their squared distance, follows a
chi-square distribution.  A kd-tree over the projected points yields them in
order of projected distance; each is verified on the original vectors.  The
search of a query stops once a point that is still to come would, if it were
nearer than the k-th neighbour found, project this far out with a probability
below a set limit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

LEAF = 64


def chi_square_limit(dimensions: int, confidence: float) -> float:
    """The value that a chi-square variable of an even number of ``dimensions``
    stays below with probability ``confidence``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split at the median of the widest dimension down to leaves of at most
    ``LEAF`` points: the order of the points, the first point of every leaf
    (and the end), and each leaf's lower and upper corner."""
    order, leaves, todo = np.arange(len(points)), [], [(0, len(points))]
    while todo:
        start, end = todo.pop()
        if end - start <= LEAF:
            leaves.append(start)
            continue
        part = order[start:end]
        widest = np.ptp(points[part], axis=0).argmax()
        middle = (end - start) // 2
        order[start:end] = part[np.argpartition(points[part, widest], middle)]
        todo += [(start, start + middle), (start + middle, end)]
    starts = np.sort(leaves)
    lower = np.minimum.reduceat(points[order], starts)
    upper = np.maximum.reduceat(points[order], starts)
    return order, np.append(starts, len(points)), lower, upper


def _nearest(query: np.ndarray, point: np.ndarray, own: int, limit: float, k: int, tree: tuple,
             vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the k best of the points verified before the stop."""
    starts, lower, upper = tree
    outside = np.maximum(np.maximum(lower - point, point - upper), 0)
    projected = np.einsum("ij,ij->i", outside, outside)
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    for leaf in projected.argsort(kind="stable"):
        if len(best) == k and projected[leaf] > limit * max(0.0, 2 - 2 * best[-1]):
            break
        part = slice(starts[leaf], starts[leaf + 1])
        cosine = vectors[part] @ query
        near = cosine >= best[-1] if len(best) == k else np.ones(len(cosine), bool)
        near &= ids[part] != own
        if near.any():
            best_ids, best = np.append(best_ids, ids[part][near]), np.append(best, cosine[near])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
    return best_ids, best


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int, dimensions: int = 8, confidence: float = 0.9,
                      rows_per_block: int = 16384, queries_per_block: int = 256, seed: int = 7) -> DataFrame:
    """About the ``k`` rows with the largest cosine for every query row:
    query_id, rank (from 1), vec_id, score (the exact cosine in double
    precision); ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding; queries are its rows where
    ``is_query`` holds, and a query is not its own candidate.  ``confidence`` is
    the chance that the stop misses no given neighbour.  Vectors that are null,
    zero or empty, or hold null or non-finite components, take no part.  Rows
    that share a vec_id count once (the one that sorts first).  A query meets
    only vectors of its own length.  Fewer candidates than ``k``: all of them;
    no rows: no result."""
    embedding = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(embedding, lambda x: x != 0)
    rows = stored(vectors.where(usable).select("vec_id", embedding.alias("values"), is_query.alias("is_query"))
                  .groupBy("vec_id").agg(F.min("values").alias("values"), F.max("is_query").alias("is_query"))
                  .withColumn("size", F.size("values")), "usable-vectors")
    # One row per vector length.
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("queries")) \
        .select("size", F.ceil(F.col("n") / rows_per_block).alias("row_blocks"),
                F.ceil(F.col("queries") / queries_per_block).alias("query_blocks")).where("query_blocks > 0")
    dealt = rows.join(F.broadcast(sizes), "size")
    limit = chi_square_limit(dimensions, confidence)

    def unit(values: pd.Series) -> np.ndarray:
        matrix = np.stack(values.to_numpy())
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def directions(size: int) -> np.ndarray:
        return np.random.default_rng(seed).normal(size=(size, dimensions))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        matrix = unit(frame["values"])
        order, starts, lower, upper = kd_leaves(matrix @ directions(matrix.shape[1]))
        return pd.DataFrame({
            "size": frame["size"].iloc[:1], "block": frame["block"].iloc[:1],
            "ids": [frame["vec_id"].to_numpy()[order].tobytes()], "vectors": [matrix[order].tobytes()],
            "starts": [starts.tobytes()], "lower": [lower.tobytes()], "upper": [upper.tobytes()],
            "query_blocks": frame["query_blocks"].iloc[:1]})

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
        row, asked, found = block.iloc[0], unit(queries["values"]), []
        ids = np.frombuffer(row["ids"], np.int64)
        held = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        tree = (np.frombuffer(row["starts"], np.int64), *(
            np.frombuffer(row[c]).reshape(-1, dimensions) for c in ("lower", "upper")))
        for query_id, query, point in zip(queries["vec_id"], asked, asked @ directions(asked.shape[1])):
            near, cosine = _nearest(query, point, query_id, limit, k, tree, held, ids)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": cosine}))
        return pd.concat(found)

    # Blocks of about equal size by hash.  Every block of queries visits every block of rows.
    visit = ["size", "block", "query_block"]
    index = stored(dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "row_blocks")).groupBy("size", "block")
                   .applyInPandas(build, "size int, block long, ids binary, vectors binary, starts binary, "
                                  "lower binary, upper binary, query_blocks long"), "projected-trees")
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    queries = dealt.where("is_query").select(
        "size", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), "query_blocks").alias("query_block"), "vec_id", "values")
    found = index.groupBy(*visit).cogroup(queries.groupBy(*visit)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
