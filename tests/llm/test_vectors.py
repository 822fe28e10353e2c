"""Vector searches against brute force over small random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.neighbours import nearest_by_cosine
from shelfwise.llm.top_k import top_k_inner_product

N = 700


@pytest.fixture(scope="module")
def matrix():
    matrix = np.random.default_rng(1).normal(size=(N, 16))
    matrix[5] = matrix[10]  # a tie
    return matrix


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    odd = [(N, None), (N + 1, [float("nan")] * 16), (N + 2, [None] * 16), (N + 3, []), (N + 4, [float("inf")] * 16)]
    rows = [*((i, list(map(float, v))) for i, v in enumerate(matrix)), *odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))


def best(scores: np.ndarray, own: int, k: int) -> list[int]:
    ids = np.delete(np.arange(N), own)
    return ids[np.lexsort((ids, -scores[ids]))][:k].tolist()


def test_top_k_is_exact(vectors, matrix):
    values = np.floor(64 * matrix).astype(int)
    rows = top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, 7, rows_per_block=200, queries_per_block=20).collect()
    assert len({r.query_id for r in rows}) == N // 20
    for query in range(0, N, 20):
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        scores = values @ values[query]
        assert found == [(i + 1, v, scores[v]) for i, v in enumerate(best(scores, query, 7))]
    assert top_k_inner_product(vectors.limit(0), F.lit(True), 7).count() == 0
    assert top_k_inner_product(vectors.where("vec_id < 4"), F.lit(True), 7).count() == 12


def test_neighbours_have_high_recall(vectors, matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = nearest_by_cosine(vectors, F.col("vec_id") % 10 == 0, 5, rows_per_block=300).collect()
    hits = 0
    for query in range(0, N, 10):
        found = {r.vec_id: r.score for r in rows if r.query_id == query}
        scores = unit @ unit[query]
        assert len(found) == 5 and all(s == pytest.approx(scores[v], abs=1e-12) for v, s in found.items())
        hits += len(found.keys() & set(best(scores, query, 5)))
    assert hits >= 0.9 * len(rows)
    assert nearest_by_cosine(vectors.limit(0), F.lit(True), 5).count() == 0
