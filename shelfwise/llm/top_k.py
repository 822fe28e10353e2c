"""Exact top-k search by integer inner product over a bit-sliced index.

Every component of a vector is an integer attribute.  The index stores blocks
of rows as bit slices: slice b of an attribute is a bitmap with one bit per
row.  For a query the weighted attributes are added slice by slice with bitmap
arithmetic, which gives the score of every row of a block as bit slices.  The
top rows are then picked from the most significant slice downward; rows that
tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

def quantised(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) of every component in double precision; null for a
    vector that is null or empty or holds a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)),
                  F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words, padded with zeros."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(np.ascontiguousarray(bits), [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(np.uint64)


def _unpacked(words: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little")[..., :n].astype(bool)


def _slices(values: np.ndarray) -> np.ndarray:
    """(rows, attributes) of integers -> (attributes, slices, words): the bits
    of every attribute above its smallest value in the block."""
    above = (values - values.min(axis=0)).T.astype(np.uint64)
    depth = max(1, int(above.max()).bit_length())
    return np.stack([_packed(above >> np.uint64(b) & np.uint64(1) != 0) for b in range(depth)], axis=1)


def _sum_columns(columns: list[list[np.ndarray]], words: int) -> list[np.ndarray]:
    """Add bitmaps of equal weight with full adders: three bitmaps of one
    column become a sum there and a carry in the next column."""
    total = []
    while columns:
        parts, *columns = columns
        column = np.concatenate(parts) if parts else np.zeros((1, words), np.uint64)
        carries = []
        while len(column) > 1:
            n = max(1, len(column) // 3)
            a, b = column[:n], column[n:2 * n]
            either = a ^ b
            a &= b
            if len(column) == 2:
                column = either
            else:
                c = column[2 * n:3 * n]
                a |= either & c
                c ^= either
                column = column[2 * n:]
            carries.append(a)
        if carries:
            columns = columns or [[]]
            columns[0] = columns[0] + carries
        total.append(column[0])
    return total


def _scores_as_slices(index: np.ndarray, complement: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Slices of the weighted attribute sum, up to a constant of the query: a
    negative weight adds the complement of the attribute's slices."""
    depth, words = index.shape[1:]
    magnitudes = np.abs(weights)
    heaviest = max(1, int(magnitudes.max()).bit_length())
    columns: list[list[np.ndarray]] = [[] for _ in range(depth + heaviest - 1)]
    for shift in range(heaviest):
        chosen = magnitudes >> shift & 1 == 1
        for slices, signed in ((index, chosen & (weights > 0)), (complement, chosen & (weights < 0))):
            if signed.any():
                for b in range(depth):
                    columns[shift + b].append(slices[signed, b])
    return _sum_columns(columns, words)


def _top_rows(scores: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Bitmap of the rows that are surely in the top k or tie at the boundary."""
    above, equal = np.zeros_like(rows), rows
    for bits in reversed(scores):
        higher = above | equal & bits
        n = int(np.bitwise_count(higher).sum())
        if n > k:
            equal = equal & bits
        else:
            above, equal = higher, equal & ~bits
            if n == k:
                return above
    return above | equal


def _search_block(ids: np.ndarray, values: np.ndarray, index: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, k: int) -> list[pd.DataFrame]:
    everyone, complement, found = _packed(np.ones(len(ids), bool)), ~index, []
    places = {int(v): i for i, v in enumerate(ids)}
    for query_id, weights in zip(query_ids, queries):
        rows = everyone
        if int(query_id) in places:
            rows = everyone.copy()
            at = places[int(query_id)]
            rows[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        scores = _scores_as_slices(index, complement, weights)
        top = np.flatnonzero(_unpacked(_top_rows(scores, rows, k), len(ids)))
        score = values[top].astype(np.int64) @ weights
        best = np.lexsort((ids[top], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[top][best], "score": score[best]}))
    return found


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, rows_per_block: int = 16384,
                        queries_per_block: int = 512) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row:
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding; queries are its rows where
    ``is_query`` holds, and a query is not its own candidate.  Components become
    floor(scale * x).  Vectors that are null, empty or hold null or non-finite
    components take no part.  Rows that share a vec_id count once (the one that
    sorts first).  A query meets only vectors of its own length.  Fewer
    candidates than ``k``: all of them; no rows: no result."""
    rows = vectors.select("vec_id", quantised("embedding", scale).alias("values"), is_query.alias("is_query")) \
        .where(F.col("values").isNotNull()).groupBy("vec_id").agg(
            F.min("values").alias("values"), F.max("is_query").alias("is_query")) \
        .withColumn("size", F.size("values"))
    rows = stored(rows, "quantised-vectors")
    # One row per vector length.
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("queries")) \
        .select("size", F.ceil(F.col("n") / rows_per_block).alias("row_blocks"),
                F.ceil(F.col("queries") / queries_per_block).alias("query_blocks")).where("query_blocks > 0")
    dealt = rows.join(F.broadcast(sizes), "size")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        values = np.stack(frame["values"].to_numpy())
        index = _slices(values)
        kind = np.result_type(*map(np.min_scalar_type, (values.min(), values.max(), -1)))
        return pd.DataFrame({
            "size": frame["size"].iloc[:1], "block": frame["block"].iloc[:1], "ids": [frame["vec_id"].to_numpy().tobytes()],
            "kind": [kind.str], "row_values": [values.astype(kind).tobytes()], "slices": [index.tobytes()],
            "query_blocks": frame["query_blocks"].iloc[:1]})

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        row = block.iloc[0]
        ids = np.frombuffer(row["ids"], np.int64)
        values = np.frombuffer(row["row_values"], row["kind"]).reshape(len(ids), -1)
        slices = np.frombuffer(row["slices"], np.uint64).reshape(values.shape[1], -1, -(-len(ids) // 64))
        weights = np.stack(queries["values"].to_numpy())
        return pd.concat(_search_block(ids, values, slices, queries["vec_id"].to_numpy(), weights, k))

    # Blocks of about equal size by hash.  Every block of queries visits every block of rows.
    visit = ["size", "block", "query_block"]
    index = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "row_blocks")).groupBy("size", "block").applyInPandas(
        build, "size int, block long, ids binary, kind string, row_values binary, slices binary, query_blocks long")
    index = stored(index, "bit-sliced-index").withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    queries = dealt.where("is_query").select(
        "size", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), "query_blocks").alias("query_block"), "vec_id", "values")
    found = index.groupBy(*visit).cogroup(queries.groupBy(*visit)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
