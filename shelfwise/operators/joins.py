"""Joins that stay balanced when one key holds much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """Join ``rows`` with one row of ``totals`` (an aggregate by ``keys``) per key.

    Without the hash as a further key, Spark joins on the partitions that the
    aggregate already has, and can't deal those of a hot key over several tasks."""
    again = F.xxhash64(*keys).alias("_again")
    return rows.select("*", again).join(totals.select("*", again), [*keys, "_again"]).drop("_again")
