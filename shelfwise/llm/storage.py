"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts the lineage: losing an executor later costs a re-read,
not a recomputation, and a table that several steps read is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
