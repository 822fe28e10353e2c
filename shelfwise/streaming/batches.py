"""Exactly-once tables written from ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure, so a
``foreachBatch`` writer must be idempotent.  Each batch writes into its own
attempt folder ``<table>/batch_id=<n>/attempt=<uuid>``; an attempt counts
once Spark's committer has written its ``_SUCCESS`` marker.  A replayed
batch whose output is already committed is skipped, and readers open only
committed attempts (the lowest per batch), so partial output of a crashed
attempt is never read and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed(self, table: str) -> dict[int, str]:
        """batch id -> path of its committed attempt."""
        fs, base = self._fs(f"{self.root}/{table}")
        out: dict[int, str] = {}
        if not fs.exists(base):
            return out
        for b in fs.listStatus(base):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith("batch_id=")):
                continue
            batch = int(name.split("=", 1)[1])
            for a in sorted(fs.listStatus(b.getPath()), key=lambda s: s.getPath().getName()):
                if a.isDirectory() and fs.exists(a.getPath().suffix("/_SUCCESS")):
                    out[batch] = a.getPath().toString()
                    break
        return out

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        if batch_id in self._committed(table):
            return
        df.write.parquet(f"{self.root}/{table}/batch_id={batch_id:012d}/attempt={uuid.uuid4().hex}")

    def read(self, table: str, schema, before: int | None = None) -> DataFrame:
        """Committed rows of all batches (or of batches before ``before``)."""
        paths = [p for b, p in sorted(self._committed(table).items()) if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
