"""A folder of named Parquet tables with all-or-nothing replacement.

Each replacement of a table is written as a new version folder
``<root>/<name>/v=<version>``.  Spark's output committer writes the
``_SUCCESS`` marker only after every task has committed, and readers only
ever open the newest version that carries it, so a reader sees either the
old table or the complete new one, never a partial write, and a failed job
leaves the previous version in place.  Appends add files to the current
version.  Nothing is ever deleted by the store; retiring old versions is a
housekeeping decision for the owner of the folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Keeps output files at a size readers can split and prune well.
MAX_RECORDS_PER_FILE = 5_000_000


def default_root(spark: SparkSession) -> str:
    """Tables live under the session's warehouse folder unless told otherwise."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    # -- file system helpers (Hadoop API, so any cluster file system works) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed_versions(self, name: str) -> list[str]:
        fs, base = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(child.suffix("/_SUCCESS")):
                    out.append(child.getName())
        return sorted(out)

    # -- public API --
    def table_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        versions = self._committed_versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.table_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.table_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name``; returns the stored rows."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
        return self.spark.read.parquet(path)

    def ensure(self, name: str, initial: DataFrame) -> DataFrame:
        """Create ``name`` from ``initial`` if it has no committed version."""
        return self.read(name) if self.exists(name) else self.replace(name, initial)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current version (creating the table if absent)."""
        path = self.table_path(name)
        if path is None:
            self.replace(name, df)
        else:
            df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
