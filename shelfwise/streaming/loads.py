"""Continuous loads of the books table from the landing.

Both loads keep the first book per trimmed id: within a micro-batch the
earliest item wins, and an id emitted by an earlier batch is never
replaced.  Progress lives in the query checkpoint; outputs are written
exactly once per batch (see ``BatchTables``), so a stop and restart at any
point gives the same final rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.operators import volumes as vol
from shelfwise.session import scratch_path
from shelfwise.sources import pages as pg
from shelfwise.sources.tables import table_path
from shelfwise.streaming.batches import BatchTables

# Upper bound on landing files per micro-batch, so a backfill runs as many
# bounded batches instead of one that holds the whole landing.
MAX_FILES_PER_TRIGGER = 1000

REJECT_SCHEMA = "record_id bigint, search_id bigint, reason string"
QUARANTINE_SCHEMA = "page_id bigint, search_id bigint, start_index int, http_status int, reason string"


def _new_books(out: BatchTables, batch_id: int, candidates: DataFrame) -> DataFrame:
    emitted = out.read("books", schema.BOOKS, before=batch_id).select("book_id")
    return candidates.join(emitted, "book_id", "left_anti")


def records_batch_writer(out: BatchTables):
    """foreachBatch function loading books from a batch of volume records."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Repeated deliveries are identical rows, so the first-per-id pick
        # below needs no separate deduplication.
        out.write("rejects", batch_id, vol.rejected(batch))
        books = vol.books_from_volumes(batch, [F.col("arrived_at").asc(), F.col("record_id").asc()])
        out.write("books", batch_id, _new_books(out, batch_id, books))
    return write


def pages_batch_writer(out: BatchTables):
    """foreachBatch function loading books from a batch of landed pages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = pg.parse_bodies(pg.classify_pages(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        out.write("quarantine", batch_id, pg.quarantine(classified))
        items = pg.page_items(pg.usable_pages(classified))
        books = vol.books_from_volumes(items, [F.col(c).asc() for c in pg.PAGE_ARRIVAL])
        out.write("books", batch_id, _new_books(out, batch_id, books))
        classified.unpersist()
    return write


def landing_stream(spark: SparkSession, source_path: str, source_schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder of Parquet landing files; a single file is
    read as its folder filtered to that file name."""
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source_path = path.getParent().toString()
    return reader.parquet(source_path)


def start_load(spark: SparkSession, source_path: str, source_schema, writer, checkpoint: str,
               available_now: bool = True, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER):
    """Start a load over the landing with progress kept in ``checkpoint``."""
    source = landing_stream(spark, source_path, source_schema, max_files_per_trigger)
    stream = source.writeStream.foreachBatch(writer) \
        .option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def _run(spark, source, source_schema, make_writer, output_root):
    root = output_root or scratch_path(spark, "stream")
    out = BatchTables(spark, f"{root}/tables")
    query = start_load(spark, source, source_schema, make_writer(out), f"{root}/checkpoint")
    query.awaitTermination()
    return out.read("books", schema.BOOKS)


def stream_books_from_records(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the records load over everything landed so far; returns the books."""
    return _run(spark, table_path(tables_dir, "volume_records"), schema.VOLUME_RECORDS,
                records_batch_writer, output_root)


def stream_books_from_pages(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the pages load over everything landed so far; returns the books."""
    return _run(spark, table_path(tables_dir, "fetch_pages"), schema.FETCH_PAGES,
                pages_batch_writer, output_root)
