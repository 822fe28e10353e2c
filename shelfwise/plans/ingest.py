"""Jobs that turn the typed volume landing into book rows and the books table.

Every job takes a SparkSession and the folder holding the landed tables.
Jobs that write take an optional ``TableStore``; by default tables go under
the session's warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import volumes as vol
from shelfwise.plans.store import TableStore
from shelfwise.sources import tables

BOOKS_TABLE = "books"
REJECTS_TABLE = "rejected_volume_records"


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


def rejected_volume_records(spark: SparkSession, tables_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Volume records without a usable id, written to the rejects table."""
    rejects = vol.rejected(tables.volume_records(spark, tables_dir))
    return _store(spark, store).replace(REJECTS_TABLE, rejects)


def flatten_volume_records(spark: SparkSession, tables_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Every record with a usable id as flat, typed book columns (uncleaned);
    records without one go to the rejects table."""
    records = tables.volume_records(spark, tables_dir)
    _store(spark, store).replace(REJECTS_TABLE, vol.rejected(records))
    return vol.flatten(records)


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scrubbed title, subtitle, description and publisher of every
    flattened record."""
    flat = vol.flatten(tables.volume_records(spark, tables_dir))
    return vol.clean_texts(flat).select("record_id", "book_title", "book_subtitle",
                                        "book_description", "publisher")


def keep_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-arrived record of every trimmed volume id."""
    records = tables.volume_records(spark, tables_dir).select(
        "id", "record_id", *[c for c in vol.RECORD_ARRIVAL if c != "record_id"])
    return vol.keep_first_arrival(records).select("book_id", "record_id")


def books_from_records(records: DataFrame) -> DataFrame:
    """The books table built from a typed landing (not yet written)."""
    return vol.books_from_volumes(records, [F.col(c).asc() for c in vol.RECORD_ARRIVAL])


def load_books_from_records(spark: SparkSession, tables_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Rebuild the books table from the typed volume landing.

    Rejects are written first; the books table is replaced only once the new
    version is completely written.
    """
    store = _store(spark, store)
    records = tables.volume_records(spark, tables_dir)
    store.replace(REJECTS_TABLE, vol.rejected(records))
    return store.replace(BOOKS_TABLE, books_from_records(records))


def numeric_field_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and unusable values per numeric field of the volume landing."""
    return vol.numeric_field_rejects(tables.volume_records(spark, tables_dir))
