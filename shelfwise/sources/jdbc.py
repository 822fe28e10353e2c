"""Copying the catalogue to a relational database and reading it back.

The target table has the 25 stored columns with their stored widths.
Writes go in batches through Spark's JDBC writer; the read back is split
into parallel range predicates on ``book_id``.  Connection properties,
credentials included, come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schema

# Column types of the target table, as the catalogue has always stored them.
TARGET_COLUMN_TYPES = (
    "book_id VARCHAR(50), search_key VARCHAR(50), book_title VARCHAR(500), "
    "publisher VARCHAR(500), language VARCHAR(20), country VARCHAR(20), "
    "currencyCode_listPrice VARCHAR(20), currencyCode_retailPrice VARCHAR(20), "
    "saleability VARCHAR(50), averageRating DECIMAL(10,2), amount_listPrice DECIMAL(10,2), "
    "amount_retailPrice DECIMAL(10,2)"
)


def id_range_predicates(bounds: list[str]) -> list[str]:
    """Predicates splitting ``book_id`` at the given sorted bounds."""
    preds, lo = [], None
    for hi in bounds + [None]:
        parts = []
        if lo is not None:
            parts.append(f"book_id >= '{lo}'")
        if hi is not None:
            parts.append(f"book_id < '{hi}'")
        preds.append(" AND ".join(parts) or "1=1")
        lo = hi
    return preds


# Split points for the parallel read: digits and lower-case letters only, which
# sort the same under binary and case-insensitive collations, so the ranges
# partition the ids whatever the database's collation.
DEFAULT_BOUNDS = ["2", "4", "6", "8", "b", "d", "f", "h", "j", "l", "n", "p", "r", "t", "v", "x"]


def write_books(books: DataFrame, url: str, table: str, properties: dict,
                batch_size: int = 10_000) -> None:
    """Replace ``table`` with the stored columns of ``books``, in batches."""
    props = {**properties, "batchsize": str(batch_size),
             "createTableColumnTypes": TARGET_COLUMN_TYPES}
    books.select(*schema.STORED_COLUMNS).write.jdbc(url, table, mode="overwrite", properties=props)


def read_books(spark: SparkSession, url: str, table: str, properties: dict,
               bounds: list[str] | None = None) -> DataFrame:
    """Read the table back with one task per ``book_id`` range."""
    preds = id_range_predicates(bounds or DEFAULT_BOUNDS)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def export_books(spark: SparkSession, books: DataFrame, url: str, table: str,
                 properties: dict) -> DataFrame:
    write_books(books, url, table, properties)
    return read_books(spark, url, table, properties)
