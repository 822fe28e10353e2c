"""Keeping the stored catalogue in step with the landing.

Merges compare book ids exactly (case-sensitively) with equi-joins on
``book_id``; Spark shuffles both sides on the id, and adaptive execution
splits any skewed partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.functions import text as tx
from shelfwise.functions import typing as ty
from shelfwise.operators import sequences as seq
from shelfwise.operators import volumes as vol

# Columns compared when previewing a merge, in table order.
COMPARED_COLUMNS = [c for c in schema.BOOK_COLUMNS if c not in ("book_id", "search_key", "authors")]


def latest_books(records: DataFrame) -> DataFrame:
    """For every trimmed id, the book built from its most recently fetched
    record (ties: the largest record_id)."""
    return vol.books_from_volumes(records, [F.col("fetched_at").desc(), F.col("record_id").desc()])


def new_books(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose book_id is not stored yet."""
    return batch.join(stored.select("book_id"), "book_id", "left_anti")


def upsert(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored catalogue with every batch id replaced by (or added from) the batch."""
    kept = stored.join(batch.select("book_id"), "book_id", "left_anti")
    return batch.select(*schema.BOOK_COLUMNS).unionByName(kept.select(*schema.BOOK_COLUMNS))


def compare(batch: DataFrame, stored: DataFrame, columns: list[str] = COMPARED_COLUMNS) -> DataFrame:
    """Classify every id as new, missing, changed or unchanged in ``columns``."""
    b = batch.select("book_id", *[F.col(c).alias(f"b_{c}") for c in columns],
                     F.lit(True).alias("_in_b"))
    s = stored.select("book_id", *[F.col(c).alias(f"s_{c}") for c in columns],
                      F.lit(True).alias("_in_s"))
    j = b.join(s, "book_id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c))
                               for c in columns]), lambda x: x.isNotNull())
    both = F.col("_in_b").isNotNull() & F.col("_in_s").isNotNull()
    status = (F.when(F.col("_in_s").isNull(), F.lit("new"))
              .when(F.col("_in_b").isNull(), F.lit("missing"))
              .when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    empty = F.array().cast("array<string>")
    return j.select("book_id", status.alias("status"),
                    F.when(both, diffs).otherwise(empty).alias("changed_columns"))


def snapshot_diff(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Books that two versions of the catalogue don't share: added, removed or
    changed, with the columns that differ.  Texts are compared exactly."""
    rows = compare(newer, older, [c for c in schema.BOOK_COLUMNS if c != "book_id"])
    status = F.when(F.col("status") == "new", "added").when(F.col("status") == "missing", "removed").otherwise("changed")
    return rows.where("status != 'unchanged'").select("book_id", status.alias("status"), "changed_columns")


def stale_books(records: DataFrame, stored: DataFrame, days: int = 7, as_of: datetime | None = None) -> DataFrame:
    """Stored books that differ from their latest landed record although that was
    fetched more than ``days`` days before ``as_of`` (by default the latest fetch)."""
    seen = records.where(vol.has_id()).groupBy(F.substring(vol.trimmed_id(), 1, schema.STORED_WIDTHS["book_id"]).alias("book_id")) \
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    now = F.lit(as_of) if as_of else records.agg(F.max("fetched_at")).scalar()
    old = seen.where(F.unix_micros("last_fetched_at") < F.unix_micros(now) - days * 86_400_000_000)
    changed = compare(latest_books(records), stored).where("status = 'changed'")
    return changed.join(old, "book_id").select("book_id", "last_fetched_at", "changed_columns")


def _tracked_records(records: DataFrame) -> DataFrame:
    """Records with a usable id, keyed by trimmed id.

    Repeated deliveries of a record are identical rows that sort next to
    each other, so they can neither start a version nor change a price;
    no separate deduplication shuffle is needed.
    """
    return records.where(vol.has_id()).withColumn("book_id", vol.trimmed_id())


def books_history(records: DataFrame,
                  rows_per_bucket: int = seq.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Versions of each book's title, prices and rating count over fetches.

    A version starts at a book's first record and at every record whose
    tracked values differ from the previous record's (null equals null).
    """
    r = _tracked_records(records).select(
        "book_id", "fetched_at", "record_id",
        F.struct(tx.clean_title(F.coalesce(F.col("volumeInfo.title"), F.lit("NA"))).alias("book_title"),
                 ty.to_amount(F.col("saleInfo.listPrice.amount")).alias("amount_listPrice"),
                 ty.to_amount(F.col("saleInfo.retailPrice.amount")).alias("amount_retailPrice"),
                 ty.to_count(F.col("volumeInfo.ratingsCount")).alias("ratingsCount")).alias("v"))
    order = ["fetched_at", "record_id"]
    r, split = seq.bucketize(r, "book_id", "fetched_at", rows_per_bucket)
    r = seq.with_previous(r, "book_id", order, "v", split=split)
    r = r.withColumn("_starts", F.col("_prev").isNull() | ~F.col("v").eqNullSafe(F.col("_prev")))
    # A book's first record always starts a version; a null previous value
    # only occurs there because the tracked struct itself is never null.
    r = seq.with_running_count(r, "book_id", order, "_starts", "version", split=split)
    starts = r.where("_starts").select("book_id", F.col("version").cast("int"),
                                       F.col("fetched_at").alias("valid_from"), "v")
    nxt = starts.select("book_id", (F.col("version") - 1).alias("version"),
                        F.col("valid_from").alias("valid_to"))
    h = starts.join(nxt, ["book_id", "version"], "left")
    return h.select("book_id", "version", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    "v.book_title", "v.amount_listPrice", "v.amount_retailPrice", "v.ratingsCount")


def price_changes(records: DataFrame,
                  rows_per_bucket: int = seq.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every change of a volume's retail price between consecutive priced fetches."""
    r = _tracked_records(records).select(
        "book_id", "fetched_at", "record_id",
        ty.to_amount(F.col("saleInfo.retailPrice.amount")).alias("price"),
        F.coalesce(F.col("saleInfo.retailPrice.currencyCode"), F.lit("NA")).alias("currency"))
    r = r.where(F.col("price").isNotNull())
    order = ["fetched_at", "record_id"]
    r, split = seq.bucketize(r, "book_id", "fetched_at", rows_per_bucket)
    r = seq.with_previous(r, "book_id", order, "price", "old_price", split=split)
    return r.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price"))).select(
        "book_id", F.col("fetched_at").alias("changed_at"), "old_price",
        F.col("price").alias("new_price"), "currency")


def new_arrivals(records: DataFrame, stored: DataFrame, since=None) -> tuple[DataFrame, DataFrame]:
    """Books from records that arrived after ``since`` and whose id is not
    stored (first arrival per id), and the one-row new bookmark."""
    read = records if since is None else records.where(F.col("arrived_at") > F.lit(since).cast("timestamp"))
    candidates = read.where(vol.has_id()).withColumn("book_id", vol.trimmed_id()) \
        .join(stored.select("book_id"), "book_id", "left_anti").drop("book_id")
    books = vol.books_from_volumes(candidates, [F.col("arrived_at").asc(), F.col("record_id").asc()])
    bookmark = read.agg(F.max("arrived_at").alias("bookmark"))
    return books, bookmark
