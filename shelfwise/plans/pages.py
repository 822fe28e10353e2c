"""Jobs over the search log and the landed JSON pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import activity
from shelfwise.operators import volumes as vol
from shelfwise.plans.store import TableStore
from shelfwise.sources import pages as pg
from shelfwise.sources import tables

QUARANTINE_TABLE = "quarantined_pages"
INCOMPLETE_TABLE = "incomplete_searches"
ITEM_REJECTS_TABLE = "rejected_page_items"


def plan_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests of every usable search."""
    return pg.plan_page_requests(tables.search_log(spark, tables_dir))


def parse_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of usable landed pages with page, position, id and title."""
    classified = pg.classify_pages(tables.fetch_pages(spark, tables_dir))
    items = pg.page_items(pg.usable_pages(classified))
    return items.select("page_id", "search_id", "start_index", "item_pos", "id",
                        F.col("volumeInfo.title").alias("title"))


def quarantine_landed_pages(spark: SparkSession, tables_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Failed and malformed responses, written to the quarantine table."""
    classified = pg.classify_pages(tables.fetch_pages(spark, tables_dir))
    return (store or TableStore(spark)).replace(QUARANTINE_TABLE, pg.quarantine(classified))


def incomplete_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed searches missing a usable response for some planned page."""
    return pg.incomplete_searches(tables.search_log(spark, tables_dir),
                                  tables.fetch_pages(spark, tables_dir))


def books_from_pages(search_log: DataFrame, fetch_pages: DataFrame,
                     hold_back_incomplete: bool = True) -> dict[str, DataFrame]:
    """Books, quarantine, incomplete-search and rejected-item frames from
    landed pages (nothing written)."""
    # Validate and decode each body once; the outputs below all read this
    # persisted, body-free frame instead of parsing the JSON again.
    classified = pg.parse_bodies(pg.classify_pages(fetch_pages)).persist(StorageLevel.MEMORY_AND_DISK)
    incomplete = pg.incomplete_searches(search_log, fetch_pages, classified)
    usable = pg.usable_pages(classified)
    if hold_back_incomplete:
        usable = usable.join(incomplete.select("search_id"), "search_id", "left_anti")
    items = pg.page_items(usable)
    books = vol.books_from_volumes(items, [F.col(c).asc() for c in pg.PAGE_ARRIVAL])
    return {
        "books": books,
        "quarantine": pg.quarantine(classified),
        "incomplete": incomplete,
        "rejects": vol.rejected(items, ("page_id", "item_pos", "search_id")),
        "classified": classified,
    }


def load_books_from_pages(spark: SparkSession, tables_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Rebuild the books table from landed pages of complete searches.

    Quarantined pages, held-back searches and rejected items are written to
    their side tables before the books table is replaced.
    """
    store = store or TableStore(spark)
    out = books_from_pages(tables.search_log(spark, tables_dir), tables.fetch_pages(spark, tables_dir))
    store.replace(QUARANTINE_TABLE, out["quarantine"])
    store.replace(INCOMPLETE_TABLE, out["incomplete"])
    store.replace(ITEM_REJECTS_TABLE, out["rejects"])
    books = store.replace("books", out["books"])
    out["classified"].unpersist()
    return books


def daily_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page-fetch health."""
    search_log = tables.search_log(spark, tables_dir)
    fetch_pages = tables.fetch_pages(spark, tables_dir)
    classified = pg.classify_pages(fetch_pages)
    incomplete = pg.incomplete_searches(search_log, fetch_pages, classified)
    return activity.daily_fetch_errors(classified, incomplete)


def keyword_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keyword spellings per normalised keyword."""
    return activity.keyword_variants(tables.search_log(spark, tables_dir))


def daily_search_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily search counts."""
    return activity.daily_search_activity(tables.search_log(spark, tables_dir))


def search_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed search: pages planned, responses by outcome, retries, coverage."""
    classified = pg.classify_pages(tables.fetch_pages(spark, tables_dir))
    plan = pg.plan_page_requests(tables.search_log(spark, tables_dir))
    return activity.search_landing_report(plan, classified)
