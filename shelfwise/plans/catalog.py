"""Jobs that maintain the stored catalogue.

The stored catalogue is a table in a ``TableStore``.  When no store is
given, a job works on a fresh store under the session's checkpoint folder
that starts as a copy of ``catalog_books`` from ``tables_dir``, so a run
shows exactly what the job does to that snapshot.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.operators import maintenance as mt
from shelfwise.operators import volumes as vol
from shelfwise.plans.ingest import books_from_records
from shelfwise.plans.store import TableStore
from shelfwise.session import scratch_path
from shelfwise.sources import pages as pg
from shelfwise.sources import tables

CATALOG_TABLE = "catalog"
BOOKMARK_TABLE = "catalog_bookmark"
BOOKS_TABLE = "books"


def _catalog_store(spark: SparkSession, tables_dir: str, store: TableStore | None) -> TableStore:
    store = store or TableStore(spark, scratch_path(spark, "catalog"))
    store.ensure(CATALOG_TABLE, tables.catalog_books(spark, tables_dir))
    return store


def append_new_books(spark: SparkSession, tables_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """Load books from the typed landing and append only ids not yet stored;
    stored rows never change.  Returns the catalogue after the append."""
    store = _catalog_store(spark, tables_dir, store)
    batch = books_from_records(tables.volume_records(spark, tables_dir))
    store.append(CATALOG_TABLE, mt.new_books(batch, store.read(CATALOG_TABLE)))
    return store.read(CATALOG_TABLE)


def upsert_books_latest(spark: SparkSession, tables_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Merge the latest fetched values of every landed book into the catalogue,
    written as one new version."""
    store = _catalog_store(spark, tables_dir, store)
    batch = mt.latest_books(tables.volume_records(spark, tables_dir))
    return store.replace(CATALOG_TABLE, mt.upsert(batch, store.read(CATALOG_TABLE)))


def compare_batch_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of a merge: new, changed, unchanged or missing per book id."""
    batch = mt.latest_books(tables.volume_records(spark, tables_dir))
    return mt.compare(batch, tables.catalog_books(spark, tables_dir))


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str, older: DataFrame | None = None,
                          newer: DataFrame | None = None) -> DataFrame:
    """Books added, removed and changed between two versions of the stored
    catalogue; by default the landed previous one and the current one."""
    older = tables.catalog_previous(spark, tables_dir) if older is None else older
    newer = tables.catalog_books(spark, tables_dir) if newer is None else newer
    return mt.snapshot_diff(older, newer)


def stale_catalog_books(spark: SparkSession, tables_dir: str, days: int = 7, as_of=None) -> DataFrame:
    """Stored books that differ from their latest landed record, itself older than ``days``."""
    return mt.stale_books(tables.volume_records(spark, tables_dir), tables.catalog_books(spark, tables_dir), days, as_of)


def books_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of titles, prices and rating counts."""
    return mt.books_history(tables.volume_records(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail price changes between consecutive fetches of a volume."""
    return mt.price_changes(tables.volume_records(spark, tables_dir))


def load_new_arrivals(spark: SparkSession, tables_dir: str, since=None,
                      store: TableStore | None = None) -> DataFrame:
    """Append books that arrived after the bookmark; then save the new bookmark.

    ``since`` defaults to the store's saved bookmark (none: from the start).
    Returns the appended rows.
    """
    store = _catalog_store(spark, tables_dir, store)
    if since is None and store.exists(BOOKMARK_TABLE):
        since = store.read(BOOKMARK_TABLE).first()["bookmark"]
    records = tables.volume_records(spark, tables_dir)
    books, bookmark = mt.new_arrivals(records, store.read(CATALOG_TABLE), since)
    added = store.replace("arrivals", books)
    store.append(CATALOG_TABLE, added)
    # The bookmark moves only after the append has committed.
    if bookmark.first()["bookmark"] is not None:
        store.replace(BOOKMARK_TABLE, bookmark)
    return added


def _check_keyword(word) -> str:
    if word is None or not str(word).strip():
        raise ValueError("a keyword must be given and not blank")
    return word


def _chosen_searches(spark: SparkSession, tables_dir: str, keywords: list[str]) -> DataFrame:
    """Latest search (ties: largest id) for each listed keyword, with its list position."""
    wanted = spark.createDataFrame([(k, i) for i, k in enumerate(keywords)], "keyword string, kw_pos int")
    wanted = wanted.groupBy("keyword").agg(F.min("kw_pos").alias("kw_pos"))
    log = tables.search_log(spark, tables_dir).join(F.broadcast(wanted), "keyword")
    return vol.first_per_key(log, "keyword", [F.col("submitted_at").desc(), F.col("search_id").desc()]) \
        .select("search_id", "keyword", "kw_pos")


def _items_of(spark: SparkSession, tables_dir: str, chosen: DataFrame) -> DataFrame:
    """Volume frame of the chosen searches with a uniform arrival order.

    Fails when a chosen search landed as pages and some planned page lacks
    a usable response, or when it planned pages and landed nothing at all.
    """
    # One id per keyword of the caller's list, so the scans can filter by them.
    wanted = F.col("search_id").isin([r["search_id"] for r in chosen.select("search_id").collect()])
    fetch = tables.fetch_pages(spark, tables_dir).where(wanted)
    classified = pg.parse_bodies(pg.classify_pages(fetch))
    log = tables.search_log(spark, tables_dir).where(wanted)
    recs = tables.volume_records(spark, tables_dir).where(wanted)
    landed = fetch.select("search_id").unionByName(recs.select("search_id"))
    never_landed = pg.plan_page_requests(log).join(landed, "search_id", "left_anti")
    if not never_landed.isEmpty():
        missing = [r["search_id"] for r in never_landed.select("search_id").distinct().limit(10).collect()]
        raise RuntimeError(f"searches that landed nothing, nothing written: {missing}")
    incomplete = pg.incomplete_searches(log, fetch, classified)
    if not incomplete.isEmpty():
        missing = [r["search_id"] for r in incomplete.select("search_id").limit(10).collect()]
        raise RuntimeError(f"searches with missing pages, nothing written: {missing}")
    cols = ["search_id", "id", "volumeInfo", "saleInfo", "fetched_at"]
    from_pages = pg.page_items(pg.usable_pages(classified)).select(
        *cols, F.col("page_id").alias("_o2"), F.col("item_pos").cast("long").alias("_o3"),
        F.lit(0).cast("long").alias("_o4"), F.lit(0).cast("long").alias("_o5"))
    from_records = recs.select(
        *cols, F.col("start_index").cast("long").alias("_o2"), F.col("item_pos").cast("long").alias("_o3"),
        F.col("record_id").alias("_o4"), F.lit(0).cast("long").alias("_o5"))
    items = from_pages.unionByName(from_records).join(F.broadcast(chosen), "search_id")
    return items.withColumnRenamed("keyword", "search_key")


_ORDER = ("kw_pos", "fetched_at", "_o2", "_o3", "_o4", "_o5")


def refresh_keyword_list(spark: SparkSession, tables_dir: str, keywords=("data", "poetry"),
                         store: TableStore | None = None) -> DataFrame:
    """Rebuild the books table from the latest search of each listed keyword;
    earlier keywords win a book that several of them returned."""
    keywords = [_check_keyword(k) for k in (keywords or [])]
    if not keywords:
        raise ValueError("the keyword list is empty")
    chosen = _chosen_searches(spark, tables_dir, keywords)
    if chosen.isEmpty():
        return spark.createDataFrame([], schema.BOOKS)
    books = vol.books_from_volumes(_items_of(spark, tables_dir, chosen), [F.col(c).asc() for c in _ORDER])
    return (store or TableStore(spark)).replace(BOOKS_TABLE, books)


def refresh_keyword(spark: SparkSession, tables_dir: str, keyword: str = "data",
                    store: TableStore | None = None) -> DataFrame:
    """Rebuild the books table from the latest search of one keyword."""
    return refresh_keyword_list(spark, tables_dir, [_check_keyword(keyword)], store)


def run_question_sql(spark: SparkSession, tables_dir: str,
                     sql: str = "SELECT publisher, count(*) AS books, avg(pageCount) AS avg_pages "
                                "FROM books WHERE pageCount >= :min_pages GROUP BY publisher",
                     args: dict | None = None) -> DataFrame:
    """Run one caller-supplied SELECT over the catalogue, exposed as the view
    ``books``, with named parameters bound (never spliced into the text)."""
    tables.catalog_books(spark, tables_dir).createOrReplaceTempView("books")
    try:  # only a query can stand in parentheses; statements that change data cannot
        return spark.sql(f"SELECT * FROM (\n{(sql or '').strip().removesuffix(';')}\n)",
                         args=args if args is not None else {"min_pages": 300})
    except ParseException as error:
        raise ValueError("only a single SELECT statement can be run") from error


