"""Taking a keyword that a user submits all the way into the books table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import volumes as vol
from shelfwise.plans.store import TableStore
from shelfwise.sources import pages as pg
from shelfwise.sources.landing import Answer, land_pages

BOOKS_TABLE = "books"
LANDED_TABLE = "landed_pages"


def load_new_keyword(spark: SparkSession, keyword: str | None, answer: Answer, store: TableStore | None = None,
                     total: int = 500, page_size: int = 40, attempts: int = 3, search_id: int = 0) -> DataFrame:
    """Plan the pages of a search, send their requests, land the raw responses,
    and replace the stored books by the items found.

    ``answer`` answers page requests (``landing.answers_from_web`` does so from the
    web).  Each book is built from its first item in page order.  A blank keyword
    raises a ValueError, and a page without a usable response after all attempts a
    RuntimeError; the stored books then stay as they were.  Landed responses are
    kept beside the store's tables."""
    if keyword is None or not keyword.strip():
        raise ValueError("a keyword must be given and not blank")
    store = store or TableStore(spark)
    search = spark.range(1).select(F.lit(search_id).cast("long").alias("search_id"), F.lit(keyword).alias("keyword"),
                                   F.lit(total).alias("total_requested"), F.lit(page_size).alias("page_size"))
    landed, missing = land_pages(pg.plan_page_requests(search), answer,
                                 f"{store.root}/{LANDED_TABLE}/{uuid.uuid4().hex}", attempts)
    offsets = [row["start_index"] for row in missing.select("start_index").orderBy("start_index").limit(10).collect()]
    if offsets:
        raise RuntimeError(f"no usable response for the pages at {offsets}, nothing replaced")
    items = pg.page_items(pg.usable_pages(pg.classify_pages(landed))).withColumn("search_key", F.lit(keyword))
    return store.replace(BOOKS_TABLE, vol.books_from_volumes(items, ["start_index", "item_pos"]))
