"""Page planning, landed-page validation and JSON item parsing.

A search asks the volumes API for ``total_requested`` records in pages of
``page_size``; every response lands as one ``fetch_pages`` row holding the
raw body.  These operators plan the requests, tell usable responses from
failed or malformed ones, list the items of usable pages and find searches
whose pages did not all land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.functions.text import is_blank, ustrip

# Order in which items of landed pages arrived.
PAGE_ARRIVAL = ("fetched_at", "page_id", "item_pos")


def usable_searches(search_log: DataFrame) -> DataFrame:
    return search_log.where(~is_blank("keyword") & (F.col("total_requested") > 0)
                            & (F.col("page_size") > 0))


def plan_page_requests(search_log: DataFrame) -> DataFrame:
    """One request per page offset of every usable search.

    The last page may be short: 500 records in pages of 40 give 13 requests,
    the last asking for 20.
    """
    s = usable_searches(search_log)
    offsets = F.sequence(F.lit(0), F.col("total_requested") - 1, F.col("page_size"))
    return s.select("search_id", F.col("keyword").alias("search_key"),
                    "total_requested", "page_size", F.explode(offsets).alias("start_index")) \
        .select("search_id", "search_key", F.col("start_index").cast("int"),
                F.least(F.col("page_size"), F.col("total_requested") - F.col("start_index"))
                .cast("int").alias("max_results"))


def is_json_object(body: Column) -> Column:
    """True when the text is one complete, valid JSON object of any length.

    The body is read as the first of two array elements, the second being its
    own length: text after the object, or a second object, breaks the pair."""
    stripped = ustrip(body)
    length = F.length(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(","), length, F.lit("]")), "array<string>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)})
    return F.coalesce(stripped.startswith("{") & stripped.endswith("}")
                      & (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == length), F.lit(False))


def classify_pages(fetch_pages: DataFrame) -> DataFrame:
    """Each distinct landed page with a ``usable`` flag and, when not usable,
    the reason: 'http_error' or 'malformed'.  Repeated landings of one
    page_id are identical copies and count once.  Bodies are judged before
    copies are removed, so that jobs without use for them do not shuffle them."""
    ok_status = F.col("http_status") == 200
    return fetch_pages.withColumn("_valid", is_json_object(F.col("body"))) \
        .dropDuplicates(["page_id"]).withColumns({
            "usable": ok_status & F.col("_valid"),
            "reason": F.when(~ok_status, F.lit("http_error")).when(~F.col("_valid"), F.lit("malformed")),
        }).drop("_valid")


def quarantine(classified: DataFrame) -> DataFrame:
    """Landed responses that cannot be loaded, with the reason."""
    return classified.where(~F.col("usable")).select(
        "page_id", "search_id", "start_index", "http_status", "reason")


def usable_pages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("usable")).drop("usable", "reason")


def parse_bodies(classified: DataFrame) -> DataFrame:
    """Decode the body of every usable page once, with the fixed page
    schema (JSON numbers and booleans arrive as their text), and drop the
    raw text.  Unusable pages keep a null ``_body``."""
    parsed = F.when(F.col("usable"), F.from_json("body", schema.PAGE_BODY))
    return classified.withColumn("_body", parsed).drop("body")


def page_items(pages: DataFrame) -> DataFrame:
    """Every volume item of usable pages, with its page and 0-based position.

    Accepts raw pages (``body``) or pages already decoded by
    ``parse_bodies`` (``_body``).  Pages without items give no rows.
    """
    parsed = pages if "_body" in pages.columns else \
        pages.withColumn("_body", F.from_json("body", schema.PAGE_BODY))
    return parsed.select(
        "page_id", "search_id", "search_key", "start_index", "fetched_at",
        F.posexplode(F.col("_body.items")).alias("item_pos", "item")) \
        .select("page_id", "search_id", "search_key", "start_index", "fetched_at",
                F.col("item_pos").cast("int"), "item.id", "item.volumeInfo", "item.saleInfo")


def coverage(plan: DataFrame, classified: DataFrame) -> DataFrame:
    """Per landed search: planned pages, pages with a usable response, and
    the planned offsets still missing (ascending)."""
    landed = classified.select("search_id").distinct()
    covered = usable_pages(classified).select("search_id", "start_index").distinct() \
        .withColumn("_covered", F.lit(True))
    planned = plan.join(landed, "search_id", "left_semi") \
        .join(covered, ["search_id", "start_index"], "left")
    missing = F.when(F.col("_covered").isNull(), F.col("start_index"))
    return planned.groupBy("search_id").agg(
        F.count(F.lit(1)).cast("int").alias("planned_pages"),
        F.count("_covered").cast("int").alias("covered_pages"),
        F.sort_array(F.collect_list(missing)).alias("missing_offsets"))


def incomplete_searches(search_log: DataFrame, fetch_pages: DataFrame,
                        classified: DataFrame | None = None) -> DataFrame:
    """Landed searches lacking a usable response for some planned page."""
    classified = classified if classified is not None else classify_pages(fetch_pages)
    cov = coverage(plan_page_requests(search_log), classified)
    return cov.where(F.col("covered_pages") < F.col("planned_pages"))
