"""Operational reports over the search log and the page landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.clock import utc_day
from shelfwise.functions.text import is_blank, normalize_keyword


def keyword_variants(search_log: DataFrame) -> DataFrame:
    """Raw spellings users typed, grouped under the normalised keyword."""
    s = search_log.where(~is_blank("keyword"))
    return s.groupBy(normalize_keyword("keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.sort_array(F.collect_set("keyword")).alias("variants"))


def daily_search_activity(search_log: DataFrame) -> DataFrame:
    """Per UTC day: searches, blank searches, distinct keywords and records asked for."""
    blank = is_blank("keyword")
    return search_log.groupBy(utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(blank).alias("blank_searches"),
        F.count_distinct(F.when(~blank, normalize_keyword("keyword"))).alias("distinct_keywords"),
        F.coalesce(F.sum(F.when(~blank, F.col("total_requested").cast("long"))), F.lit(0))
        .alias("requested_records"))


def daily_fetch_errors(classified: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Per UTC day of fetch: requests, HTTP errors, malformed bodies, and
    incomplete searches counted on the day of their first fetch."""
    pages = classified.select("page_id", "search_id", "fetched_at", "reason")
    per_day = pages.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reason") == "http_error").alias("http_errors"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"))
    first = pages.groupBy("search_id").agg(F.min("fetched_at").alias("_first"))
    inc = first.join(incomplete.select("search_id"), "search_id", "left_semi") \
        .groupBy(utc_day("_first").alias("day")).agg(F.count(F.lit(1)).alias("incomplete_searches"))
    return per_day.join(inc, "day", "left").select(
        "day", "requests", "http_errors", "malformed",
        F.coalesce(F.col("incomplete_searches"), F.lit(0)).cast("bigint").alias("incomplete_searches"))


def arrival_delays(records: DataFrame, late_after_seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of fetch: delivered records (each record_id once), those
    landing more than ``late_after_seconds`` after their fetch, and the
    approximate median, 95th percentile and exact maximum delay in seconds."""
    r = records.dropDuplicates(["record_id"]).select(
        "fetched_at", ((F.unix_micros("arrived_at") - F.unix_micros("fetched_at")) / 1e6).alias("_delay"))
    g = r.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_records"),
        F.percentile_approx("_delay", [0.5, 0.95], accuracy).alias("_q"),
        F.max("_delay").alias("max_delay_seconds"))
    return g.select("day", "records", "late_records",
                    F.col("_q")[0].alias("p50_delay_seconds"), F.col("_q")[1].alias("p95_delay_seconds"),
                    "max_delay_seconds")


def search_landing_report(plan: DataFrame, classified: DataFrame) -> DataFrame:
    """Per landed search: planned pages, responses by outcome, offsets that
    needed a retry, pages covered by a usable response, whether the search
    is complete, and its fetch time range (each page_id counted once)."""
    per_offset = classified.groupBy("search_id", "start_index").agg(
        F.count(F.lit(1)).alias("_responses"), F.max(F.col("usable").cast("int")).alias("_ok"))
    offsets = per_offset.join(plan.select("search_id", "start_index", F.lit(1).alias("_planned")),
                              ["search_id", "start_index"], "left")
    by_offset = offsets.groupBy("search_id").agg(
        F.count_if(F.col("_responses") > 1).alias("retried_offsets"),
        F.count_if((F.col("_ok") == 1) & F.col("_planned").isNotNull()).alias("covered_pages"))
    planned = plan.groupBy("search_id").agg(F.count(F.lit(1)).alias("planned_pages"))
    pages = classified.groupBy("search_id").agg(
        F.min("search_key").alias("search_key"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason") == "http_error").alias("http_errors"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    report = pages.join(by_offset, "search_id").join(planned, "search_id", "left") \
        .withColumn("planned_pages", F.coalesce(F.col("planned_pages"), F.lit(0)))
    return report.select(
        "search_id", "search_key", "planned_pages", "responses", "http_errors", "malformed",
        "retried_offsets", "covered_pages",
        (F.col("covered_pages") == F.col("planned_pages")).alias("complete"),
        "first_fetched", "last_fetched")
