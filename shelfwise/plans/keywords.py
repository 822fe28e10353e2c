"""Keyword statistics jobs over the volume landing and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import activity
from shelfwise.operators import keywords as kw
from shelfwise.operators import search
from shelfwise.operators.keyword_questions import keyword_question_answers as answers
from shelfwise.sources import tables


def volumes_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: searches, records, distinct volumes and fetch time range."""
    return kw.volumes_per_keyword(tables.volume_records(spark, tables_dir))


def approx_distinct_volumes_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, a HyperLogLog++ estimate of its distinct volumes."""
    return kw.approx_distinct_volumes(tables.volume_records(spark, tables_dir))


def keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared volumes and Jaccard similarity of keyword pairs whose results intersect."""
    return kw.keyword_overlap(tables.volume_records(spark, tables_dir))


def search_result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes added, removed and kept between each keyword's last two searches."""
    return kw.search_result_changes(tables.volume_records(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per retail currency: exact count, approximate median and 90th percentile."""
    return kw.approx_price_quantiles(tables.volume_records(spark, tables_dir))


def arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing latency of volume records."""
    return activity.arrival_delays(tables.volume_records(spark, tables_dir))


def keyword_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched keyword, the stored titles that contain it."""
    return search.keyword_title_matches(tables.search_log(spark, tables_dir), tables.catalog_books(spark, tables_dir))


def rank_books_for_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most relevant stored books for every keyword that visitors typed."""
    return search.rank_books_for_keywords(tables.user_searches(spark, tables_dir), tables.catalog_books(spark, tables_dir), k)


def keyword_refinements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches with which a visitor narrowed or widened the one before."""
    return kw.keyword_refinements(tables.user_searches(spark, tables_dir))


def keyword_question_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue questions, answered for the books of every loaded keyword."""
    return answers(tables.catalog_books(spark, tables_dir))
