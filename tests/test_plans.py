"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from tests_support import sf
from shelfwise.plans import keywords
from shelfwise.plans import questions as qs
from shelfwise.plans.ingest import books_from_records
from shelfwise.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_arrival_limits_rows_before_the_shuffle(spark):
    plan = plan_of(books_from_records(tables.volume_records(spark, sf("0.01"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange") == 1


def test_collated_grouping_pre_aggregates_exact_text(spark):
    plan = plan_of(qs.prolific_publishers(spark, sf("0.01")))
    assert "HashAggregate(keys=[publisher" in plan
    assert plan.index("SortAggregate") < plan.index("HashAggregate(keys=[publisher")


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(qs.format_counts(spark, sf("0.01")))
    assert "ReadSchema: struct<isEbook:boolean>" in plan


QUESTIONS = ["top_publishers", "publishers_of_top_rated_books", "above_average_ratings_count",
             "rating_outliers", "best_rated_publishers", "approx_heavy_publishers",
             "best_large_publisher", "priciest_year", "multi_year_authors", "same_author_year_books",
             "consecutive_year_authors", "keyword_top_publishers"]


@pytest.mark.parametrize("name", QUESTIONS)
def test_no_nested_loop_or_cartesian_joins(spark, name):
    df = getattr(qs, name)(spark, sf("0.01"))
    df.collect()
    plan = plan_of(df)
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("name", ["top_publishers", "publishers_of_top_rated_books", "best_rated_publishers",
                                  "approx_heavy_publishers", "rating_outliers", "above_average_ratings_count"])
def test_global_statistics_are_computed_once(spark, name):
    df = getattr(qs, name)(spark, sf("0.01"))
    df.collect()
    assert len(set(re.findall(r"Subquery subquery#(\d+)", plan_of(df)))) <= 1


def test_the_index_of_title_fragments_is_not_broadcast(spark):
    plan = plan_of(keywords.keyword_title_matches(spark, sf("0.01")))
    assert not re.search(r"BroadcastHashJoin \[fragment#\d+\], \[fragment#\d+\], (Inner|LeftOuter)", plan)
