"""Catalogue questions against their reference SQL on the sample tables."""

import pytest

from tests_support import odd, sf
from oracle import assert_same, duck
from shelfwise.operators.sql import reference_sql
from shelfwise.plans import questions as qs

QUESTIONS = [
    "format_counts", "top_publishers", "publishers_of_top_rated_books", "most_expensive_books",
    "long_recent_books", "discounted_books", "avg_pages_by_format", "top_author_lists",
    "prolific_publishers", "avg_pages_by_category", "many_author_books",
    "above_average_ratings_count", "repeated_titles", "search_titles", "search_titles_wildcard",
    "priciest_year", "multi_year_authors", "multi_publisher_authors", "avg_price_by_format",
    "rating_outliers", "best_large_publisher", "ranked_prolific_publishers", "top_author_share",
    "format_summary", "best_rated_publishers", "top_authors", "coauthored_books",
    "same_author_year_books", "consecutive_year_authors", "keyword_format_summary",
    "keyword_top_publishers", "duplicate_isbn_books", "price_stats_by_currency",
    "category_year_counts", "approx_heavy_publishers", "publisher_aliases",
]


@pytest.fixture(scope="module", params=["0.01", "odd"])
def tables_dir(request):
    return odd() if request.param == "odd" else sf(request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", QUESTIONS)
def test_question_matches_reference(spark, tables_dir, con, name):
    df = getattr(qs, name)(spark, tables_dir)
    assert_same(df, con, reference_sql(name))
