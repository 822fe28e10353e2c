"""Catalogue questions as jobs over the stored catalogue ``catalog_books``.

Each job reads the catalogue from the given folder and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog_stats as cs
from shelfwise.operators import classify
from shelfwise.operators import graph
from shelfwise.operators import intended as iv
from shelfwise.operators import questions as q
from shelfwise.operators import reports as rp
from shelfwise.operators import similar
from shelfwise.plans.store import TableStore
from shelfwise.sources.tables import catalog_books


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_books(spark, tables_dir)


def format_counts(spark, tables_dir):
    """Books per format value (e-book / physical / unknown)."""
    return q.format_counts(_books(spark, tables_dir))


def top_publishers(spark, tables_dir):
    """Publishers whose book count equals the largest count of a named publisher; the 'NA' group
    is returned too when it ties."""
    return q.top_publishers(_books(spark, tables_dir))


def publishers_of_top_rated_books(spark, tables_dir):
    """One row per book at the highest rating of all with a named publisher."""
    return q.publishers_of_top_rated_books(_books(spark, tables_dir))


def most_expensive_books(spark, tables_dir, k: int = 5):
    """The k books with the highest retail price; unpriced books fill spare places."""
    return q.most_expensive_books(_books(spark, tables_dir), k)


def long_recent_books(spark, tables_dir, after: int = 2010, min_pages: int = 500):
    """Books published after ``after`` with at least ``min_pages`` pages."""
    return q.long_recent_books(_books(spark, tables_dir), after, min_pages)


def discounted_books(spark, tables_dir, pct: int = 20):
    """Books whose retail price is more than ``pct`` percent below list."""
    return q.discounted_books(_books(spark, tables_dir), pct)


def avg_pages_by_format(spark, tables_dir):
    """Mean page count per format, half up to 4 decimals."""
    return q.avg_pages_by_format(_books(spark, tables_dir))


def top_author_lists(spark, tables_dir, k: int = 3):
    """Top k whole author strings by book count, 'NA' excluded."""
    return q.top_author_lists(_books(spark, tables_dir), k)


def prolific_publishers(spark, tables_dir, more_than: int = 10):
    """Named publishers with more than ``more_than`` titled books."""
    return q.prolific_publishers(_books(spark, tables_dir), more_than)


def avg_pages_by_category(spark, tables_dir):
    """Mean page count per whole category string, half up to a whole number."""
    return q.avg_pages_by_category(_books(spark, tables_dir))


def many_author_books(spark, tables_dir, more_than: int = 3):
    """Books whose author string has at least ``more_than`` commas."""
    return q.many_author_books(_books(spark, tables_dir), more_than)


def above_average_ratings_count(spark, tables_dir):
    """Books rated more often than the mean rating count."""
    return q.above_average_ratings_count(_books(spark, tables_dir))


def repeated_titles(spark, tables_dir, more_than: int = 2):
    """Title, authors and year combinations stored more than twice."""
    return q.repeated_titles(_books(spark, tables_dir), more_than)


def search_titles(spark, tables_dir, word: str | None = "ren"):
    """Titles containing ``word`` ignoring case and accents; all titles without a word. The word
    is a literal: '%' and '_' match themselves."""
    return q.search_titles(_books(spark, tables_dir), word)


def search_titles_wildcard(spark, tables_dir, pattern: str | None = "r_n"):
    """Titles matching '%pattern%' under LIKE rules, ignoring case only."""
    return q.search_titles_wildcard(_books(spark, tables_dir), pattern)


def priciest_year(spark, tables_dir):
    """The year with the highest mean retail price; 'NA' can win."""
    return q.priciest_year(_books(spark, tables_dir))


def multi_year_authors(spark, tables_dir, years: int = 3):
    """Author strings with at least ``years`` distinct years whose collated largest and smallest
    year differ by two or more in leading digits."""
    return q.multi_year_authors(_books(spark, tables_dir), years)


def multi_publisher_authors(spark, tables_dir):
    """Author strings and years with books under more than one publisher."""
    return q.multi_publisher_authors(_books(spark, tables_dir))


def avg_price_by_format(spark, tables_dir):
    """Mean retail price per known format, half up to 6 decimals."""
    return q.avg_price_by_format(_books(spark, tables_dir))


def rating_outliers(spark, tables_dir, sigmas: int = 2):
    """Books rated more than ``sigmas`` sample standard deviations from the mean."""
    return q.rating_outliers(_books(spark, tables_dir), sigmas)


def best_large_publisher(spark, tables_dir, more_than: int = 10):
    """Among publishers with more than ``more_than`` rows, the one with the highest mean rating;
    'NA' competes; unrated groups rank last."""
    return q.best_large_publisher(_books(spark, tables_dir), more_than)


def ranked_prolific_publishers(spark, tables_dir, more_than: int = 10):
    """Prolific publishers numbered from 1, largest first, ties by name."""
    return rp.ranked_prolific_publishers(_books(spark, tables_dir), more_than)


def top_author_share(spark, tables_dir, k: int = 3):
    """Share of each top-k author list in their combined book count, in percent, half to even to
    one decimal (at most k rows)."""
    return rp.top_author_share(_books(spark, tables_dir), k)


def format_summary(spark, tables_dir):
    """E-books against physical books in one row: counts, mean pages and mean retail price, each
    mean half to even to a whole number."""
    return rp.format_summary(_books(spark, tables_dir))


def best_rated_publishers(spark, tables_dir):
    """Named publishers whose mean rating is the highest, ties kept."""
    return iv.best_rated_publishers(_books(spark, tables_dir))


def top_authors(spark, tables_dir, k: int = 3):
    """The k individual authors with the most books."""
    return iv.top_authors(_books(spark, tables_dir), k)


def coauthored_books(spark, tables_dir, more_than: int = 3):
    """Books whose author list has more than ``more_than`` entries."""
    return iv.coauthored_books(_books(spark, tables_dir), more_than)


def same_author_year_books(spark, tables_dir):
    """Books sharing their author string and year with another book."""
    return iv.same_author_year_books(_books(spark, tables_dir))


def consecutive_year_authors(spark, tables_dir, years: int = 3):
    """Individual authors with books in at least ``years`` consecutive years."""
    return iv.consecutive_year_authors(_books(spark, tables_dir), years)


def keyword_format_summary(spark, tables_dir):
    """Per loaded keyword: e-book and physical counts, mean pages and mean retail price, half up
    to 2 decimals."""
    return cs.keyword_format_summary(_books(spark, tables_dir))


def keyword_top_publishers(spark, tables_dir):
    """Per loaded keyword, the named publishers with the most books, ties kept."""
    return cs.keyword_top_publishers(_books(spark, tables_dir))


def duplicate_isbn_books(spark, tables_dir):
    """ISBN-13 values held by two or more book ids, with those ids sorted."""
    return cs.duplicate_isbn_books(_books(spark, tables_dir))


def price_stats_by_currency(spark, tables_dir):
    """Retail price count, extremes and mean per currency, never mixing them."""
    return cs.price_stats_by_currency(_books(spark, tables_dir))


def category_year_counts(spark, tables_dir):
    """Books per individual category and four-digit publication year."""
    return cs.category_year_counts(_books(spark, tables_dir))


def column_missing_profile(spark, tables_dir):
    """Rows missing a value per column: null, or exactly 'NA' for text."""
    return cs.column_missing_profile(_books(spark, tables_dir))


def approx_heavy_publishers(spark, tables_dir, share: float = 0.01):
    """Named publishers holding more than ``share`` of the catalogue."""
    return cs.approx_heavy_publishers(_books(spark, tables_dir), share)


def same_work_groups(spark, tables_dir):
    """Book ids describing the same work: linked by a shared ISBN-13, or by equal title and
    authors ignoring case and accents, transitively. Only groups of two or more books are
    listed."""
    return graph.same_work_groups(_books(spark, tables_dir))


def merge_editions(spark, tables_dir):
    """One row per work with its editions, formats, first year and overall rating."""
    return graph.merge_editions(_books(spark, tables_dir))


def coauthor_groups(spark, tables_dir):
    """Authors connected through co-written books, transitively; authors without co-authors form
    groups of one."""
    return graph.coauthor_groups(_books(spark, tables_dir))


def similar_books(spark, tables_dir, k: int = 10):
    """For every stored book the ``k`` others whose texts are most like its own."""
    return similar.similar_books(_books(spark, tables_dir), k)


def infer_missing_categories(spark, tables_dir, store: TableStore | None = None):
    """Predict missing categories; the held-out accuracy of the same
    training recipe is written to the ``category_model_metrics`` table."""
    books = _books(spark, tables_dir)
    (store or TableStore(spark)).replace("category_model_metrics", classify.held_out_accuracy(books))
    return classify.infer_missing_categories(books)


def publisher_aliases(spark, tables_dir):
    """Every publisher group (ignoring case and accents) with more than one spelling: the
    canonical (smallest) spelling, its books, and each spelling with its own count, most used
    first."""
    return cs.publisher_aliases(_books(spark, tables_dir))
