"""The catalogue questions, as DataFrame -> DataFrame operators over ``books``.

Each operator keeps the semantics the question's SQL has always had,
quirks included: whole author strings are counted as one author, 'NA'
groups compete with real ones, and text keys compare ignoring case and
accents while each group is shown as its smallest member in code-point
order.

Grouping on a case- and accent-insensitive key runs as a sort-based
aggregate in Spark.  Every grouped question therefore first aggregates on
the exact text (a hash aggregate with map-side combine that shrinks the
data to one row per distinct spelling), and only then merges spellings
under the collation.  A single global threshold (largest count, top
rating) is a scalar subquery; questions needing several statistics (mean,
deviation) compute them in one small aggregate job and filter with the
resulting numbers, so the table is aggregated once, not once per use.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions.stats import mean_of


def _exact(value: int) -> Column:
    """An exact integer literal of up to 38 digits."""
    return F.lit(str(value)).cast("decimal(38,0)")


def not_na(c: str) -> Column:
    return ~F.coalesce(tx.ci_equals(c, "NA"), F.lit(False))


def ci_group(df: DataFrame, keys: list[str], sums: dict[str, Column] | None = None,
             within: Sequence[str] = ()) -> DataFrame:
    """Group rows on ``keys`` ignoring case and accents, and exactly on the
    columns ``within``.

    ``sums`` maps output names to per-row values to add up (default: a row
    count ``n``).  Returns one row per group with each key shown as its
    smallest spelling and the collated keys as ``_k0``, ``_k1``, ...
    """
    sums = sums or {"n": F.lit(1)}
    exact = df.groupBy(*within, *keys).agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    return exact.groupBy(*within, *[tx.ci(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        *[F.min(k).alias(k) for k in keys],
        *[F.sum(k).alias(k) for k in sums])


# -- Questions -----------------------------------------------------------------

def format_counts(books: DataFrame) -> DataFrame:
    """Books per format value (e-book / physical / unknown)."""
    return books.groupBy("isEbook").agg(F.count(F.lit(1)).alias("book_count")) \
        .select("book_count", "isEbook")


def top_publishers(books: DataFrame) -> DataFrame:
    """Publishers whose book count equals the largest count of a named
    publisher; the 'NA' group is returned too when it ties."""
    g = ci_group(books, ["publisher"])
    # A conditional max keeps both uses of ``g`` identical, so the grouping
    # shuffle is computed once and reused by the scalar subquery.
    best = g.agg(F.max(F.when(not_na("_k0"), F.col("n")))).scalar()
    return g.where(F.col("n") == best).select("publisher", F.col("n").alias("publisher_count"))


def publishers_of_top_rated_books(books: DataFrame) -> DataFrame:
    """One row per book at the highest rating of all with a named publisher."""
    top = books.agg(F.max("averageRating")).scalar()
    return books.where((F.col("averageRating") == top) & not_na("publisher")) \
        .select(F.col("publisher").alias("PUBLISHER"), F.col("averageRating").alias("AVERAGE_RATING"))


def most_expensive_books(books: DataFrame, k: int = 5) -> DataFrame:
    """The k books with the highest retail price; unpriced books fill spare places."""
    return books.orderBy(F.col("amount_retailPrice").desc_nulls_last(), F.col("book_id").asc()) \
        .limit(k).select(F.col("book_title").alias("BOOK"),
                         F.col("amount_retailPrice").alias("RETAIL_PRICE"))


def is_long_and_recent(after: int = 2010, min_pages: int = 500) -> Column:
    return (tx.leading_number("year") > after) & (F.col("pageCount") >= min_pages)


def long_recent_books(books: DataFrame, after: int = 2010, min_pages: int = 500) -> DataFrame:
    """Books published after ``after`` with at least ``min_pages`` pages."""
    return books.where(is_long_and_recent(after, min_pages)) \
        .select(F.col("book_title").alias("BOOK"), F.col("year").alias("YEAR"),
                F.col("pageCount").alias("PAGES"))


def is_discounted(pct: int = 20) -> Column:
    """Whether the retail price is more than ``pct`` percent below list, compared
    by cross-multiplication, so the test is exact."""
    lst, ret = F.col("amount_listPrice"), F.col("amount_retailPrice")
    off = (lst - ret) * 100
    return F.coalesce(F.when(lst > 0, off > lst * pct).when(lst < 0, off < lst * pct), F.lit(False))


def discounted_books(books: DataFrame, pct: int = 20) -> DataFrame:
    """Books whose retail price is more than ``pct`` percent below list."""
    return books.where(is_discounted(pct)).select("book_title")


def avg_pages_by_format(books: DataFrame) -> DataFrame:
    """Mean page count per format, half up to 4 decimals."""
    g = books.groupBy("isEbook").agg(F.sum("pageCount").alias("s"), F.count("pageCount").alias("c"))
    return g.select("isEbook", F.round(mean_of(F.col("s"), F.col("c")), 4)
                    .cast("decimal(14,4)").alias("avg_pages"))


def top_author_lists(books: DataFrame, k: int = 3) -> DataFrame:
    """Top k whole author strings by book count, 'NA' excluded."""
    g = ci_group(books, ["book_authors"]).where(not_na("_k0"))
    return g.orderBy(F.col("n").desc(), F.col("book_authors").asc()).limit(k) \
        .select("book_authors", F.col("n").alias("book_count"))


def prolific_publishers(books: DataFrame, more_than: int = 10) -> DataFrame:
    """Named publishers with more than ``more_than`` titled books."""
    g = ci_group(books, ["publisher"], {"n": F.col("book_title").isNotNull().cast("long")})
    return g.where(not_na("_k0") & (F.col("n") > more_than)) \
        .select(F.col("publisher").alias("PUBLISHER"), F.col("n").alias("NUMBER_OF_BOOKS"))


def avg_pages_by_category(books: DataFrame) -> DataFrame:
    """Mean page count per whole category string, half up to a whole number."""
    g = ci_group(books, ["categories"], {"s": F.col("pageCount").cast("long"),
                                         "c": F.col("pageCount").isNotNull().cast("long")})
    return g.where(not_na("_k0")).select(
        F.col("categories").alias("CATEGORIES"),
        F.round(mean_of(F.col("s"), F.col("c")), 0).cast("bigint").alias("PAGES"))


def has_many_authors(more_than: int = 3) -> Column:
    return F.regexp_count(F.col("book_authors"), F.lit(",")) + 1 > more_than


def many_author_books(books: DataFrame, more_than: int = 3) -> DataFrame:
    """Books whose author string has at least ``more_than`` commas."""
    return books.where(has_many_authors(more_than)).select(
        F.col("book_title").alias("BOOKS"), F.col("book_authors").alias("AUTHORS"))


def above_average_ratings_count(books: DataFrame) -> DataFrame:
    """Books rated more often than the mean rating count.

    Compared exactly: count * n > sum, with the sum and n of all non-null
    counts from one small aggregate job (two numbers).
    """
    total, n = books.agg(F.sum(F.col("ratingsCount").cast("decimal(38,0)")),
                         F.count("ratingsCount")).first()
    count = F.col("ratingsCount").cast("decimal(38,0)")
    keep = count * _exact(int(n)) > _exact(int(total)) if n else F.lit(False)
    return books.where(keep).select(F.col("book_title").alias("BOOKS"),
                                    F.col("ratingsCount").alias("RATINGS_COUNT"))


def repeated_titles(books: DataFrame, more_than: int = 2) -> DataFrame:
    """Title, authors and year combinations stored more than twice."""
    known = books.where(not_na("book_authors") & not_na("year"))
    g = ci_group(known, ["book_title", "book_authors", "year"])
    return g.where(F.col("n") > more_than).select(
        F.col("book_title").alias("BOOKS"), F.col("book_authors").alias("AUTHORS"),
        F.col("year").alias("YEAR"))


def search_titles(books: DataFrame, word: str | None = None) -> DataFrame:
    """Titles containing ``word`` ignoring case and accents; all titles
    without a word.  The word is a literal: '%' and '_' match themselves."""
    rows = books
    if word:
        rows = books.where(F.contains(tx.ci("book_title"), F.lit(word)))
    return rows.select(F.col("book_title").alias("BOOKS"))


def search_titles_wildcard(books: DataFrame, pattern: str | None = None) -> DataFrame:
    """Titles matching '%pattern%' under LIKE rules, ignoring case only.  A
    backslash makes the next character literal."""
    rows = books
    if pattern:
        # Spark accepts a backslash only before a wildcard or another backslash.
        plain = re.sub(r"\\([^%_\\])|\\(.)", lambda m: m[1] or m[0], pattern, flags=re.DOTALL)
        rows = books.where(F.col("book_title").ilike(f"%{plain}%"))
    return rows.select(F.col("book_title").alias("BOOKS"))


def priciest_year(books: DataFrame) -> DataFrame:
    """The year with the highest mean retail price; 'NA' can win."""
    g = ci_group(books, ["year"], {"s": F.col("amount_retailPrice"),
                                   "c": F.col("amount_retailPrice").isNotNull().cast("long")})
    g = g.where(F.col("c") > 0).withColumn("_mean", mean_of(F.col("s"), F.col("c")))
    return g.orderBy(F.col("_mean").desc(), F.col("year").asc()).limit(1).select(
        F.col("year").alias("YEAR"),
        F.round("_mean", 6).cast("decimal(14,6)").alias("AVERAGE_PRICE"))


def multi_year_authors(books: DataFrame, years: int = 3) -> DataFrame:
    """Author strings with at least ``years`` distinct years whose collated
    largest and smallest year differ by two or more in leading digits."""
    exact = books.groupBy("book_authors", "year").agg(F.lit(1).alias("_one"))
    g = exact.groupBy(tx.ci("book_authors").alias("_k")).agg(
        F.min("book_authors").alias("AUTHORS"),
        F.count_distinct(tx.ci("year")).alias("_years"),
        F.max(tx.ci("year")).alias("_hi"), F.min(tx.ci("year")).alias("_lo"))
    span = tx.leading_number(F.col("_hi").cast("string")) - tx.leading_number(F.col("_lo").cast("string"))
    return g.where((F.col("_years") >= years) & (span >= 2)).select("AUTHORS")


def multi_publisher_authors(books: DataFrame) -> DataFrame:
    """Author strings and years with books under more than one publisher."""
    known = books.where(not_na("book_authors") & not_na("year"))
    exact = known.groupBy("book_authors", "year", "publisher").agg(F.count(F.lit(1)).alias("n"))
    g = exact.groupBy(tx.ci("book_authors").alias("_a"), tx.ci("year").alias("_y")).agg(
        F.min("book_authors").alias("AUTHORS"), F.min("year").alias("YEAR"),
        F.count_distinct(tx.ci("publisher")).alias("PUBLISHER_COUNT"),
        F.sum("n").alias("BOOK_COUNT"))
    return g.where(F.col("PUBLISHER_COUNT") > 1).select(
        "AUTHORS", "YEAR", "PUBLISHER_COUNT", "BOOK_COUNT")


def avg_price_by_format(books: DataFrame) -> DataFrame:
    """Mean retail price per known format, half up to 6 decimals."""
    g = books.where(F.col("isEbook").isNotNull()).groupBy("isEbook").agg(
        F.sum("amount_retailPrice").alias("s"), F.count("amount_retailPrice").alias("c"))
    return g.select(F.col("isEbook").alias("BOOK_TYPE"),
                    F.round(mean_of(F.col("s"), F.col("c")), 6).cast("decimal(14,6)")
                    .alias("AVERAGE_RETAIL_PRICE"))


def rating_outliers(books: DataFrame, sigmas: int = 2) -> DataFrame:
    """Books rated more than ``sigmas`` sample standard deviations from the mean.

    The count, sum and sum of squares of integer hundredths come from one
    small aggregate job (three numbers), and |r - m| > k*s is tested exactly:
    (n*r - S)^2 * (n - 1) > k^2 * n * (n*Q - S^2).
    """
    r100 = (F.col("averageRating") * 100).cast("decimal(38,0)")
    n, total, squares = books.agg(F.count("averageRating"), F.sum(r100), F.sum(r100 * r100)).first()
    if not n or n < 2:
        keep = F.lit(False)
    else:
        # Python integers keep every digit of the threshold.
        n, total, squares = int(n), int(total), int(squares)
        dev = _exact(n) * r100 - _exact(total)
        keep = dev * dev * (n - 1) > _exact((n * squares - total * total) * n * sigmas * sigmas)
    return books.where(keep).select(
        F.col("book_title").alias("BOOKS"), F.col("averageRating").alias("AVERAGE_RATING"),
        F.col("ratingsCount").alias("RATINGS_COUNT"))


def best_large_publisher(books: DataFrame, more_than: int = 10) -> DataFrame:
    """Among publishers with more than ``more_than`` rows, the one with the
    highest mean rating; 'NA' competes; unrated groups rank last."""
    g = ci_group(books, ["publisher"], {
        "rows": F.lit(1), "titles": F.col("book_title").isNotNull().cast("long"),
        "s": F.col("averageRating"), "c": F.col("averageRating").isNotNull().cast("long")})
    g = g.where(F.col("rows") > more_than).withColumn("_mean", mean_of(F.col("s"), F.col("c")))
    return g.orderBy(F.col("_mean").desc_nulls_last(), F.col("publisher").asc()).limit(1).select(
        F.col("publisher").alias("PUBLISHER"),
        F.round("_mean", 6).cast("decimal(14,6)").alias("AVERAGE_RATING"),
        F.col("titles").alias("NUMBER_OF_BOOKS"))
