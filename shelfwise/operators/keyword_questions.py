"""The catalogue questions for every keyword at once.

Users ask the questions about the books that one keyword loaded.  Here each question's
largest count, mean or limit becomes one per keyword.  Questions that need the same
grouping share one pass, and no pass runs per keyword.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions.stats import mean_of
from shelfwise.operators import questions as q
from shelfwise.operators.joins import join_totals

KEY = "search_key"


def _answer(question: str, holds: Column | bool, label: Column | str, value: Column | str | None = None) -> Column:
    """The row's answer to a question, or null if it has none."""
    label, value = F.col(label) if isinstance(label, str) else label, F.col(value) if isinstance(value, str) else value
    value = F.lit(None) if value is None else value
    return F.when(F.lit(holds) if isinstance(holds, bool) else holds, F.struct(
        F.lit(question).alias("question"), label.cast("string").alias("label"), value.cast("decimal(20,6)").alias("value")))


def _answers(rows: DataFrame, *answers: Column) -> DataFrame:
    return rows.select(KEY, F.explode(F.filter(F.array(*answers), lambda a: a.isNotNull())).alias("_answer")) \
        .select(KEY, "_answer.*")


def _place(*order: Column) -> Column:
    return F.row_number().over(Window.partitionBy(KEY).orderBy(*order))


def _by_format(books: DataFrame) -> DataFrame:
    g = books.groupBy(KEY, "isEbook").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pageCount").alias("pages"), F.count("pageCount").alias("paged"),
        F.sum("amount_retailPrice").alias("prices"), F.count("amount_retailPrice").alias("priced"))
    return _answers(
        g, _answer("format_counts", True, "isEbook", "n"),
        _answer("avg_pages_by_format", True, "isEbook", F.round(mean_of(F.col("pages"), F.col("paged")), 4)),
        _answer("avg_price_by_format", F.col("isEbook").isNotNull(), "isEbook", F.round(mean_of(F.col("prices"), F.col("priced")), 6)))


def _by_publisher(books: DataFrame) -> DataFrame:
    g = q.ci_group(books, ["publisher"], {
        "n": F.lit(1), "titles": F.col("book_title").isNotNull().cast("long"), "ratings": F.col("averageRating"),
        "rated": F.col("averageRating").isNotNull().cast("long")}, within=[KEY])
    named, large = q.not_na("_k0"), F.col("n") > 10
    most = F.max(F.when(named, F.col("n"))).over(Window.partitionBy(KEY))
    g = g.withColumn("_mean", mean_of(F.col("ratings"), F.col("rated"))).withColumn("_most", most) \
        .withColumn("_place", _place(large.desc(), F.col("_mean").desc_nulls_last(), F.asc("publisher")))
    return _answers(
        g, _answer("top_publishers", F.col("n") == F.col("_most"), "publisher", "n"),
        _answer("prolific_publishers", named & (F.col("titles") > 10), "publisher", "titles"),
        _answer("best_large_publisher", large & (F.col("_place") == 1), "publisher", F.round("_mean", 6)))


def _by_other_texts(books: DataFrame) -> DataFrame:
    """Questions about author lists, categories, years and titles."""
    lists = q.ci_group(books, ["book_authors"], within=[KEY]).where(q.not_na("_k0"))
    top = lists.withColumn("_place", _place(F.desc("n"), F.asc("book_authors"))).where("_place <= 3")
    pages = q.ci_group(books, ["categories"], {"s": F.col("pageCount").cast("long"), "c": F.col("pageCount").isNotNull().cast("long")},
                       within=[KEY]).where(q.not_na("_k0"))
    years = q.ci_group(books, ["year"], {"s": F.col("amount_retailPrice"), "c": F.col("amount_retailPrice").isNotNull().cast("long")},
                       within=[KEY]).where("c > 0").withColumn("_mean", mean_of(F.col("s"), F.col("c")))
    known = books.where(q.not_na("book_authors") & q.not_na("year"))
    titles = q.ci_group(known, ["book_title", "book_authors", "year"], within=[KEY]).where("n > 2")
    return reduce(DataFrame.unionByName, [
        _answers(top, _answer("top_author_lists", True, "book_authors", "n")),
        _answers(pages, _answer("avg_pages_by_category", True, "categories", F.round(mean_of(F.col("s"), F.col("c")), 0))),
        _answers(years.withColumn("_place", _place(F.desc("_mean"), F.asc("year"))).where("_place = 1"),
                 _answer("priciest_year", True, "year", F.round("_mean", 6))),
        _answers(titles, _answer("repeated_titles", True, "book_title"))])


def _by_author_and_year(books: DataFrame) -> DataFrame:
    spellings = books.groupBy(KEY, "book_authors", "year", "publisher").agg(F.lit(1).alias("_one"))
    authors = spellings.groupBy(KEY, tx.ci("book_authors").alias("_a")).agg(
        F.min("book_authors").alias("book_authors"), F.count_distinct(tx.ci("year")).alias("_years"),
        *(tx.leading_number(f(tx.ci("year")).cast("string")).alias(name) for f, name in ((F.max, "_last"), (F.min, "_first"))))
    years = spellings.where(q.not_na("book_authors") & q.not_na("year")).groupBy(
        KEY, tx.ci("book_authors").alias("_a"), tx.ci("year").alias("_y")).agg(
        F.min("book_authors").alias("book_authors"), F.count_distinct(tx.ci("publisher")).alias("_publishers"))
    several_years = (F.col("_years") >= 3) & (F.col("_last") - F.col("_first") >= 2)
    return _answers(authors, _answer("multi_year_authors", several_years, "book_authors")).unionByName(
        _answers(years, _answer("multi_publisher_authors", F.col("_publishers") > 1, "book_authors", "_publishers")))


def _by_book(books: DataFrame) -> DataFrame:
    """Questions that compare each book with its keyword's figures, or with none."""
    cents, count = (F.col("averageRating") * 100).cast("decimal(12,0)"), F.col("ratingsCount").cast("decimal(12,0)")
    figures = books.groupBy(KEY).agg(
        F.max("averageRating").alias("_top"), F.sum(count).alias("_counts"), F.count(count).cast("decimal(12,0)").alias("_counted"),
        F.count(cents).cast("decimal(12,0)").alias("_n"), F.sum(cents).cast("decimal(18,0)").alias("_sum"),
        F.sum(cents * cents).cast("decimal(24,0)").alias("_squares"))
    # (n*r - S)^2 * (n - 1) > k^2 * n * (n*Q - S^2), which needs no rounding.
    off = (F.col("_n") * cents - F.col("_sum")).cast("decimal(18,0)")
    spread = (F.col("_n") * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("decimal(26,0)")
    outlier = (F.col("_n") > 1) & ((off * off).cast("decimal(26,0)") * (F.col("_n") - 1).cast("decimal(11,0)")
                                   > (spread * F.lit(4)).cast("decimal(26,0)") * F.col("_n").cast("decimal(11,0)"))
    dearest = books.select(KEY, "book_id", "book_title", "amount_retailPrice") \
        .withColumn("_place", _place(F.col("amount_retailPrice").desc_nulls_last(), F.asc("book_id"))).where("_place <= 5")
    return _answers(
        join_totals(books, figures, KEY),
        _answer("publishers_of_top_rated_books", (F.col("averageRating") == F.col("_top")) & q.not_na("publisher"), "publisher", "averageRating"),
        _answer("above_average_ratings_count", count * F.col("_counted") > F.col("_counts"), "book_title", "ratingsCount"),
        _answer("rating_outliers", outlier, "book_title", "averageRating"),
        _answer("long_recent_books", q.is_long_and_recent(), "book_title", "pageCount"),
        _answer("discounted_books", q.is_discounted(), "book_title"),
        _answer("many_author_books", q.has_many_authors(), "book_title")).unionByName(
        _answers(dearest, _answer("most_expensive_books", True, "book_title", "amount_retailPrice")))


def keyword_question_answers(books: DataFrame) -> DataFrame:
    """search_key, question, label (the answer's first text or flag) and value (its
    first number) for every answer to every question about one keyword's books."""
    parts = [_by_format, _by_publisher, _by_other_texts, _by_author_and_year, _by_book]
    return reduce(DataFrame.unionByName, [part(books) for part in parts])
