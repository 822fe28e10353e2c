"""Operators computing what the catalogue questions' labels promise.

The classic questions count whole author strings, do no averaging when
asked for the best-rated publisher, and accept years that are not
consecutive.  These operators answer the questions as labelled, using the
original author list where one is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions.stats import mean_of
from shelfwise.operators.questions import not_na, ci_group


def best_rated_publishers(books: DataFrame) -> DataFrame:
    """Named publishers whose mean rating is the highest, ties kept.

    Means carry about 18 exact decimals, so distinct means never compare equal.
    """
    g = ci_group(books, ["publisher"], {"s": F.col("averageRating"),
                                        "c": F.col("averageRating").isNotNull().cast("long")})
    g = g.where(not_na("_k0") & (F.col("c") > 0)).withColumn("_mean", mean_of(F.col("s"), F.col("c")))
    best = g.agg(F.max("_mean")).scalar()
    return g.where(F.col("_mean") == best).select(
        F.col("publisher").alias("PUBLISHER"),
        F.round("_mean", 6).cast("decimal(14,6)").alias("AVERAGE_RATING"))


def _author_names(books: DataFrame) -> DataFrame:
    """One row per book and distinct author name on its list."""
    return books.select("book_id", "year", F.explode(F.array_distinct("authors")).alias("author")) \
        .where(F.col("author").isNotNull())


def top_authors(books: DataFrame, k: int = 3) -> DataFrame:
    """The k individual authors with the most books.

    A book counts once per name, names compared ignoring case and accents;
    each name is shown as its smallest spelling anywhere in the catalogue.
    """
    per_book = books.select(F.explode(F.array_distinct(F.transform("authors", lambda a: tx.ci(a))))
                            .alias("_n")).where(F.col("_n").isNotNull())
    counts = ci_group(per_book.select(F.collate("_n", "UTF8_BINARY").alias("author")), ["author"])
    spellings = books.select(F.explode("authors").alias("author")).where(F.col("author").isNotNull()) \
        .groupBy("author").agg(F.lit(1).alias("_one")) \
        .groupBy(tx.ci("author").alias("_k0")).agg(F.min("author").alias("_shown"))
    named = counts.join(spellings, "_k0")
    return named.orderBy(F.col("n").desc(), F.col("_shown").asc()).limit(k) \
        .select(F.col("_shown").alias("author"), F.col("n").alias("book_count"))


def coauthored_books(books: DataFrame, more_than: int = 3) -> DataFrame:
    """Books whose author list has more than ``more_than`` entries."""
    n = F.size("authors")
    return books.where(F.col("authors").isNotNull() & (n > more_than)).select(
        "book_id", F.col("book_title").alias("BOOKS"), F.col("book_authors").alias("AUTHORS"),
        n.cast("int").alias("AUTHOR_COUNT"))


def same_author_year_books(books: DataFrame) -> DataFrame:
    """Books sharing their author string and year with another book.

    Group sizes are counted per exact spelling, merged under the collation,
    and joined back on the exact spelling, so a very large group is
    aggregated map-side instead of being held by one window task.
    """
    known = books.where(not_na("book_authors") & not_na("year"))
    exact = known.groupBy("book_authors", "year").agg(F.count(F.lit(1)).alias("n"))
    merged = exact.withColumn(
        "_total", F.sum("n").over(Window.partitionBy(tx.ci("book_authors"), tx.ci("year"))))
    shared = merged.where(F.col("_total") > 1).select("book_authors", "year")
    return known.join(shared, ["book_authors", "year"], "left_semi").select(
        "book_id", F.col("book_title").alias("BOOKS"), F.col("book_authors").alias("AUTHORS"),
        F.col("year").alias("YEAR"))


def consecutive_year_authors(books: DataFrame, years: int = 3) -> DataFrame:
    """Individual authors with books in at least ``years`` consecutive years."""
    names = _author_names(books.where(tx.is_four_digit_year("year")))
    exact = names.groupBy("author", "year").agg(F.lit(1).alias("_one"))
    per_year = exact.groupBy(tx.ci("author").alias("_k"), F.col("year").cast("int").alias("_y")) \
        .agg(F.min("author").alias("_shown"))
    w = Window.partitionBy("_k").orderBy("_y")
    runs = per_year.withColumn("_back", F.lag("_y", years - 1).over(w))
    hit = runs.where(F.col("_y") - F.col("_back") == years - 1).select("_k").distinct()
    shown = per_year.groupBy("_k").agg(F.min("_shown").alias("AUTHOR"))
    return shown.join(hit, "_k", "left_semi").select("AUTHOR")
