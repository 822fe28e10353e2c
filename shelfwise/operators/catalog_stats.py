"""Descriptive statistics over the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import text as tx
from shelfwise.functions.stats import mean_of
from shelfwise.operators.questions import not_na, ci_group


def keyword_format_summary(books: DataFrame) -> DataFrame:
    """Per loaded keyword: e-book and physical counts, mean pages and mean
    retail price, half up to 2 decimals."""
    aggs = []
    for side, cond in (("ebook", F.col("isEbook")), ("physical", ~F.col("isEbook"))):
        pages = F.when(cond, F.col("pageCount"))
        price = F.when(cond, F.col("amount_retailPrice"))
        aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{side}_count"),
                 F.sum(pages).alias(f"_{side}_ps"), F.count(pages).alias(f"_{side}_pc"),
                 F.sum(price).alias(f"_{side}_rs"), F.count(price).alias(f"_{side}_rc")]
    g = books.groupBy("search_key").agg(*aggs)

    def mean(side, s, c):
        return F.round(mean_of(F.col(f"_{side}_{s}"), F.col(f"_{side}_{c}")), 2).cast("decimal(16,2)")
    return g.select("search_key", "ebook_count", "physical_count",
                    mean("ebook", "ps", "pc").alias("ebook_avg_pages"),
                    mean("physical", "ps", "pc").alias("physical_avg_pages"),
                    mean("ebook", "rs", "rc").alias("ebook_avg_retail_price"),
                    mean("physical", "rs", "rc").alias("physical_avg_retail_price"))


def keyword_top_publishers(books: DataFrame) -> DataFrame:
    """Per loaded keyword, the named publishers with the most books, ties kept."""
    exact = books.groupBy("search_key", "publisher").agg(F.count(F.lit(1)).alias("n"))
    g = exact.groupBy("search_key", tx.ci("publisher").alias("_k")).agg(
        F.min("publisher").alias("publisher"), F.sum("n").alias("book_count"))
    g = g.where(not_na("_k"))
    best = g.groupBy("search_key").agg(F.max("book_count").alias("_best"))
    return g.join(best, ["search_key"]).where(F.col("book_count") == F.col("_best")) \
        .select("search_key", "publisher", "book_count")


def duplicate_isbn_books(books: DataFrame) -> DataFrame:
    """ISBN-13 values held by two or more book ids, with those ids sorted."""
    known = books.where(F.col("industryIdentifiers") != "NA")
    g = known.groupBy("industryIdentifiers").agg(
        F.count(F.lit(1)).alias("book_count"), F.sort_array(F.collect_list("book_id")).alias("book_ids"))
    return g.where(F.col("book_count") >= 2).select(
        F.col("industryIdentifiers").alias("isbn"), "book_count", "book_ids")


def price_stats_by_currency(books: DataFrame) -> DataFrame:
    """Retail price count, extremes and mean per currency, never mixing them."""
    priced = books.where((F.col("currencyCode_retailPrice") != "NA")
                         & F.col("amount_retailPrice").isNotNull())
    g = priced.groupBy("currencyCode_retailPrice").agg(
        F.count(F.lit(1)).alias("priced_books"), F.min("amount_retailPrice").alias("min_price"),
        F.max("amount_retailPrice").alias("max_price"), F.sum("amount_retailPrice").alias("_s"))
    return g.select(F.col("currencyCode_retailPrice").alias("currency"), "priced_books",
                    "min_price", "max_price",
                    F.round(mean_of(F.col("_s"), F.col("priced_books")), 2).cast("decimal(14,2)")
                    .alias("avg_price"))


def category_year_counts(books: DataFrame) -> DataFrame:
    """Books per individual category and four-digit publication year."""
    parts = F.array_distinct(F.filter(
        F.transform(F.split(F.col("categories"), ", "), lambda p: tx.ustrip(p)),
        lambda p: F.length(p) > 0))
    rows = books.where(tx.is_four_digit_year("year") & (F.col("categories") != "NA")) \
        .select("year", F.explode(parts).alias("category"))
    return rows.groupBy("category", "year").agg(F.count(F.lit(1)).alias("book_count"))


def column_missing_profile(books: DataFrame) -> DataFrame:
    """Rows missing a value per column: null, or exactly 'NA' for text."""
    fields = books.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, T.StringType):
            miss = miss | (F.col(f.name) == "NA")
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    wide = books.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', _m{i}" for i, f in enumerate(fields))
    return wide.selectExpr(f"stack({len(fields)}, {pairs}) AS (column_name, missing)",
                           "_rows AS rows")


def approx_heavy_publishers(books: DataFrame, share: float = 0.01) -> DataFrame:
    """Named publishers holding more than ``share`` of the catalogue.

    The counts are exact, which is within any error the report allows: the
    aggregation is a map-side-combined count over distinct spellings, which
    costs no more than a sketch at any scale.
    """
    g = ci_group(books, ["publisher"]).where(not_na("_k0"))
    total = books.agg(F.count(F.lit(1))).scalar()
    return g.where(F.col("n") > total * share).select("publisher", F.col("n").alias("approx_count"))


def publisher_aliases(books: DataFrame) -> DataFrame:
    """Every publisher group (ignoring case and accents) with more than one
    spelling: the canonical (smallest) spelling, its books, and its
    spellings with their own book counts, most used first (ties by
    spelling)."""
    exact = books.groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))
    g = exact.groupBy(tx.ci("publisher").alias("_k")).agg(
        F.min("publisher").alias("publisher"), F.sum("n").alias("book_count"),
        F.count(F.lit(1)).alias("spelling_count"),
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("_neg"), F.col("publisher").alias("_s"))))
        .alias("_ranked"))
    return g.where((F.col("spelling_count") > 1) & not_na("_k")).select(
        "publisher", "book_count", "spelling_count",
        F.transform("_ranked", lambda x: x["_s"]).alias("spellings"),
        F.transform("_ranked", lambda x: -x["_neg"]).alias("spelling_books"))
