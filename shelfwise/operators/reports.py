"""Result-display calculations as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.stats import mean_of
from shelfwise.operators import questions as q
from shelfwise.operators.ranking import global_row_number


def ranked_prolific_publishers(books: DataFrame, more_than: int = 10) -> DataFrame:
    """Prolific publishers numbered from 1, largest first, ties by name."""
    rows = q.prolific_publishers(books, more_than)
    ranked = global_row_number(rows, [F.col("NUMBER_OF_BOOKS").desc(), F.col("PUBLISHER").asc()])
    return ranked.select("RANK", "PUBLISHER", "NUMBER_OF_BOOKS")


def top_author_share(books: DataFrame, k: int = 3) -> DataFrame:
    """Share of each top-k author list in their combined book count, in
    percent, half to even to one decimal (at most k rows)."""
    top = q.top_author_lists(books, k)
    total = F.sum("book_count").over(Window.partitionBy(F.lit(0))).cast("decimal(20,0)")
    share = F.col("book_count").cast("decimal(20,0)") * 100 / total
    return top.select("book_authors", "book_count", F.bround(share, 1).cast("double").alias("share"))


def format_summary(books: DataFrame) -> DataFrame:
    """E-books against physical books in one row: counts, mean pages and
    mean retail price, each mean half to even to a whole number."""
    e = F.col("isEbook")
    p = ~F.col("isEbook")
    aggs = []
    for side, cond in (("ebook", e), ("physical", p)):
        pages = F.when(cond, F.col("pageCount"))
        price = F.when(cond, F.col("amount_retailPrice"))
        aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{side}_count"),
                 F.sum(pages).alias(f"{side}_ps"), F.count(pages).alias(f"{side}_pc"),
                 F.sum(price).alias(f"{side}_rs"), F.count(price).alias(f"{side}_rc")]
    g = books.agg(*aggs)

    def mean(side, s, c):
        return F.bround(mean_of(F.col(f"{side}_{s}"), F.col(f"{side}_{c}")), 0).cast("bigint")
    return g.select(
        "ebook_count", "physical_count",
        mean("ebook", "ps", "pc").alias("ebook_avg_pages"),
        mean("physical", "ps", "pc").alias("physical_avg_pages"),
        mean("ebook", "rs", "rc").alias("ebook_avg_retail_price"),
        mean("physical", "rs", "rc").alias("physical_avg_retail_price"))
