"""What each keyword's searches returned, over the whole volume landing.

A row's keyword is its ``search_key`` stripped and lower-cased; blank
keywords are dropped.  A row's volume is its stripped id, case kept; blank
ids add no volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import WHITESPACE_CHARS, is_blank, normalize_keyword
from shelfwise.functions.typing import to_amount
from shelfwise.operators import sequences as seq
from shelfwise.operators import volumes as vol


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with ``keyword`` and ``volume`` (null when the id is blank)."""
    return records.where(~is_blank("search_key")).select(
        "*", normalize_keyword("search_key").alias("keyword"),
        F.when(vol.has_id(), vol.trimmed_id()).alias("volume"))


def volumes_per_keyword(records: DataFrame) -> DataFrame:
    """Per keyword: searches, records, distinct volumes and fetch time range."""
    r = keyed_records(records)
    return r.groupBy("keyword").agg(
        F.count_distinct("search_id").alias("searches"),
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("volume").alias("volumes"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))


def approx_distinct_volumes(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per keyword, a HyperLogLog++ estimate of its distinct volumes."""
    r = keyed_records(records)
    return r.groupBy("keyword").agg(F.approx_count_distinct("volume", rsd).alias("approx_volumes"))


def keyword_overlap(records: DataFrame) -> DataFrame:
    """Shared volumes and Jaccard similarity of every pair of keywords whose
    result sets intersect.

    Volumes returned for the same set of keywords are collapsed first, so
    pairs are produced once per distinct keyword set (weighted by how many
    volumes have it), never once per record.
    """
    kv = keyed_records(records).where(F.col("volume").isNotNull()).select("keyword", "volume").distinct()
    sizes = kv.groupBy("keyword").agg(F.count(F.lit(1)).alias("_size"))
    sets = kv.groupBy("volume").agg(F.sort_array(F.collect_set("keyword")).alias("_set")) \
        .where(F.size("_set") > 1)
    weighted = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_m"))
    pairs = weighted.select("_m", F.explode("_set").alias("keyword_a"), "_set") \
        .select("_m", "keyword_a", F.explode(F.filter("_set", lambda k: k > F.col("keyword_a")))
                .alias("keyword_b"))
    shared = pairs.groupBy("keyword_a", "keyword_b").agg(F.sum("_m").alias("shared"))
    a = sizes.select(F.col("keyword").alias("keyword_a"), F.col("_size").alias("_na"))
    b = sizes.select(F.col("keyword").alias("keyword_b"), F.col("_size").alias("_nb"))
    j = shared.join(a, "keyword_a").join(b, "keyword_b")
    return j.select("keyword_a", "keyword_b", "shared",
                    (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard"))


def search_result_changes(records: DataFrame) -> DataFrame:
    """For keywords searched at least twice, volumes added, removed and kept
    between the previous search and the latest one."""
    r = keyed_records(records)
    searches = r.groupBy("keyword", "search_id").agg(F.min("fetched_at").alias("_start"))
    w = Window.partitionBy("keyword").orderBy(F.col("_start").desc(), F.col("search_id").desc())
    last_two = searches.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    pairs = last_two.groupBy("keyword").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("search_id"))).alias("latest_search_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("search_id"))).alias("previous_search_id")) \
        .where(F.col("previous_search_id").isNotNull())
    vols = r.where(F.col("volume").isNotNull()).select("search_id", "volume").distinct()
    latest = vols.join(pairs.select("keyword", F.col("latest_search_id").alias("search_id")), "search_id") \
        .select("keyword", "volume", F.lit(True).alias("_in_latest"))
    prev = vols.join(pairs.select("keyword", F.col("previous_search_id").alias("search_id")), "search_id") \
        .select("keyword", "volume", F.lit(True).alias("_in_prev"))
    both = latest.join(prev, ["keyword", "volume"], "full_outer")
    counts = both.groupBy("keyword").agg(
        F.count_if(F.col("_in_prev").isNull()).alias("added"),
        F.count_if(F.col("_in_latest").isNull()).alias("removed"),
        F.count_if(F.col("_in_prev").isNotNull() & F.col("_in_latest").isNotNull()).alias("kept"))
    out = pairs.join(counts, "keyword", "left")
    return out.select("keyword", "latest_search_id", "previous_search_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("added", "removed", "kept")])


def approx_price_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per retail currency: exact count, approximate median and 90th percentile."""
    priced = records.dropDuplicates(["record_id"]).select(
        F.col("saleInfo.retailPrice.currencyCode").alias("currency"),
        to_amount(F.col("saleInfo.retailPrice.amount")).alias("amount")) \
        .where(F.col("amount").isNotNull())
    g = priced.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("currency", "n", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90"))


def keyword_words(keyword: str) -> Column:
    """The distinct lower-case words between white space, in code-point order."""
    spaced = F.translate(normalize_keyword(keyword), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_sort(F.array_distinct(F.split(spaced, " +")))


def keyword_refinements(searches: DataFrame, rows_per_bucket: int = seq.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Searches that add words to, or drop words from, the same user's search just
    before: query_id, user_id, previous_query_id, change and the words.  A user with
    more than ``rows_per_bucket`` searches is read in several tasks."""
    known = searches.where(F.col("user_id").isNotNull() & ~is_blank("keyword")).select(
        "user_id", "submitted_at", "query_id", keyword_words("keyword").alias("_words"))
    bucketed, split = seq.bucketize(known.withColumn("_search", F.struct("query_id", "_words")), "user_id", "submitted_at", rows_per_bucket)
    pairs = seq.with_previous(bucketed, "user_id", ["submitted_at", "query_id"], "_search", "_before", split)
    added, dropped = F.array_except("_words", "_before._words"), F.array_except("_before._words", "_words")
    change = F.when((F.size(dropped) == 0) & (F.size(added) > 0), "narrowed").when((F.size(added) == 0) & (F.size(dropped) > 0), "widened")
    return pairs.where(F.col("_before").isNotNull()).withColumn("change", change).where("change is not null").select(
        "query_id", "user_id", F.col("_before.query_id").alias("previous_query_id"), "change",
        F.when(F.col("change") == "narrowed", added).otherwise(dropped).alias("words"))
