"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies.  Among all
rates that give each source its target number of words, entropy balancing
takes those closest to one copy each: exponentials of the documents' words times a
multiplier per source, which Newton steps on the convex dual find.  A source below
its target so repeats its long documents first, and one above it drops them first.
The rates are then rounded to whole copies so that each source's words stay on target.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

MOST_COPIES = 3
_BUCKETS = 1024


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) per source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    all words by them.  A target stops at ``most`` times its source's size; the
    excess goes to the others by weight until none is above."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    # One row per source from here on.
    table = stored(totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
                   .withColumn("limit", most * F.col("source_size")), "source-weights")
    # Sources reach their limit in order of limit over weight.  The level is
    # what each unit of weight gets once the sources before it are full.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    levels = table.withColumn("_level", level) \
        .withColumn("_open", F.col("_level") * F.col("weight") <= F.col("limit"))
    final = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, steps: int = 60,
                   tolerance: float = 1e-6) -> DataFrame:
    """Add ``tilt`` to each source of ``targets`` (_source, target): its documents
    then have the rates ``document_rate(tilt, size)``, whose words add up to the target.

    Newton steps solve the dual for all sources at once.  A step sums over the
    documents, of which those with equal sizes are counted beforehand.  A step that
    would leave the bounds known so far halves them instead."""
    alike = stored(sizes.where("size > 0").groupBy("_source", "size").agg(F.count("*").alias("_n")), "equal-sizes")
    # At the upper bound even one-word documents are copied ``most`` times.
    state = targets.select("_source", "target", F.lit(-64.0).alias("low"), F.lit(math.log(most)).alias("high"), F.lit(0.0).alias("tilt"))
    for _ in range(steps):
        rate, size = document_rate(F.col("tilt"), F.col("size"), most), F.col("size").cast("double")
        sums = alike.join(state.select("_source", "tilt"), "_source").groupBy("_source").agg(
            F.sum(F.col("_n") * size * rate).alias("_words"),
            F.sum(F.when(rate < most, F.col("_n") * size * size * rate).otherwise(0.0)).alias("_slope"))
        off = F.coalesce("_words", F.lit(0.0)) - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("_slope") > 0, F.col("tilt") - off / F.col("_slope"))
        near = F.coalesce(F.abs(off) <= tolerance * F.col("target"), F.lit(True)) | F.col("_words").isNull()
        state = stored(state.join(sums, "_source", "left").select(
            "_source", "target", low.alias("low"), high.alias("high"), near.alias("done"),
            F.when(near, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt")), "tilts")
        if state.where("not done").isEmpty():
            break
    return targets.join(state.select("_source", "tilt"), "_source")


def document_rate(tilt: Column, size: Column, most: int = MOST_COPIES) -> Column:
    """Expected copies of a document: exponential in its words, ``most`` at most."""
    return F.least(F.exp(F.least(tilt * size, F.lit(50.0))), F.lit(float(most)))


def _running_words(rows: DataFrame) -> DataFrame:
    """Add ``_before``, the words of the source's earlier rows in order of
    ``_draw``, without a window over a whole source: buckets of the draw are
    summed first, and only one bucket's rows meet in a task."""
    bucketed = rows.withColumn("_bucket", F.floor(F.col("_draw") * _BUCKETS))
    sums = bucketed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_draw", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(starts, ["_source", "_bucket"]) \
        .withColumn("_before", F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))


def mix_sources(docs: DataFrame, weights: list[int], rounds: int = 5) -> DataFrame:
    """Copies of every document that mix the sources by ``weights``.

    ``docs`` has doc_id, source and text; returns doc_id, source, size (words),
    source_size, target, rate and copies.  Copies are the whole part of the
    rate, plus one for the documents drawn first until the words that the whole
    parts leave open are given out.  Documents with a larger fractional part tend to
    be drawn earlier.  One that would pass the target is skipped, and the last of
    ``rounds`` draws fill what is left.  Draws are hashes of the ids, so reruns agree.
    Texts that are null or without words have size 0 and rate 1.  Rows that share a
    doc_id and source are drawn together.  No documents: no rows."""
    source = F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).alias("_source")
    sizes = stored(docs.select("doc_id", "source", source, word_count("text").alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights).select(source, "source_size", "target"), "source-targets")
    rate = document_rate(F.col("tilt"), F.col("size"))
    # One row per source, joined to the documents.
    rated = stored(sizes.join(balanced_tilts(sizes, targets), "_source").withColumn("rate", rate)
                   .withColumn("_whole", F.floor(rate + 1e-9)), "document-rates")
    given = rated.groupBy("_source").agg(F.first("target").alias("target"), F.sum(F.col("_whole") * F.col("size")).alias("_words"))
    open_words = stored(given.select("_source", (F.col("target") - F.col("_words")).alias("_open")), "open-words")
    rest, drawn = rated.where((F.col("size") > 0) & (F.col("_whole") < MOST_COPIES)).select(
        "doc_id", "_source", "size", F.greatest(F.col("rate") - F.col("_whole"), F.lit(1e-3)).alias("_part")), []
    for turn in range(rounds):
        uniform = (F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 30)) + 0.5) / F.lit(float(1 << 30))
        # The smallest of such draws fall on the documents in proportion to their parts.
        draw = F.least(1 - F.pow(uniform, 1 / F.col("_part")), F.lit(1 - 2.0 ** -40))
        if turn >= rounds - 2:  # what is still open is small: fill it with the longest that fit
            draw = 1 - F.col("size") / (F.col("_open") + 1)
        fitting = rest.join(open_words, "_source").where(F.col("size") <= F.col("_open")).withColumn("_draw", draw)
        taken = stored(_running_words(fitting).where(F.col("_before") + F.col("size") <= F.col("_open"))
                       .select("doc_id", "_source", "size"), "drawn-documents")
        drawn.append(taken)
        given = taken.groupBy("_source").agg(F.sum("size").alias("_given"))
        open_words = stored(open_words.join(given, "_source", "left").select(
            "_source", (F.col("_open") - F.coalesce("_given", F.lit(0))).alias("_open")), "open-words")
        rest = rest.join(taken.select("doc_id", "_source"), ["doc_id", "_source"], "left_anti")
    extra = reduce(DataFrame.unionByName, drawn).select("doc_id", "_source", F.lit(1).alias("_extra")).distinct()
    return rated.join(extra, ["doc_id", "_source"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        (F.col("_whole") + F.coalesce("_extra", F.lit(0))).cast("int").alias("copies"))
