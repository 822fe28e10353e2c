"""Stages of the corpus pipeline one after the other."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import copy_to_target_mix, cut_repeated_passages, keep_one_of_near_duplicates, keep_known_languages
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.queries import SOURCE_WEIGHTS


def test_a_document_delivered_twice_is_kept_once(spark):
    # Made-up texts, long enough for repeated passages to be cut.
    one, two, three = (" ".join(f"{name}{i}" for i in range(100)) for name in ("one", "two", "three"))
    rows = [(1, one), (1, one), (2, two), (2, three), (3, two + " end"), (4, "short"), (4, "short")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    for stage in (keep_one_of_near_duplicates, cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(1, one), (2, two), (2, three), (4, "short")])


def test_an_id_in_two_sources_is_copied_as_each_source_needs(spark):
    # Made-up documents that share their ids between two sources of unequal size.
    rows = [(i % 50, f"{source} " * n, source) for source, n, count in (("a", 3, 50), ("b", 9, 100), (None, 5, 50)) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = {(r.doc_id, r.source): r.copies for r in mix_sources(docs, SOURCE_WEIGHTS).collect()}
    given, taken = (Counter((r.doc_id, r.source) for r in d.collect()) for d in (docs, copy_to_target_mix(spark, docs, "")))
    assert taken == Counter({key: n * wanted[key] for key, n in given.items() if wanted[key]})


def test_documents_without_a_language_go(spark):
    # Made-up sentences.
    rows = [(i, text, lang, 7) for i, (text, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 5
                                                                 + [(None, "en"), ("", "en"), ("12 ½ ²", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted((r.doc_id, r.score) for r in kept.collect()) == [(i, 7) for i in range(10)]
    assert keep_known_languages(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("stage", ["keep_known_languages", "keep_one_of_near_duplicates", "cut_repeated_passages", "pack_into_sequences"])
def test_long_texts_reach_python_in_small_batches(spark, stage):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    none = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    getattr(corpus_pipeline, stage)(spark, none, "")
    # Made-up texts of 10 KB, 20 MB in all.
    texts = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r["size"] for r in sizes.collect()) < 5 << 20
