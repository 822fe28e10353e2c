"""From raw documents to packed training sequences.

Each stage reads the documents that the stage before wrote.  All but the last
return the columns of ``documents``; the last returns the pieces of the
training sequences with their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.id_filter import rows_among, rows_not_among
from shelfwise.llm.language import UNDETERMINED, identify_languages, learn_languages
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack, token_pieces
from shelfwise.llm.queries import SOURCE_WEIGHTS, documents, tokenizer_file
from shelfwise.llm.repeated_passages import remove_repeats
from shelfwise.llm.storage import stored
from shelfwise.session import limit_batches

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised with a score of at least one half.
    Null texts and texts without letters go; repeated rows all stay or all go."""
    limit_batches(spark)
    own = {name: f"_own_{name}" for name in ("lang_pred", "score") if name in docs.columns}
    found = identify_languages(docs.withColumnsRenamed(own), learn_languages(docs))
    sure = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).drop(*own).withColumnsRenamed({held: name for name, held in own.items()}).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and each of its texts once:
    the next stage would take rows that were delivered twice for repeats of each
    other and cut both."""
    limit_batches(spark)
    found = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
    special = stored(found.where("not kept or n_rows > 1"), "other-copies-and-repeated-ids")
    left = rows_not_among(docs, special.where("not kept").select("doc_id"))
    repeated = special.where("kept").select("doc_id")
    if repeated.isEmpty():
        return left
    return rows_not_among(left, repeated).unionByName(rows_among(left, repeated).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere.  Parts of a character
    at a cut go too, and so do documents of which nothing is left."""
    limit_batches(spark)
    cut = remove_repeats(docs)
    left = F.replace(F.make_valid_utf8(F.col("text_bytes").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(left)
    return cut.withColumn("text", text).where((F.col("n_removed") == 0) | (F.length("text") > 0)) \
        .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                    .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def copy_to_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it.  Documents without
    words stay once; rows with the same id and source are taken equally often."""
    copies = mix_sources(docs, SOURCE_WEIGHTS).where("copies > 0") \
        .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").distinct()
    taken = docs.join(copies, (F.col("doc_id") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their ids.  A null or empty text
    is its end id alone, and repeated rows are packed as often as they occur."""
    limit_batches(spark)
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", copy_to_target_mix),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
