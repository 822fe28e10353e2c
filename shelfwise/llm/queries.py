"""The operators applied to whole tables: jobs taking (spark, tables_dir).

Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import fingerprint_groups
from shelfwise.llm.language import identify_languages, learn_languages
from shelfwise.llm.license_notices import NOTICES
from shelfwise.llm.licenses import find_notices
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.neighbours import nearest_by_cosine
from shelfwise.llm.packing import pack, token_pieces
from shelfwise.llm.piece_counts import count_pieces
from shelfwise.llm.repeated_passages import remove_repeats
from shelfwise.llm.resampling import resample
from shelfwise.llm.token_files import encode_to_files
from shelfwise.llm.top_k import top_k_inner_product

SOURCE_WEIGHTS = [5, 2, 1]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them:
    doc_id, held_out (not learned from), lang_pred, score."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from the token files: doc_id, start,
    n_tokens, ids_crc32."""
    return encode_to_files(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of a document in training sequences of at most
    4096 tokens: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    pieces = token_pieces(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document: doc_id,
    size, source_size, target, taken."""
    return mix_sources(documents(spark, tables_dir), SOURCE_WEIGHTS) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest integer
    inner product: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, k=20)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the 5 nearest others by cosine: query_id,
    rank, vec_id, score."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_by_cosine(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in every document: doc_id, license, coverage,
    start, end."""
    return find_notices(documents(spark, tables_dir), NOTICES)


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document: doc_id, n_words, n_pieces."""
    return count_pieces(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, n_shingles,
    component_id, kept."""
    return near_duplicates(documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere:
    doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return remove_repeats(documents(spark, tables_dir).select("doc_id", "text")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256"))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group: doc_id,
    fingerprint (16 hexadecimal digits), component_id."""
    hexadecimal = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return fingerprint_groups(documents(spark, tables_dir)).withColumn("fingerprint", hexadecimal)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents drawn for being like the benchmark texts: doc_id,
    n_features, weight, score, rank."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resample(documents(spark, tables_dir), benchmark, percent=25) \
        .select("doc_id", "n_features", "weight", "score", "rank")
