"""From volume records to book rows: reject, flatten, clean, dedup, conform.

A *volume frame* is any DataFrame with the columns ``search_key``, ``id``,
``volumeInfo`` and ``saleInfo`` (see ``shelfwise.schema.VOLUME``) plus key
and ordering columns.  The typed landing ``volume_records`` is one; items
exploded from JSON pages are another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.functions import text as tx
from shelfwise.functions import typing as ty


# Order in which the typed landing delivered its records.
RECORD_ARRIVAL = ("fetched_at", "search_id", "start_index", "item_pos", "record_id")


def trimmed_id(c: str = "id") -> Column:
    return tx.ustrip(F.col(c))


def has_id(c: str = "id") -> Column:
    """True for records whose trimmed id is non-empty."""
    return F.coalesce(F.length(trimmed_id(c)) > 0, F.lit(False))


def rejected(volumes: DataFrame, keys: Sequence[str] = ("record_id", "search_id")) -> DataFrame:
    """Records that cannot become books because their id is missing or blank."""
    return (volumes.where(~has_id())
            .select(*keys, F.lit("missing_id").alias("reason"))
            .dropDuplicates([keys[0]]))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit("NA"))


def _joined(c: Column) -> Column:
    # An empty list joins to '' and an absent list stays 'NA'.
    return F.coalesce(F.array_join(c, ", "), F.lit("NA"))


def book_columns(volume_info: str = "volumeInfo", sale_info: str = "saleInfo",
                 search_key: str = "search_key", id_col: str = "id",
                 retail_from_list: bool = False) -> list[Column]:
    """The 26 raw book columns of a volume frame, in table order, untyped
    texts defaulted to 'NA' and numbers and flags typed leniently.

    ``retail_from_list=True`` reproduces the classic loader, which stored the
    list amount as the retail amount; by default the real retail amount is kept.
    """
    v = F.col(volume_info)
    s = F.col(sale_info)
    retail_amount = s["listPrice"]["amount"] if retail_from_list else s["retailPrice"]["amount"]
    isbn13 = F.get(F.filter(v["industryIdentifiers"], lambda i: i["type"] == F.lit("ISBN_13")), 0)
    return [
        trimmed_id(id_col).alias("book_id"),
        _text(F.col(search_key)).alias("search_key"),
        _text(v["title"]).alias("book_title"),
        _text(v["subtitle"]).alias("book_subtitle"),
        _joined(v["authors"]).alias("book_authors"),
        _text(v["publisher"]).alias("publisher"),
        _text(v["description"]).alias("book_description"),
        _text(isbn13["identifier"]).alias("industryIdentifiers"),
        ty.to_flag(v["readingModes"]["text"]).alias("text_readingModes"),
        ty.to_flag(v["readingModes"]["image"]).alias("image_readingModes"),
        ty.to_count(v["pageCount"]).alias("pageCount"),
        _joined(v["categories"]).alias("categories"),
        _text(v["language"]).alias("language"),
        _text(v["imageLinks"]["thumbnail"]).alias("imageLinks"),
        ty.to_count(v["ratingsCount"]).alias("ratingsCount"),
        ty.to_amount(v["averageRating"]).alias("averageRating"),
        _text(s["country"]).alias("country"),
        _text(s["saleability"]).alias("saleability"),
        ty.to_flag(s["isEbook"]).alias("isEbook"),
        ty.to_amount(s["listPrice"]["amount"]).alias("amount_listPrice"),
        _text(s["listPrice"]["currencyCode"]).alias("currencyCode_listPrice"),
        ty.to_amount(retail_amount).alias("amount_retailPrice"),
        _text(s["retailPrice"]["currencyCode"]).alias("currencyCode_retailPrice"),
        _text(s["buyLink"]).alias("buyLink"),
        _text(F.substring(v["publishedDate"], 1, 4)).alias("year"),
        v["authors"].alias("authors"),
    ]


def flatten(volumes: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Project records with a usable id to the flat book columns.

    Rows without a usable id are dropped here; ``rejected`` lists them.
    Repeated deliveries stay.
    """
    return volumes.where(has_id()).select(*keep, *book_columns())


def drop_exact_duplicates(books: DataFrame) -> DataFrame:
    """Drop rows equal in every book column (first-arrival dedup on the id
    subsumes this in the loads)."""
    return books.dropDuplicates([c for c in books.columns if c != "authors"])


def clean_texts(books: DataFrame) -> DataFrame:
    """Scrub titles, subtitles, descriptions and publishers."""
    return books.withColumns({
        "book_title": tx.clean_title("book_title"),
        "book_subtitle": tx.clean_subtitle("book_subtitle"),
        "book_description": tx.clean_description("book_description"),
        "publisher": tx.clean_publisher("publisher"),
    })


def conform(books: DataFrame) -> DataFrame:
    """Cut texts to their stored widths (in characters) and fix the column
    order and types of the books table."""
    cut = {name: F.substring(F.col(name), 1, width) for name, width in schema.STORED_WIDTHS.items()}
    books = books.withColumns(cut)
    return books.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.BOOKS.fields])


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of every key in the given order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so every map task forwards at most one row per key: a key held
    by a third of the rows costs no more shuffle than any other.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first_arrival(records: DataFrame, order: Sequence[str] = RECORD_ARRIVAL) -> DataFrame:
    """For every trimmed id, the record that arrived first (all columns kept,
    plus ``book_id``)."""
    return first_per_key(records.where(has_id()).withColumn("book_id", trimmed_id()),
                         "book_id", [F.col(c).asc() for c in order])


def books_from_volumes(volumes: DataFrame, order: Sequence[Column | str],
                       retail_from_list: bool = False) -> DataFrame:
    """Books from a volume frame: first item per trimmed id in ``order``,
    flattened, cleaned and conformed."""
    first = first_per_key(volumes.where(has_id()).withColumn("_bid", trimmed_id()), "_bid", order)
    return conform(clean_texts(first.select(*book_columns(retail_from_list=retail_from_list))))


# Numeric leaves of a volume record, as named in data-quality reports.
NUMERIC_FIELDS = {
    "pageCount": ("volumeInfo.pageCount", "count"),
    "ratingsCount": ("volumeInfo.ratingsCount", "count"),
    "averageRating": ("volumeInfo.averageRating", "amount"),
    "listPrice.amount": ("saleInfo.listPrice.amount", "amount"),
    "retailPrice.amount": ("saleInfo.retailPrice.amount", "amount"),
}


def numeric_field_rejects(records: DataFrame) -> DataFrame:
    """Per numeric field: values present, and present values that are not a
    finite decimal number or do not fit the stored type.  Always one row
    per field, from a single pass over the records (each record_id once)."""
    r = records.dropDuplicates(["record_id"])
    aggs, pairs = [], []
    for i, (name, (path, kind)) in enumerate(NUMERIC_FIELDS.items()):
        raw = F.col(path)
        typed = ty.to_count(raw) if kind == "count" else ty.to_amount(raw)
        aggs += [F.count(raw).alias(f"_p{i}"), F.count_if(raw.isNotNull() & typed.isNull()).alias(f"_b{i}")]
        pairs.append(f"'{name}', _p{i}, _b{i}")
    wide = r.agg(*aggs)
    return wide.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (field, present, bad)")
