"""Schemas of the landed data and of the books table."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

PRICE = T.StructType([T.StructField("amount", S), T.StructField("currencyCode", S)])

VOLUME_INFO = T.StructType([
    T.StructField("title", S),
    T.StructField("subtitle", S),
    T.StructField("authors", T.ArrayType(S)),
    T.StructField("publisher", S),
    T.StructField("publishedDate", S),
    T.StructField("description", S),
    T.StructField("industryIdentifiers", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("identifier", S)]))),
    T.StructField("readingModes", T.StructType([
        T.StructField("text", S), T.StructField("image", S)])),
    T.StructField("pageCount", S),
    T.StructField("categories", T.ArrayType(S)),
    T.StructField("language", S),
    T.StructField("imageLinks", T.StructType([T.StructField("thumbnail", S)])),
    T.StructField("ratingsCount", S),
    T.StructField("averageRating", S),
])

SALE_INFO = T.StructType([
    T.StructField("country", S),
    T.StructField("saleability", S),
    T.StructField("isEbook", S),
    T.StructField("listPrice", PRICE),
    T.StructField("retailPrice", PRICE),
    T.StructField("buyLink", S),
])

# One volume item as the API returns it.  Every leaf is read as text so the
# lenient typing in ``functions.typing`` decides what junk becomes; JSON
# numbers and booleans arrive as their literal text.
VOLUME = T.StructType([
    T.StructField("id", S),
    T.StructField("volumeInfo", VOLUME_INFO),
    T.StructField("saleInfo", SALE_INFO),
])

# A 200 response body of the volumes API.
PAGE_BODY = T.StructType([
    T.StructField("kind", S),
    T.StructField("totalItems", T.LongType()),
    T.StructField("items", T.ArrayType(VOLUME)),
])

SEARCH_LOG = T.StructType([
    T.StructField("search_id", T.LongType(), False),
    T.StructField("keyword", S),
    T.StructField("submitted_at", T.TimestampType(), False),
    T.StructField("total_requested", T.IntegerType(), False),
    T.StructField("page_size", T.IntegerType(), False),
])

FETCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("search_id", T.LongType(), False),
    T.StructField("search_key", S, False),
    T.StructField("start_index", T.IntegerType(), False),
    T.StructField("max_results", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", S),
])

# Keywords as visitors typed them; user_id is null for those not signed in.
USER_SEARCHES = T.StructType([
    T.StructField("query_id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("keyword", S),
    T.StructField("submitted_at", T.TimestampType(), False),
])

VOLUME_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("search_id", T.LongType(), False),
    T.StructField("search_key", S, False),
    T.StructField("start_index", T.IntegerType(), False),
    T.StructField("item_pos", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("id", S),
    T.StructField("volumeInfo", VOLUME_INFO),
    T.StructField("saleInfo", SALE_INFO),
])

MONEY = T.DecimalType(10, 2)

# The books table: the 25 stored columns, then the original author list.
BOOKS = T.StructType([
    T.StructField("book_id", S),
    T.StructField("search_key", S),
    T.StructField("book_title", S),
    T.StructField("book_subtitle", S),
    T.StructField("book_authors", S),
    T.StructField("publisher", S),
    T.StructField("book_description", S),
    T.StructField("industryIdentifiers", S),
    T.StructField("text_readingModes", T.BooleanType()),
    T.StructField("image_readingModes", T.BooleanType()),
    T.StructField("pageCount", T.IntegerType()),
    T.StructField("categories", S),
    T.StructField("language", S),
    T.StructField("imageLinks", S),
    T.StructField("ratingsCount", T.IntegerType()),
    T.StructField("averageRating", MONEY),
    T.StructField("country", S),
    T.StructField("saleability", S),
    T.StructField("isEbook", T.BooleanType()),
    T.StructField("amount_listPrice", MONEY),
    T.StructField("currencyCode_listPrice", S),
    T.StructField("amount_retailPrice", MONEY),
    T.StructField("currencyCode_retailPrice", S),
    T.StructField("buyLink", S),
    T.StructField("year", S),
    T.StructField("authors", T.ArrayType(S)),
])

BOOK_COLUMNS = [f.name for f in BOOKS.fields]
STORED_COLUMNS = BOOK_COLUMNS[:-1]

# Character widths of the stored text columns; other texts are kept whole.
STORED_WIDTHS = {
    "book_id": 50,
    "search_key": 50,
    "book_title": 500,
    "publisher": 500,
    "language": 20,
    "country": 20,
    "currencyCode_listPrice": 20,
    "currencyCode_retailPrice": 20,
    "saleability": 50,
}

