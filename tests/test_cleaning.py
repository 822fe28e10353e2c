"""Cleaning and typing expressions on hand-worked values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions import typing as ty
from shelfwise.operators import volumes as vol


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("value,expected", [
    ('  #1 "Best" Kid\'s Guide... ', "1 Best Kids Guide"),
    ("A.#..B", "AB"),
    ("Wait....", "Wait."),
    ("Wait…", "Wait…"),
    ("　Title ", "Title"),
    ("NA", "NA"),
])
def test_clean_title(spark, value, expected):
    assert one(spark, tx.clean_title, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("(2nd Ed.) Hands-On", "2nd Ed. HandsOn"),
    ("A.-..B", "A...B"),
])
def test_clean_subtitle(spark, value, expected):
    assert one(spark, tx.clean_subtitle, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("'*-[New] it's \"good\"-*'", "New it's good"),
    ("-*x*-", "*x*"),
    ("* x *", " x "),
])
def test_clean_description(spark, value, expected):
    assert one(spark, tx.clean_description, value) == expected


def test_clean_publisher_keeps_spaces(spark):
    assert one(spark, tx.clean_publisher, ' "O\'Neil" ') == " O'Neil "


@pytest.mark.parametrize("value,expected", [("\t a1 \n", "a1"), ("\x1c a ", "a"), (" ", "")])
def test_ustrip(spark, value, expected):
    assert one(spark, tx.ustrip, value) == expected


@pytest.mark.parametrize("value,expected", [("201?", 201), ("NA", 0), ("", 0), ("2014", 2014)])
def test_leading_number(spark, value, expected):
    assert one(spark, tx.leading_number, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("12.5", Decimal("12.50")), ("NA", None), ("NaN", None), ("", None), ("unknown", None),
    ("1e3", Decimal("1000.00")), ("2.675", Decimal("2.68")), ("99999999.995", None),
    ("1e9", None), (None, None), ("-0.005", Decimal("-0.01")),
])
def test_to_amount(spark, value, expected):
    assert one(spark, ty.to_amount, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("12", 12), ("12.5", 13), ("1e9", 1000000000), ("1e10", None), ("2147483647", 2147483647),
    ("2147483648", None), ("Infinity", None), (" 7 ", 7),
])
def test_to_count(spark, value, expected):
    assert one(spark, ty.to_count, value) == expected


@pytest.mark.parametrize("value,expected", [("true", True), ("TRUE", True), ("false", False), (None, False),
                                            ("yes", False)])
def test_to_flag(spark, value, expected):
    assert one(spark, ty.to_flag, value) == expected


def _volumes(spark, items):
    from shelfwise import schema
    from pyspark.sql import types as T
    sch = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("search_key", T.StringType()),
                        *schema.VOLUME.fields])
    return spark.createDataFrame(items, sch).withColumn("search_id", F.lit(7).cast("long"))


def test_flatten_defaults_and_lists(spark):
    # Made-up volume records for the test.
    full = (1, "data", " a1 ", {
        "title": "#Data Gardens...", "subtitle": "(Hands-On)", "authors": ["Kim Roe", "Sam Poe"],
        "publisher": '"Elm Press"', "publishedDate": "2014-03-02", "description": "[New] A guide.",
        "industryIdentifiers": [{"type": "ISBN_10", "identifier": "0000000000"},
                                {"type": "ISBN_13", "identifier": "9780000000002"}],
        "readingModes": {"text": "true", "image": "false"}, "pageCount": "512",
        "categories": [], "language": "en", "imageLinks": {"thumbnail": "t"},
        "ratingsCount": "12", "averageRating": "4.5"},
        {"country": "US", "saleability": "FOR_SALE", "isEbook": "true",
         "listPrice": {"amount": "40.0", "currencyCode": "USD"},
         "retailPrice": {"amount": "28.0", "currencyCode": "USD"}, "buyLink": "b"})
    sparse = (2, "data", "a2", None, None)
    blank = (3, "data", " \t", None, None)
    df = vol.flatten(_volumes(spark, [full, sparse, blank]))
    rows = {r["book_id"]: r for r in df.collect()}
    assert set(rows) == {"a1", "a2"}
    a1, a2 = rows["a1"], rows["a2"]
    assert a1["book_authors"] == "Kim Roe, Sam Poe" and a1["categories"] == ""
    assert a1["industryIdentifiers"] == "9780000000002" and a1["year"] == "2014"
    assert a1["amount_retailPrice"] == Decimal("28.00") and a1["amount_listPrice"] == Decimal("40.00")
    assert a1["text_readingModes"] is True and a1["image_readingModes"] is False
    assert a2["book_title"] == "NA" and a2["book_authors"] == "NA" and a2["authors"] is None
    assert a2["isEbook"] is False and a2["pageCount"] is None and a2["year"] == "NA"
    rejects = vol.rejected(_volumes(spark, [full, sparse, blank])).collect()
    assert [(r["record_id"], r["reason"]) for r in rejects] == [(3, "missing_id")]


def test_conform_cuts_to_stored_widths(spark):
    from tests_support import books_with
    long = "x" * 60
    df = vol.conform(books_with(spark, search_key=long, book_title="t" * 600))
    r = df.first()
    assert len(r["search_key"]) == 50 and len(r["book_title"]) == 500


def test_retail_price_is_real_unless_asked_for_list(spark):
    # Made-up volume record for the test: list 40, retail 28.
    item = (1, "data", "a1", None, {"country": "US", "saleability": "FOR_SALE", "isEbook": "true",
                                     "listPrice": {"amount": "40", "currencyCode": "USD"},
                                     "retailPrice": {"amount": "28", "currencyCode": "USD"}, "buyLink": None})
    vols = _volumes(spark, [item])
    real = vol.books_from_volumes(vols, ["record_id"]).first()
    classic = vol.books_from_volumes(vols, ["record_id"], retail_from_list=True).first()
    assert real["amount_retailPrice"] == Decimal("28.00")
    assert classic["amount_retailPrice"] == Decimal("40.00")


def test_only_one_price_keeps_that_price(spark):
    item = (1, "data", "a1", None, {"country": None, "saleability": None, "isEbook": None,
                                     "listPrice": None, "retailPrice": {"amount": "9.5", "currencyCode": "EUR"},
                                     "buyLink": None})
    row = vol.books_from_volumes(_volumes(spark, [item]), ["record_id"]).first()
    assert row["amount_listPrice"] is None and row["amount_retailPrice"] == Decimal("9.50")
    assert row["currencyCode_listPrice"] == "NA" and row["currencyCode_retailPrice"] == "EUR"


def test_first_arrival_trims_but_keeps_case(spark):
    rows = [(1, "k", " a1", None, None), (2, "k", "a1", None, None), (3, "k", "A1", None, None)]
    got = vol.books_from_volumes(_volumes(spark, rows), ["record_id"]).select("book_id").collect()
    assert sorted(r["book_id"] for r in got) == ["A1", "a1"]


def test_drop_exact_duplicates(spark):
    from tests_support import books_with
    b = books_with(spark, book_title="x")
    assert vol.drop_exact_duplicates(b.unionByName(b)).count() == 1


def test_numbers_with_exponents_are_rounded_once(spark):
    # Made-up numbers just below and at the middle between two counts.
    cases = {"4.99999999999999999999e-1": 0, "49999999999999999999999e-23": 0, "5e-1": 1, "-0.05E1": -1, "1e9": 1_000_000_000,
             "1.5e+3": 1500, ".25e1": 3, "12.e0": 12, "1e-5000": 0, "1e99999999999": None, "1e30": None, "0e5": 0}
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", ty.to_count("text").alias("n")).collect()
    assert {r.text: r.n for r in rows} == cases
