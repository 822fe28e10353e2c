"""Which response bodies count as one complete JSON object, and the rounding
and pattern rules that sample tables do not reach.  All inputs are made up."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import typing as ty
from shelfwise.operators import questions
from shelfwise.sources import pages

BODIES = [
    ('{"a": 1}', True), (' {"items": []}\n', True), ("{}", True), ('{"a": 1, "a": 2}', True),
    ('{"items": 5}', True), ('{"a": "],1]"}', True), ('{"a": [1, {"b": null}]}', True),
    ('{"a":1}{"b":2}', False), ('{"a":1} junk}', False), ('{"a":1},{"b":2}', False), ('{"a":1}]}', False),
    ('{"a":1', False), ('{"a":}', False), ("{'a':1}", False), ('{"a":NaN}', False), ('{"a":1,}', False),
    ("[1]", False), ("1", False), ("", False), (None, False), ('{"x":{"y":tru}}', False),
]


def test_json_objects(spark):
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    found = {r["i"]: r["ok"] for r in rows.select("i", pages.is_json_object(F.col("body")).alias("ok")).collect()}
    assert [(b, found[i]) for i, (b, _) in enumerate(BODIES)] == BODIES


def test_bodies_of_any_length(spark):
    body = F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), F.lit(40_000_000)), F.lit('"}'))
    assert spark.range(1).select(pages.is_json_object(body).alias("ok")).first()["ok"]


@pytest.mark.parametrize("text,count,amount", [
    ("0.4999999999999999999", 0, "0.50"), ("1.00499999999999999999", 1, "1.00"),
    ("0.5", 1, "0.50"), ("-2.50000000000000000000", -3, "-2.50"), ("1e2", 100, "100.00"),
])
def test_numbers_are_rounded_once(spark, text, count, amount):
    row = spark.createDataFrame([(text,)], "x string").select(
        ty.to_count("x").alias("count"), ty.to_amount("x").alias("amount")).first()
    assert (row["count"], str(row["amount"])) == (count, amount)


@pytest.mark.parametrize("pattern,title", [
    (r"a\b", "xaby"), (r"100\%", "100% sure"), (r"a\\b", r"a\b"), ("a_c", "ABC")])
def test_backslash_makes_the_next_character_literal(spark, pattern, title):
    books = spark.createDataFrame([(title,), ("none of them",)], "book_title string")
    assert [r["BOOKS"] for r in questions.search_titles_wildcard(books, pattern).collect()] == [title]
