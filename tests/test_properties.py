"""Property tests: Spark expressions against plain-Python statements of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions import typing as ty
from shelfwise.operators import volumes as vol

ALPHABET = "#'\".()-[]*  \t\n　\x1c\xa0aBé…0"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=40, max_size=40)


def py_title(x):
    return x.replace("#", "").replace("'", "").replace('"', "").replace("...", "").strip()


def py_subtitle(x):
    return py_title(x).replace("(", "").replace(")", "").replace("-", "").strip()


def py_description(x):
    x = x.replace("#", "").replace('"', "").replace("...", "").replace("[", "").replace("]", "")
    return x.strip().strip("'").strip("*").strip("-")


@settings(max_examples=5, deadline=None)
@given(texts)
def test_cleaning_matches_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(tx.clean_title("x").alias("t"), tx.clean_subtitle("x").alias("s"),
                     tx.clean_description("x").alias("d"), tx.clean_publisher("x").alias("p"),
                     tx.ustrip("x").alias("u")).collect()
    for v, r in zip(values, rows):
        assert (r.t, r.s, r.d, r.p, r.u) == (py_title(v), py_subtitle(v), py_description(v),
                                              v.replace('"', ""), v.strip())


numbers = st.lists(st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, places=3).map(str),
    st.sampled_from(["NA", "", "unknown", "NaN", "1e9", "1e10", "-0", "+5", ".5", "5.", "1e-3", " 7 "]),
), min_size=40, max_size=40)


def py_amount(x):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    import re
    s = x.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        d = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 8 else None


@settings(max_examples=5, deadline=None)
@given(numbers)
def test_amounts_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(ty.to_amount("x").alias("a")).collect()
    for v, r in zip(values, rows):
        assert r.a == py_amount(v), v


ids = st.lists(st.sampled_from(["a1", " a1", "a1\t", "A1", "b", "　b", "", " ", None]), min_size=30, max_size=30)


@settings(max_examples=5, deadline=None)
@given(ids)
def test_books_unique_and_independent_of_partitioning(spark, values):
    rows = [(i, "k", v, None, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "record_id long, search_key string, id string, "
                                     "volumeInfo struct<title:string>, saleInfo struct<country:string>")
    df = df.withColumn("volumeInfo", F.lit(None).cast(vol.schema.VOLUME_INFO)) \
        .withColumn("saleInfo", F.lit(None).cast(vol.schema.SALE_INFO))
    a = vol.books_from_volumes(df, ["record_id"]).select("book_id").collect()
    b = vol.books_from_volumes(df.repartition(5), ["record_id"]).select("book_id").collect()
    got = sorted(r.book_id for r in a)
    assert got == sorted(r.book_id for r in b)
    assert len(got) == len(set(got))
    assert set(got) == {v.strip() for v in values if v is not None and v.strip()}


events = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", " c"]), st.integers(0, 6),
                            st.sampled_from(["1.00", "2.00", None, "NA"])), min_size=5, max_size=40)


@settings(max_examples=5, deadline=None)
@given(events)
def test_history_versions_match_a_plain_scan(spark, evs):
    from datetime import datetime, timedelta

    from shelfwise.operators import maintenance as mt
    base = datetime(2026, 1, 1)
    rows = []
    for i, (vid, minute, price) in enumerate(evs):
        rows.append((i, vid, base + timedelta(minutes=minute), price))
        if i % 7 == 0:
            rows.append((i, vid, base + timedelta(minutes=minute), price))  # a repeated delivery
    df = spark.createDataFrame(rows, "record_id long, id string, fetched_at timestamp, p string")
    none = F.lit(None).cast("string")
    df = df.select("record_id", "id", "fetched_at",
                   F.struct(F.lit("T").alias("title"), none.alias("ratingsCount")).alias("volumeInfo"),
                   F.struct(F.struct(none.alias("amount")).alias("listPrice"),
                            F.struct(F.col("p").alias("amount"), F.lit("USD").alias("currencyCode"))
                            .alias("retailPrice")).alias("saleInfo"))
    got = sorted(((r.book_id, r.version, None if r.amount_retailPrice is None else float(r.amount_retailPrice))
                  for r in mt.books_history(df, rows_per_bucket=2).collect()), key=lambda x: (x[0], x[1]))
    want = []
    by_id = {}
    for rid, vid, ts, p in sorted(set(rows), key=lambda r: (r[2], r[0])):
        by_id.setdefault(vid.strip(), []).append(float(p) if p not in (None, "NA") else None)
    for vid, prices in by_id.items():
        version, prev = 0, object()
        for p in prices:
            if p != prev:
                version += 1
                want.append((vid, version, p))
            prev = p
    assert got == sorted(want, key=lambda x: (x[0], x[1]))
