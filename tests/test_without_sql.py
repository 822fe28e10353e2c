"""Jobs whose result SQL cannot state exactly, checked against brute force."""

import pytest

from tests_support import fold, odd, sf
from shelfwise.operators import classify
from shelfwise.plans import catalog, keywords
from shelfwise.plans import questions as qs
from shelfwise.sources import tables


def _records_pdf(spark, d):
    return tables.volume_records(spark, d).toPandas()


def _strip(x):
    return x.strip() if isinstance(x, str) else x


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_approx_distinct_volumes_within_bounds(spark, scale):
    d = sf(scale)
    pdf = _records_pdf(spark, d)
    pdf["keyword"] = pdf["search_key"].map(lambda k: _strip(k).lower() if isinstance(k, str) else None)
    pdf["volume"] = pdf["id"].map(_strip)
    pdf = pdf[pdf["keyword"].fillna("") != ""]
    exact = pdf[pdf["volume"].fillna("") != ""].groupby("keyword")["volume"].nunique()
    got = {r["keyword"]: r["approx_volumes"] for r in keywords.approx_distinct_volumes_per_keyword(spark, d).collect()}
    assert set(got) == set(pdf["keyword"])
    errors = [abs(got[k] - exact.get(k, 0)) / max(exact.get(k, 0), 1) for k in got]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_price_quantiles_rank_bounds(spark):
    d = sf("0.1")
    from pyspark.sql import functions as F
    from shelfwise.functions.typing import to_amount
    got = keywords.approx_price_quantiles(spark, d).collect()
    amounts = tables.volume_records(spark, d).dropDuplicates(["record_id"]).select(
        F.col("saleInfo.retailPrice.currencyCode").alias("c"),
        to_amount(F.col("saleInfo.retailPrice.amount")).alias("a")).where("a IS NOT NULL").toPandas()
    for r in got:
        vals = sorted(amounts[amounts["c"] == r["currency"]]["a"]) if r["currency"] is not None \
            else sorted(amounts[amounts["c"].isna()]["a"])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("which", ["0.1", "odd"])
def test_same_work_groups_match_union_find(spark, which):
    d = odd() if which == "odd" else sf(which)
    b = tables.catalog_books(spark, d).toPandas()
    pairs = []
    for _, g in b[b["industryIdentifiers"] != "NA"].groupby("industryIdentifiers"):
        ids = list(g["book_id"])
        pairs += [(ids[0], x) for x in ids[1:]]
    t = b[(b["book_title"].map(fold) != "na") & (b["book_authors"].map(fold) != "na")]
    for _, g in t.groupby([t["book_title"].map(fold), t["book_authors"].map(fold)]):
        ids = list(g["book_id"])
        pairs += [(ids[0], x) for x in ids[1:]]
    comp = _components(pairs, list(b["book_id"]))
    want = {k: v for k, v in comp.items() if v[1] >= 2}
    got = {r["book_id"]: (r["group_id"], r["group_size"]) for r in qs.same_work_groups(spark, d).collect()}
    assert got == want


def test_coauthor_groups_match_union_find(spark):
    d = sf("0.1")
    b = tables.catalog_books(spark, d).toPandas()
    pairs, names = [], set()
    for lst in b["authors"]:
        if lst is None:
            continue
        ns = [n.strip() for n in lst if n is not None and n.strip()]
        names.update(ns)
        pairs += [(ns[0], x) for x in ns[1:]]
    want = _components(pairs, sorted(names))
    got = {r["author"]: (r["group_id"], r["group_size"]) for r in qs.coauthor_groups(spark, d).collect()}
    assert got == want


def test_category_model_quality(spark):
    books = tables.catalog_books(spark, sf("0.1"))
    m = classify.held_out_accuracy(books).first()
    assert m["accuracy"] >= 0.6 and m["accuracy"] >= m["majority_share"] + 0.3
    labels = {r["categories"] for r in classify.labelled(books).select("categories").distinct().collect()}
    predicted = classify.infer_missing_categories(books)
    rows = predicted.collect()
    assert {r["predicted_category"] for r in rows} <= labels
    missing = books.where("categories = 'NA'").count()
    assert len(rows) == missing == len({r["book_id"] for r in rows})


def test_run_question_sql_binds_parameters(spark):
    d = sf("0.01")
    df = catalog.run_question_sql(spark, d, "SELECT count(*) AS n FROM books WHERE pageCount >= :p", {"p": 500})
    expected = tables.catalog_books(spark, d).where("pageCount >= 500").count()
    assert df.first()["n"] == expected
    # A value that would break spliced SQL stays a literal when bound.
    df = catalog.run_question_sql(spark, d, "SELECT count(*) AS n FROM books WHERE book_title = :t",
                                  {"t": "x' OR '1'='1"})
    assert df.first()["n"] == 0
    with pytest.raises(ValueError):
        catalog.run_question_sql(spark, d, "DROP TABLE books", {})


def test_run_question_sql_refuses_to_write(spark, tmp_path):
    d, out = sf("0.001"), tmp_path / "written"
    with pytest.raises(ValueError):
        catalog.run_question_sql(spark, d, f"WITH t AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{out}' "
                                           "USING parquet SELECT * FROM t", {})
    assert not out.exists()
    query = "-- how many\nWITH t AS (SELECT 1 AS a) SELECT a FROM t; "
    assert catalog.run_question_sql(spark, d, query, {}).first()["a"] == 1


def test_arrival_delays_against_pandas(spark):
    from shelfwise.plans import keywords as kw_jobs
    d = sf("0.1")
    pdf = tables.volume_records(spark, d).select("record_id", "fetched_at", "arrived_at").toPandas()
    pdf = pdf.drop_duplicates("record_id")
    pdf["delay"] = (pdf["arrived_at"] - pdf["fetched_at"]).dt.total_seconds()
    pdf["day"] = pdf["fetched_at"].dt.tz_convert("UTC").dt.date if pdf["fetched_at"].dt.tz is not None \
        else pdf["fetched_at"].dt.date
    got = {r["day"]: r for r in kw_jobs.arrival_delays(spark, d).collect()}
    assert set(got) == set(pdf["day"])
    for day, g in pdf.groupby("day"):
        r = got[day]
        vals = sorted(g["delay"])
        n = len(vals)
        assert r["records"] == n and r["late_records"] == int((g["delay"] > 3600).sum())
        assert abs(r["max_delay_seconds"] - vals[-1]) < 1e-6
        for q, v in ((0.5, r["p50_delay_seconds"]), (0.95, r["p95_delay_seconds"])):
            lo = sum(x < v - 1e-9 for x in vals)
            hi = sum(x <= v + 1e-9 for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
