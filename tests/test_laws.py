"""Laws of the maintenance jobs and the table store."""

import pytest
from pyspark.sql import functions as F

from tests_support import odd, sf
from shelfwise.operators import maintenance as mt
from shelfwise.operators import volumes as vol
from shelfwise.plans import catalog, ingest
from shelfwise.plans.store import TableStore
from shelfwise.sources import tables


def ids(df):
    return sorted(r["book_id"] for r in df.select("book_id").collect())


def test_append_twice_adds_nothing(spark, store):
    first = catalog.append_new_books(spark, odd(), store)
    again = catalog.append_new_books(spark, odd(), store)
    assert ids(first) == ids(again)
    assert len(set(ids(first))) == len(ids(first))


def test_append_keeps_stored_rows(spark, store):
    stored = {r["book_id"]: r.asDict() for r in tables.catalog_books(spark, odd()).collect()}
    after = {r["book_id"]: r.asDict() for r in catalog.append_new_books(spark, odd(), store).collect()}
    for k, row in stored.items():
        assert after[k] == row


def test_upsert_is_idempotent(spark, tmp_path):
    a = TableStore(spark, str(tmp_path / "a"))
    once = catalog.upsert_books_latest(spark, odd(), a)
    twice = catalog.upsert_books_latest(spark, odd(), a)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_new_arrivals_split_run_equals_one_run(spark, tmp_path):
    records = tables.volume_records(spark, odd())
    stored = tables.catalog_books(spark, odd())
    s1 = records.agg(F.min("arrived_at")).first()[0]
    cut = records.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    whole, _ = mt.new_arrivals(records, stored, s1)
    first, mark = mt.new_arrivals(records.where(F.unix_micros("arrived_at") <= cut), stored, s1)
    mark_value = mark.first()["bookmark"]
    second, _ = mt.new_arrivals(records, stored.unionByName(first), mark_value)
    assert ids(whole) == sorted(ids(first) + ids(second))


def test_keep_first_ignores_partitioning(spark):
    records = tables.volume_records(spark, sf("0.01"))
    a = vol.keep_first_arrival(records).select("book_id", "record_id")
    b = vol.keep_first_arrival(records.repartition(7).sortWithinPartitions(F.rand(3))).select("book_id", "record_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_ids_differing_in_case_are_different_books(spark, store):
    books = ingest.load_books_from_records(spark, odd(), store)
    got = ids(books)
    assert len(got) == len(set(got))


def test_store_keeps_old_version_when_a_write_fails(spark, store):
    good = spark.range(3).withColumn("v", F.lit("old"))
    store.replace("t", good)
    bad = spark.range(3).withColumn("v", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert sorted(r["v"] for r in store.read("t").collect()) == ["old"] * 3


def test_refresh_rejects_blank_keyword(spark, store):
    for word in (None, "", " 　"):
        with pytest.raises(ValueError):
            catalog.refresh_keyword(spark, odd(), word, store)
    assert not store.exists("books")


def test_refresh_unknown_keyword_is_empty_and_writes_nothing(spark, store):
    assert catalog.refresh_keyword(spark, odd(), "no such keyword", store).count() == 0
    assert not store.exists("books")


def test_refresh_fails_without_change_when_a_page_is_missing(spark, store):
    # A search whose pages landed with a gap must not replace the table.
    log = tables.search_log(spark, odd())
    from shelfwise.sources import pages as pg
    inc = pg.incomplete_searches(log, tables.fetch_pages(spark, odd())).select("search_id")
    word = log.join(inc, "search_id").select("keyword").first()
    if word is None:
        pytest.skip("no incomplete landed search in the sample")
    latest = log.where(F.col("keyword") == word["keyword"]).orderBy(
        F.col("submitted_at").desc(), F.col("search_id").desc()).first()["search_id"]
    if latest not in [r["search_id"] for r in inc.collect()]:
        pytest.skip("the keyword's latest search is complete")
    with pytest.raises(RuntimeError):
        catalog.refresh_keyword(spark, odd(), word["keyword"], store)
    assert not store.exists("books")


@pytest.mark.parametrize("requested", [500, 0])
def test_refresh_of_a_search_that_landed_nothing(spark, store, tmp_path, requested):
    # A made-up search beside landing tables without rows.
    log = tables.search_log(spark, odd())
    log.limit(1).select(*[F.lit({"search_id": 1, "keyword": "new", "total_requested": requested, "page_size": 40}[c])
                          .cast(log.schema[c].dataType).alias(c) if c != "submitted_at"
                          else F.current_timestamp().cast(log.schema[c].dataType).alias(c) for c in log.columns]) \
        .write.parquet(str(tmp_path / "search_log.parquet"))
    for name in ("fetch_pages", "volume_records"):
        getattr(tables, name)(spark, odd()).where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    store.replace("books", spark.range(3))
    if requested:
        with pytest.raises(RuntimeError, match="landed nothing"):
            catalog.refresh_keyword(spark, str(tmp_path), "new", store)
        assert store.read("books").count() == 3
    else:
        assert catalog.refresh_keyword(spark, str(tmp_path), "new", store).count() == 0
