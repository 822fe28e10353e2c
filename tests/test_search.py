"""Searches through inverted indexes against direct comparisons."""

import math
import random

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import keyword_questions, questions
from shelfwise.operators.keywords import keyword_refinements
from shelfwise.operators.maintenance import snapshot_diff
from shelfwise.plans import catalog
from shelfwise.plans import questions as qs
from shelfwise.sources import tables
from tests_support import odd, sf

# Made-up titles with letters that accent stripping alone doesn't settle.
TITLES = ["Søren in Łódź", "SOREN", "가을 도시", "각도", "Straße", "strasse 7", "Café Æon", "a_b 100%", "C#", "x", "", "NA", "Ærø", "SOREN"]
WORDS = ["soren", "lodz", "가", "strass", "stras", "é", "æ", "a", "on", "_", "0%", " SØREN ", "x", "c#", "missing", "ß", "́"]


def test_answers_equal_those_on_one_keyword_alone(spark):
    books = tables.catalog_books(spark, sf("0.1")).persist()
    answers = keyword_questions.keyword_question_answers(books).persist()
    keys = [r[0] for r in books.groupBy("search_key").count().orderBy(F.desc("count"), "search_key").limit(1).collect()]
    names = [r[0] for r in answers.select("question").distinct().collect()]
    assert len(names) >= 17
    for key in keys:
        own = books.where(F.col("search_key") == key).persist()
        got = {}
        for r in answers.where(F.col("search_key") == key).collect():
            got.setdefault(r.question, []).append((r.label, None if r.value is None else float(r.value)))
        for question in names:
            rows = getattr(questions, question)(own)
            text = next(c for c, t in rows.dtypes if t in ("string", "boolean"))
            number = next((c for c, t in rows.dtypes if t.startswith(("int", "bigint", "decimal", "double"))), None)
            value = F.col(number).cast("double") if number else F.lit(None)
            expected = [tuple(r) for r in rows.select(F.col(text).cast("string"), value).collect()]
            assert sorted(got.get(question, []), key=str) == sorted(expected, key=str), question


def test_a_busy_user_is_read_in_several_tasks(spark):
    searches = tables.user_searches(spark, odd())
    whole, split = (sorted(map(tuple, keyword_refinements(searches, n).collect())) for n in (1_000_000, 5))
    assert whole == split and whole


def test_swapping_versions_swaps_added_and_removed(spark):
    older, newer = tables.catalog_previous(spark, odd()), tables.catalog_books(spark, odd())
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    there = sorted((r.book_id, r.status, r.changed_columns) for r in snapshot_diff(older, newer).collect())
    back = sorted((r.book_id, swap[r.status], r.changed_columns) for r in snapshot_diff(newer, older).collect())
    assert there == back and {status for _, status, _ in there} == set(swap)


def test_stale_books_are_changed_and_old(spark):
    d = sf("0.01")
    stale = {r.book_id: r for r in catalog.stale_catalog_books(spark, d, 7).collect()}
    changed = {r.book_id: r.changed_columns for r in catalog.compare_batch_to_catalog(spark, d).where("status = 'changed'").collect()}
    fetched = tables.volume_records(spark, d).select(F.trim("id").alias("id"), "fetched_at").toPandas()
    latest, now = fetched.groupby("id")["fetched_at"].max(), fetched["fetched_at"].max()
    assert stale.keys() == {i for i in changed if (now - latest[i]).total_seconds() > 7 * 86400}
    assert all(r.changed_columns == changed[i] for i, r in stale.items())
    assert catalog.stale_catalog_books(spark, d, 60).count() <= len(stale)


def test_editions_are_merged_once(spark):
    d = sf("0.1")
    works = {r.work_id: r for r in qs.merge_editions(spark, d).collect()}
    books = {r.book_id: r for r in tables.catalog_books(spark, d).collect()}
    groups = {}
    for r in qs.same_work_groups(spark, d).collect():
        groups.setdefault(r.group_id, []).append(books.pop(r.book_id))
    groups |= {i: [book] for i, book in books.items()}
    assert works.keys() == groups.keys() and max(map(len, groups.values())) > 1
    for work_id, editions in groups.items():
        work, first = works[work_id], min(editions, key=lambda b: (b.ratingsCount is None, -(b.ratingsCount or 0), b.book_id))
        rated = [(float(b.averageRating), b.ratingsCount) for b in editions if b.averageRating is not None and b.ratingsCount]
        mean = sum(r * n for r, n in rated) / sum(n for _, n in rated) if rated else None
        years = [int(b.year) for b in editions if len(b.year) == 4 and b.year.isascii() and b.year.isdigit()]
        assert (work.editions, work.book_title, work.book_authors) == (len(editions), first.book_title, first.book_authors)
        assert (work.first_year, work.has_ebook) == (min(years, default=None), any(b.isEbook for b in editions))
        assert work.average_rating == pytest.approx(mean) and work.has_physical == any(not b.isEbook for b in editions)
