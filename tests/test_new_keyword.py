"""Loading a new keyword through a made-up API that keeps a file per request."""

import json
import os
import uuid

import pandas as pd
import pytest

from shelfwise.plans.new_keyword import load_new_keyword
from shelfwise.sources.landing import answers_from_web, land_pages
from shelfwise.sources.pages import plan_page_requests


def flaky_api(folder, fails: dict[int, int]):
    class FlakyApi:
        """Each page holds a volume of its own and one that all pages share.  The
        offsets in ``fails`` get unusable answers that many times."""

        def __init__(self, folder, fails: dict[int, int]):
            self.folder, self.fails = str(folder / "requests"), fails
            os.mkdir(self.folder)

        def sent(self) -> list[int]:
            return sorted(int(name.split("-")[0]) for name in os.listdir(self.folder))

        def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for start in requests["start_index"].tolist():
                before = self.sent().count(start)
                open(os.path.join(self.folder, f"{start}-{uuid.uuid4().hex}"), "w").close()
                items = [{"id": f"v{start}", "volumeInfo": {"title": f"#Title {start}"}}, {"id": " shared ", "volumeInfo": {"title": str(start)}}]
                body = json.dumps({"kind": "books#volumes", "items": items})
                failing = before < self.fails.get(start, 0)
                # A page cut off in the middle is as unusable as an error.
                rows.append((pd.Timestamp.now(tz="UTC"), 503 if failing and before else 200, body[:40] if failing else body))
            return pd.DataFrame(rows, columns=["fetched_at", "http_status", "body"])

    return FlakyApi(folder, fails)


def test_books_come_from_the_first_item_and_failed_pages_are_asked_again(spark, store, tmp_path):
    api = flaky_api(tmp_path, {40: 2})
    books = load_new_keyword(spark, " Jazz ", answers_from_web(api, 2), store, total=100)
    for _ in range(3):  # no action on the result sends anything
        rows = {r.book_id: r for r in books.collect()}
    assert api.sent() == [0, 40, 40, 40, 80]
    assert {i: r.book_title for i, r in rows.items()} == {"v0": "Title 0", "v40": "Title 40", "v80": "Title 80", "shared": "0"}
    assert {r.search_key for r in rows.values()} == {" Jazz "}
    assert store.read("books").count() == 4


def test_a_missing_page_leaves_the_stored_books_as_they_were(spark, store, tmp_path):
    api = flaky_api(tmp_path, {0: 9})
    store.replace("books", spark.range(3))
    before = store.table_path("books")
    with pytest.raises(RuntimeError, match=r"\[0\]"):
        load_new_keyword(spark, "jazz", answers_from_web(api), store, total=80)
    assert api.sent() == [0, 0, 0, 40] and store.table_path("books") == before
    for blank in (None, "", "  \n"):
        with pytest.raises(ValueError):
            load_new_keyword(spark, blank, answers_from_web(api), store)
    assert len(api.sent()) == 4 and store.table_path("books") == before


def test_every_raw_response_is_landed(spark, tmp_path):
    api = flaky_api(tmp_path, {0: 1})
    search = spark.sql("SELECT 7L AS search_id, 'x' AS keyword, 60 AS total_requested, 40 AS page_size")
    landed, missing = land_pages(plan_page_requests(search), answers_from_web(api), str(tmp_path / "landed"))
    assert sorted((r.start_index, r.max_results, len(r.body) == 40) for r in landed.collect()) == [
        (0, 40, False), (0, 40, True), (40, 20, False)]
    assert missing.isEmpty()
