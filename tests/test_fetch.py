"""Page planning and fetching through a transport."""

import pandas as pd

from shelfwise.sources import fetch, pages


def _log(spark, rows):
    return spark.createDataFrame(rows, "search_id long, keyword string, submitted_at timestamp, "
                                       "total_requested int, page_size int")


def test_plan_pages(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    log = _log(spark, [(1, "data", t, 500, 40), (2, " Jazz ", t, 40, 40), (3, "x", t, 0, 40),
                       (4, "  ", t, 100, 40), (5, None, t, 100, 40), (6, "y", t, 37, 20)])
    plan = {(r.search_id, r.start_index): r.max_results for r in pages.plan_page_requests(log).collect()}
    assert len([k for k in plan if k[0] == 1]) == 13 and plan[(1, 480)] == 20
    assert plan[(2, 0)] == 40 and not any(k[0] in (3, 4, 5) for k in plan)
    assert plan[(6, 20)] == 17
    assert sum(v for k, v in plan.items() if k[0] == 1) == 500


def test_fetch_lands_every_response(spark):
    import datetime as dt

    class CannedTransport:
        """Made-up API responses for the test: page 40 fails, others return one item."""

        def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for r in requests.itertuples(index=False):
                if r.start_index == 40:
                    rows.append((pd.Timestamp("2026-01-01", tz="UTC"), 503, '{"error": {"code": 503}}'))
                else:
                    body = '{"kind": "books#volumes", "items": [{"id": "v%d", "volumeInfo": {"title": "T"}}]}' % r.start_index
                    rows.append((pd.Timestamp("2026-01-01", tz="UTC"), 200, body))
            return pd.DataFrame(rows, columns=["fetched_at", "http_status", "body"])

    log = _log(spark, [(1, "data", dt.datetime(2026, 1, 1), 120, 40)])
    landed = fetch.fetch_pages(pages.plan_page_requests(log), CannedTransport(), partitions=2)
    got = sorted((r.start_index, r.http_status) for r in landed.collect())
    assert got == [(0, 200), (40, 503), (80, 200)]
    classified = pages.classify_pages(landed)
    assert [r.reason for r in pages.quarantine(classified).collect()] == ["http_error"]
    items = pages.page_items(pages.usable_pages(classified))
    assert sorted(r.id for r in items.collect()) == ["v0", "v80"]
