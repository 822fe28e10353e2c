"""Fetching planned page requests from the volumes web API on executors.

Requests are spread over a fixed number of partitions, which caps how many
run at once; each task sends its requests through a *transport* and lands
every response (status, raw body, time) as one row.  Bodies are parsed
later from the landing, never during the fetch, so retried tasks only
resend requests and never half-parse.  Credentials live in the transport
object supplied by the caller and never in the data.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOLUMES_URL = "https://www.googleapis.com/books/v1/volumes"

LANDED_SCHEMA = ("search_id bigint, search_key string, start_index int, max_results int, "
                 "fetched_at timestamp, http_status int, body string")


class HttpTransport:
    """Sends one GET per request with a timeout and bounded retries."""

    def __init__(self, api_key: str | None = None, url: str = VOLUMES_URL,
                 timeout: float = 30.0, retries: int = 2, backoff: float = 1.0):
        self.api_key = api_key
        self.url = url
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def _get(self, keyword: str, start: int, size: int) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        params = {"q": keyword, "startIndex": start, "maxResults": size}
        if self.api_key:
            params["key"] = self.api_key
        url = f"{self.url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for r in requests.itertuples(index=False):
            status, body = 0, ""
            for attempt in range(self.retries + 1):
                try:
                    status, body = self._get(r.search_key, int(r.start_index), int(r.max_results))
                except OSError as err:
                    status, body = 599, str(err)
                if status not in (429, 500, 503, 599):
                    break
                time.sleep(self.backoff * (2 ** attempt))
            rows.append((datetime.now(timezone.utc), status, body))
        return pd.DataFrame(rows, columns=["fetched_at", "http_status", "body"])


def fetch_pages(plan: DataFrame, transport, partitions: int = 8) -> DataFrame:
    """Send every planned request through ``transport`` and return the landed
    responses with a ``page_id`` derived from the request and response time."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            res = transport.fetch(pdf).reset_index(drop=True)
            out = pdf[["search_id", "search_key", "start_index", "max_results"]].reset_index(drop=True)
            out["fetched_at"] = pd.to_datetime(res["fetched_at"], utc=True)
            out["http_status"] = res["http_status"].astype("int32")
            out["body"] = res["body"].astype(object)
            yield out
    spread = plan.repartition(partitions, "search_id", "start_index")
    landed = spread.mapInPandas(run, LANDED_SCHEMA)
    return landed.withColumn("page_id", F.xxhash64("search_id", "start_index", "fetched_at")) \
        .select("page_id", "search_id", "search_key", "start_index", "max_results",
                "fetched_at", "http_status", "body")
