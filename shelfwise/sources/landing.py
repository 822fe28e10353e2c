"""Landing the answers of the volumes API.

One job per attempt sends the requests that are still open and writes every raw
response.  Whatever reads the pages later reads those files, so no action on them
sends a request again.  (A task that Spark repeats after losing an executor does
send its requests again; leave ``spark.speculation`` off.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwise import schema
from shelfwise.sources.fetch import fetch_pages
from shelfwise.sources.pages import classify_pages, usable_pages

#: Takes page requests and the number of the attempt (from 1); returns one raw
#: response for each request, or none, with the columns of landed pages.
Answer = Callable[[DataFrame, int], DataFrame]


def answers_from_web(transport, partitions: int = 8) -> Answer:
    """Answer requests through a transport such as ``HttpTransport``."""
    return lambda requests, attempt: fetch_pages(requests, transport, partitions)


def land_pages(requests: DataFrame, answer: Answer, folder: str, attempts: int = 3) -> tuple[DataFrame, DataFrame]:
    """Send every planned request, and those without a usable response again, up
    to ``attempts`` times.  Returns all landed responses and the requests that
    still have no usable one.  ``folder`` must be new and on shared storage."""
    spark, columns = requests.sparkSession, schema.FETCH_PAGES.fieldNames()
    open_requests, written = requests, []
    for attempt in range(1, attempts + 1):
        path = f"{folder}/attempt={attempt}"
        answer(open_requests, attempt).select(*columns).write.parquet(path)
        written.append(path)
        usable = usable_pages(classify_pages(spark.read.schema(schema.FETCH_PAGES).parquet(path)))
        open_requests = open_requests.join(usable.select("search_id", "start_index"), ["search_id", "start_index"], "left_anti")
        if open_requests.isEmpty():
            break
    return spark.read.schema(schema.FETCH_PAGES).parquet(*written), open_requests
