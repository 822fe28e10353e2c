"""Streaming loads survive restarts and replays."""

import os

from pyspark.sql import functions as F

from tests_support import odd
from shelfwise import schema
from shelfwise.sources import tables
from shelfwise.streaming import hourly, loads
from shelfwise.streaming.batches import BatchTables


def _split_landing(spark, folder, parts, table="volume_records", order="arrived_at"):
    """Write an odd table as several landing files in ``order``."""
    records = tables.read_table(spark, odd(), table)
    micros = records.withColumn("_us", F.unix_micros(order))
    cuts = micros.approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + cuts + [None]
    for i in range(parts):
        part = micros
        if edges[i] is not None:
            part = part.where(F.col("_us") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_us") <= edges[i + 1])
        part.drop("_us").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _files(folder):
    out = []
    for root, _, names in os.walk(folder):
        out += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return sorted(out)


def test_records_stream_restart_equals_batch(spark, tmp_path):
    staged = str(tmp_path / "staged")
    _split_landing(spark, staged, 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _files(staged)
    out = BatchTables(spark, str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")
    for i, f in enumerate(files):
        os.link(f, landing / f"records-{i}.parquet")
        q = loads.start_load(spark, str(landing), schema.VOLUME_RECORDS, loads.records_batch_writer(out), ckpt)
        q.awaitTermination()
    got = sorted(map(tuple, out.read("books", schema.BOOKS).collect()), key=str)
    records = tables.volume_records(spark, odd())
    from shelfwise.operators import volumes as vol
    want = vol.books_from_volumes(records.dropDuplicates(["record_id"]),
                                  [F.col("arrived_at").asc(), F.col("record_id").asc()])
    assert got == sorted(map(tuple, want.collect()), key=str)


def test_replayed_batch_writes_once(spark, tmp_path):
    out = BatchTables(spark, str(tmp_path / "out"))
    batch = tables.volume_records(spark, odd()).limit(50)
    writer = loads.records_batch_writer(out)
    writer(batch, 0)
    first = out.read("books", schema.BOOKS).count()
    writer(batch, 0)
    assert out.read("books", schema.BOOKS).count() == first


def test_hourly_counts_and_late_rows_cover_all_first_deliveries(spark, tmp_path):
    root = str(tmp_path / "hourly")
    out = hourly.run_hourly(spark, odd(), root)
    distinct = tables.volume_records(spark, odd()).select("record_id").distinct().count()

    def covered(tables_out):
        late = tables_out.read("late", hourly.LATE_SCHEMA)
        on_time = tables_out.read("progress", hourly.PROGRESS_SCHEMA).agg(F.sum("on_time")).first()[0]
        assert late.select("record_id").distinct().count() == late.count()
        return late.count() + on_time
    assert covered(out) == distinct
    again = hourly.run_hourly(spark, odd(), root)
    assert covered(again) == distinct


def test_hourly_counts_across_batches_and_restarts(spark, tmp_path):
    from oracle import assert_same, duck
    from shelfwise.operators.sql import reference_sql
    from shelfwise.streaming.hourly import COUNTS_SCHEMA, LATE_SCHEMA, hourly_batch_writer
    staged = str(tmp_path / "staged")
    _split_landing(spark, staged, 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    out = BatchTables(spark, str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")
    for i, f in enumerate(_files(staged)):
        os.link(f, landing / f"records-{i}.parquet")
        source = hourly.first_deliveries(loads.landing_stream(spark, str(landing), schema.VOLUME_RECORDS))
        q = source.writeStream.foreachBatch(hourly_batch_writer(out)).option("checkpointLocation", ckpt) \
            .trigger(availableNow=True).start()
        q.awaitTermination()
    counts = out.read("counts", COUNTS_SCHEMA).groupBy("keyword", "window_start").agg(F.sum("records").alias("records"))
    con = duck(odd())
    assert_same(counts, con, reference_sql("stream_keyword_hourly_counts"))
    assert_same(out.read("late", LATE_SCHEMA), con, reference_sql("stream_late_records"))


def test_pages_stream_restart_equals_reference(spark, tmp_path):
    from oracle import assert_same, duck
    from shelfwise.operators.sql import reference_sql
    staged = str(tmp_path / "staged")
    _split_landing(spark, staged, 3, "fetch_pages", "fetched_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    out = BatchTables(spark, str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")
    for i, f in enumerate(_files(staged)):
        os.link(f, landing / f"pages-{i}.parquet")
        q = loads.start_load(spark, str(landing), schema.FETCH_PAGES, loads.pages_batch_writer(out), ckpt)
        q.awaitTermination()
    assert_same(out.read("books", schema.BOOKS), duck(odd()), reference_sql("stream_books_from_pages"))
