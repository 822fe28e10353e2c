"""UTC buckets are the same whatever the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from shelfwise.functions.clock import utc_day, utc_hour_start


def test_buckets_ignore_session_time_zone(spark):
    ts = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(utc_day("t").alias("d"),
                          F.unix_micros(utc_hour_start("t")).alias("h")).first()
            assert r["d"] == date(2026, 3, 1)
            assert r["h"] == int(datetime(2026, 3, 1, 23, 0, tzinfo=timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
