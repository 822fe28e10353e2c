"""Hourly keyword counts over arriving volume records, with late rows set aside.

Lateness follows arrival order: a row's watermark is the largest
``fetched_at`` among rows that arrived strictly earlier (in this or any
earlier micro-batch), minus two hours.  A row whose clock hour of
``fetched_at`` ends at or before its watermark is late and goes to the
late-records output instead of the counts.  Only the first delivery of a
record_id counts.

Record ids already seen live in the streaming state store (stateful
deduplication upstream of ``foreachBatch``); the largest ``fetched_at`` so
far is kept in an exactly-once batch table.  A restart after a stop
therefore neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import schema
from shelfwise.functions.clock import utc_hour_start
from shelfwise.functions.text import is_blank, normalize_keyword
from shelfwise.session import checkpoint_root, scratch_path
from shelfwise.sources.tables import table_path
from shelfwise.streaming.batches import BatchTables
from shelfwise.streaming.loads import MAX_FILES_PER_TRIGGER, landing_stream

DELAY = "INTERVAL 2 HOURS"
COUNTS_SCHEMA = "keyword string, window_start timestamp, records bigint"
LATE_SCHEMA = ("record_id bigint, search_key string, fetched_at timestamp, "
               "arrived_at timestamp, watermark timestamp")
PROGRESS_SCHEMA = "max_fetched timestamp, on_time bigint"


def max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``order`` is
    strictly smaller.

    Rows sharing an ``order`` instant share the answer, so the scan runs on
    one row per distinct instant (a map-side-combined aggregate): those
    rows are range-partitioned, a running maximum runs inside each
    partition, and the maxima of all earlier partitions (one row per
    partition, broadcast) are folded in.  The answers join back on the
    instant, so many rows at one instant never land in one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_o", F.unix_micros(F.col(order)))
    instants = keyed.groupBy("_o").agg(F.max(value).alias("_m"))
    ranged = instants.repartitionByRange(n, "_o") \
        .withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    inside = F.max("_m").over(Window.partitionBy("_p").orderBy("_o")
                              .rowsBetween(Window.unboundedPreceding, -1))
    per_part = ranged.groupBy("_p").agg(F.max("_m").alias("_pm"))
    earlier = per_part.select("_p", F.max("_pm").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    answers = ranged.withColumn("_inside", inside).join(F.broadcast(earlier), "_p") \
        .select("_o", F.greatest("_inside", "_prior").alias(out))
    return keyed.join(answers, "_o").drop("_o")


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The first delivery of every record_id, kept by Structured Streaming's
    stateful deduplication: seen ids live in the checkpointed state store,
    so each micro-batch only looks up its own keys."""
    return stream.select("record_id", "search_key", "fetched_at", "arrived_at").dropDuplicates(["record_id"])


def hourly_batch_writer(out: BatchTables):
    """foreachBatch function over first deliveries (see ``first_deliveries``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        carried = out.read("progress", PROGRESS_SCHEMA, before=batch_id).agg(F.max("max_fetched")).first()[0]
        rows = max_before(rows, "arrived_at", "fetched_at", "_before")
        if carried is not None:
            rows = rows.withColumn("_before", F.greatest("_before", F.lit(carried)))
        rows = rows.withColumn("watermark", F.col("_before") - F.expr(DELAY)) \
            .withColumn("window_start", utc_hour_start("fetched_at"))
        late = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark"), F.lit(False))
        rows = rows.withColumn("_late", late).checkpoint(eager=True)
        out.write("late", batch_id, rows.where("_late").select(
            "record_id", "search_key", "fetched_at", "arrived_at", "watermark"))
        counted = rows.where(~F.col("_late") & ~is_blank("search_key"))
        out.write("counts", batch_id, counted.groupBy(
            normalize_keyword("search_key").alias("keyword"), "window_start")
            .agg(F.count(F.lit(1)).alias("records")))
        out.write("progress", batch_id, rows.agg(F.max("fetched_at").alias("max_fetched"),
                                                 F.count_if(~F.col("_late")).alias("on_time")))
    return write


def run_hourly(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> BatchTables:
    root = output_root or scratch_path(spark, "hourly")
    out = BatchTables(spark, f"{root}/tables")
    source = landing_stream(spark, table_path(tables_dir, "volume_records"), schema.VOLUME_RECORDS,
                            MAX_FILES_PER_TRIGGER)
    query = first_deliveries(source).writeStream.foreachBatch(hourly_batch_writer(out)) \
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return out


def stream_keyword_hourly_counts(spark: SparkSession, tables_dir: str,
                                 output_root: str | None = None) -> DataFrame:
    """Records per keyword and fetch hour, late rows excluded."""
    out = run_hourly(spark, tables_dir, output_root)
    return out.read("counts", COUNTS_SCHEMA).groupBy("keyword", "window_start") \
        .agg(F.sum("records").alias("records"))


def stream_late_records(spark: SparkSession, tables_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """Records that arrived too late for the hourly counts."""
    return run_hourly(spark, tables_dir, output_root).read("late", LATE_SCHEMA)
