"""Ordered per-key scans that stay balanced when one key is huge.

A window partitioned by key sends all rows of a key to one task.  When a
key may hold a third of the data, that task never finishes.  ``bucketize``
splits such hot keys into contiguous time ranges (each about
``rows_per_bucket`` rows when times are spread evenly); scans then run per
(key, bucket) and the few bucket boundaries are stitched back together
with small joins, so results are exactly those of a per-key scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def bucketize(df: DataFrame, key: str, ts: str,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, bool]:
    """Add ``_bucket``: 0 for ordinary keys; for keys holding more than
    ``rows_per_bucket`` rows, a time-range number that never decreases as
    ``ts`` grows.  Also tells whether any key was split, so scans can skip
    stitching bucket edges when none was."""
    checkpoint_root(df.sparkSession)
    micros = F.unix_micros(F.col(ts))
    hot = (df.groupBy(key)
           .agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"), F.max(micros).alias("_hi"))
           .where(F.col("_n") > rows_per_bucket))
    # At most (rows / rows_per_bucket) hot keys, four numbers each: a
    # bounded table, safe to broadcast.
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) * rows_per_bucket / F.col("_n")))
    hot = hot.select(key, "_lo", width.alias("_w")).checkpoint(eager=True)
    if hot.isEmpty():
        return df.withColumn("_bucket", F.lit(0).cast("long")), False
    out = df.join(F.broadcast(hot), key, "left")
    bucket = F.when(F.col("_w").isNull(), F.lit(0)).otherwise(
        F.floor((micros - F.col("_lo")) / F.col("_w")) + 1)
    return out.withColumn("_bucket", bucket.cast("long")).drop("_lo", "_w"), True


def _window(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc() for c in order])


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str,
                  out: str = "_prev", split: bool = True) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in
    ascending ``order`` columns (null for a key's first row).  ``df`` must
    be bucketized."""
    w = _window(key, order)
    if not split:
        return df.withColumn(out, F.lag(value).over(w))
    x = df.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*[F.col(c) for c in order])
    last = (x.where(F.col("_bucket") > 0).groupBy(key, "_bucket")
            .agg(F.max_by(value, order_struct).alias("_last")))
    before = last.select(key, "_bucket", F.lag("_last").over(
        Window.partitionBy(key).orderBy("_bucket")).alias("_carry"))
    x = x.join(before, [key, "_bucket"], "left")
    return x.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))) \
        .drop("_carry", "_first")


def with_running_count(df: DataFrame, key: str, order: Sequence[str], flag: str,
                       out: str = "_running", split: bool = True) -> DataFrame:
    """Add ``out``: how many rows of the key up to and including this one
    (in ascending ``order`` columns) have ``flag`` true (nulls count as
    false).  ``df`` must be bucketized."""
    w = _window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_long = F.coalesce(F.col(flag).cast("long"), F.lit(0))
    x = df.withColumn(out, F.sum(as_long).over(w))
    if not split:
        return x
    totals = (x.where(F.col("_bucket") > 0).groupBy(key, "_bucket")
              .agg(F.sum(as_long).alias("_t")))
    offsets = totals.select(key, "_bucket", F.sum("_t").over(
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    x = x.join(offsets, [key, "_bucket"], "left")
    return x.withColumn(out, F.col(out) + F.coalesce(F.col("_offset"), F.lit(0))).drop("_offset")
