"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  A histogram of the
piece lengths is the demand of a cutting-stock problem, and its patterns say
which lengths share a sequence.  Pieces take the places of their length class
in rank order, so the assignment is a join with a table as small as the plan.
Token ids stay out of the ranking and are shuffled once, to join their places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfwise.llm.cutting_stock import cutting_stock
from shelfwise.llm.storage import stored
from shelfwise.llm.tokens import encoder_for_tasks


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text; other columns are
    ignored), append ``end_id``, and cut the ids at multiples of ``capacity``:
    doc_id, start (ids of the document before the piece), length, doc_tokens
    and ids (little-endian unsigned 32-bit integers).  A null or empty text is
    its end id alone."""
    width, task_encoder = 4 * capacity, encoder_for_tasks(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = task_encoder(), np.uint32(end_id).tobytes()
        # Some hundred texts at a time, so that few ids are in memory at once.
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, max(1, batch.num_rows), 500)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                rows += [(doc_id, at // 4, len(ids[at:at + width]) // 4, len(ids) // 4, ids[at:at + width])
                         for at in range(0, len(ids), width)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary()))] if rows
                else [pa.array([], t) for t in (*[pa.int64()] * 4, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, start long, length long, doc_tokens long, ids binary")


def _unit(histogram: dict[int, int]) -> int:
    """Lengths are rounded up to this power of two, 1% to 2% of a mean piece."""
    mean = sum(n * k for n, k in histogram.items()) / max(1, sum(histogram.values()))
    return 1 << min(4, max(0, int(mean / 50).bit_length() - 1))


def _places(histogram: dict[int, int], capacity: int) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """The unit, and runs of places: (class, first rank, last rank, first
    sequence, pieces of the class in each of these sequences)."""
    unit = math.gcd(_unit(histogram), capacity)
    demand: dict[int, int] = {}
    for length, n in histogram.items():
        demand[-(-length // unit)] = demand.get(-(-length // unit), 0) + n
    taken, runs, sequence = dict.fromkeys(demand, 0), [], 0
    for pattern, times in cutting_stock(demand, capacity // unit):
        for size, n in pattern.items():
            runs.append((size, taken[size], taken[size] + n * times - 1, sequence, n))
            taken[size] += n * times
        sequence += times
    return unit, runs


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece (doc_id, start, length of 1 to ``capacity``, any other
    columns) its ``sequence_id`` and ``offset``.  Sequences have no gaps and at
    most ``capacity`` tokens.  Equal lengths rank by doc_id and start.  No
    pieces: no rows."""
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    numbered = stored(kept.withColumn("_part", F.spark_partition_id())
                      .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # Token ids, texts and the like are far larger than what places a piece.
    large = [field.name for field in kept.schema
             if field.name not in ("doc_id", "start", "length") and not isinstance(field.dataType, NumericType)]
    # At most ``capacity`` rows, whatever the number of pieces.
    histogram = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    unit, runs = _places(histogram, capacity)
    classed = numbered.drop(*large).withColumn("_class", F.ceil(F.col("length") / unit))
    # Rank within the part first, then add the class's pieces in earlier parts:
    # no task holds a whole class.
    sums = classed.groupBy("_class", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_class", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_class", "_part").orderBy("doc_id", "start", "_row")
    ranked = classed.join(before, ["_class", "_part"]) \
        .withColumn("_rank", F.col("_before") + F.row_number().over(inside) - 1)
    # The runs are bounded by the patterns of the plan, a few per length class.
    places = F.broadcast(spark.createDataFrame(
        runs, "_size long, _first long, _last long, _sequence long, _each long"))
    placed = ranked.join(places, (F.col("_class") == F.col("_size")) & F.col("_rank").between(
        F.col("_first"), F.col("_last"))).withColumn(
            "sequence_id", F.col("_sequence") + F.floor((F.col("_rank") - F.col("_first")) / F.col("_each")))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_rank") \
        .rowsBetween(Window.unboundedPreceding, -1)
    packed = placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    if large:
        packed = packed.join(numbered.select("_row", *large), "_row")
    return packed.select(*kept.columns, "sequence_id", "offset")
