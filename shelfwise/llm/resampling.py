"""Importance resampling: drawing documents that read like a target.

Runs of words, hashed into buckets, are counted over all documents and over a
target corpus.  A bucket's gain is the log ratio of its two smoothed frequencies.
A document weighs the mean gain of its word runs, and the documents with the
highest weights plus Gumbel noise are drawn, which is sampling without replacement
in proportion to the exponentials of the weights.

The word runs of a batch of texts are interned in an open-addressed table of NumPy
arrays.  Each distinct run is hashed to its bucket and counted once, and its slot
then gives every occurrence its gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.storage import stored
from shelfwise.llm.text_hashes import word_slices

BUCKETS = 10_000
LONGEST_RUN = 2
#: Words are runs of digits, letters and characters beyond ASCII; A-Z count as lower case.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORDS_PER_TABLE = 50_000


class RunTable:
    """Word runs interned by open addressing: xxhash64 keys, compared by their
    bytes.  ``slots`` holds the slot of each occurrence; ``bucket`` and ``count``
    have an entry per slot."""

    key = staticmethod(xxh64_intdigest)

    def __init__(self, runs: list[bytes], text: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        """``runs`` are the bytes of ``text`` between ``starts`` and ``ends``."""
        keys = np.fromiter(map(self.key, runs), np.uint64, len(runs))
        self._bytes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), np.uint8), 8)
        self._starts, self._lengths = starts, ends - starts
        size = 1 << (2 * len(keys)).bit_length()
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        owners, waiting = np.full(size, -1), np.arange(len(keys))
        while len(waiting):
            at = self.slots[waiting]
            free = owners[at] < 0
            owners[at[free]] = waiting[free]  # one of those that ask for the slot stays
            other = (keys[owners[at]] != keys[waiting]) | ~self._equal(owners[at], waiting)
            waiting = waiting[other]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(owners >= 0)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = np.fromiter(map(zlib.crc32, map(runs.__getitem__, owners[used].tolist())), np.int64, len(used)) % buckets

    def _equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether occurrences have the same bytes, compared eight at a time."""
        equal, length = self._lengths[some] == self._lengths[others], self._lengths[some]
        for at in range(0, int(length.max(initial=0)), 8):
            open_ = np.flatnonzero(equal & (length > at))
            differing = self._words(some[open_], at) ^ self._words(others[open_], at)
            beyond = 8 * np.maximum(0, at + 8 - length[open_]).astype(np.uint64)
            equal[open_] = differing << beyond == 0
        return equal

    def _words(self, occurrences: np.ndarray, at: int) -> np.ndarray:
        return self._bytes[self._starts[occurrences] + at].view("<u8").ravel()


def _tables(texts: Iterator[bytes], buckets: int) -> Iterator[tuple[np.ndarray, RunTable, np.ndarray]]:
    """For some texts at a time: the place of the text of each word run, the table
    of the runs, and the places of the texts of all words."""
    parts: list[tuple[int, int, list[bytes]]] = []
    held = 0

    def table() -> tuple[np.ndarray, RunTable, np.ndarray]:
        words = list(chain.from_iterable(part for _, _, part in parts))
        sizes = np.array([len(part) for _, _, part in parts])
        part, row = np.repeat(np.arange(len(parts)), sizes), np.repeat([row for row, _, _ in parts], sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        fresh = place >= np.repeat([carried for _, carried, _ in parts], sizes)  # not seen in the slice before
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        runs: list[bytes] = []
        places = []
        for n in range(1, LONGEST_RUN + 1):
            last = np.arange(n - 1, len(words))
            kept = (part[last - n + 1] == part[last]) & fresh[last]
            runs += compress(words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n)))), kept.tolist())
            places.append((starts[last - n + 1][kept], ends[last][kept], row[last][kept]))
        run_starts, run_ends, rows = (np.concatenate(column) for column in zip(*places))
        return rows, RunTable(runs, b" ".join(words), run_starts, run_ends, buckets), row[fresh]

    for row, text in enumerate(texts):
        carried = 0
        for words in word_slices(text.translate(_LETTERS), LONGEST_RUN - 1):
            parts.append((row, carried, words))
            held, carried = held + len(words), min(len(words), LONGEST_RUN - 1)
            if held >= _WORDS_PER_TABLE:
                yield table()
                parts, held = [], 0
    if parts:
        yield table()


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.  Tasks add up theirs
    first, so the driver gets one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, table, _ in _tables((t.as_py() or b"" for t in batch["text"].cast(pa.binary())), buckets):
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log ratio of its frequency in the target to that
    in the raw texts, each count one higher, rounded down."""
    n_raw, n_target = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1.0) * n_raw / ((raw + 1.0) * n_target))).astype(np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            words, runs, sums = np.zeros((3, n), np.int64)
            for rows, table, words_of in _tables((t.as_py() or b"" for t in batch["text"].cast(pa.binary())), len(gains)):
                words += np.bincount(words_of, minlength=n)
                runs += np.bincount(rows, minlength=n)
                # Sums of whole numbers far below 2**53 are exact.
                sums += np.bincount(rows, shared.value[table.bucket][table.slots], n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (words, runs, sums // np.maximum(runs, 1)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """1000 times standard Gumbel noise drawn from a hash of the id, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those
    most like ``target`` first: doc_id, n_words, n_features (word runs), weight,
    score and rank (from 1; null if not drawn) for every document.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.
    Null texts have no words and weight 0.  Ties go to the smaller doc_id, and
    reruns agree.  Rows that share a doc_id are documents of their own with the
    same noise.  Without documents there are no rows; without a target text all
    buckets count as equally frequent there."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(_weights(docs, gains).withColumn("score", F.col("weight") + _noise(seed)), "resampling-scores")
    able = F.col("n_words") >= least_words
    # Scores are whole numbers in a range of some ten thousands, so there are few.
    at = scored.where(able).groupBy("score").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(F.desc("score")))
    everything = F.sum("_n").over(Window.partitionBy())
    places = stored(at.select("score", (upto - F.col("_n")).alias("_before"), F.floor(everything * percent / 100).alias("_drawn"))
                    .where("_before < _drawn"), "drawn-scores")
    placed = scored.join(F.broadcast(places), (scored["score"] == places["score"]) & able, "left").drop(places["score"])
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    drawn = placed.where(F.col("_drawn").isNotNull()).withColumn("_place", place) \
        .withColumn("rank", F.when(F.col("_place") <= F.col("_drawn"), F.col("_place")))
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return drawn.select(columns).unionByName(
        placed.where(F.col("_drawn").isNull()).withColumn("rank", F.lit(None).cast("long")).select(columns))
