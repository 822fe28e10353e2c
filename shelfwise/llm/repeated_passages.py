"""Removing long passages that occur more than once in a corpus.

A suffix array of the whole corpus would need one round over all texts for each
byte of the longest text.  Only substrings of one fixed length matter here, so
the corpus is first cut where equal substrings must agree:

1. The anchor of a window of ``LENGTH`` bytes is the place of its smallest
   k-gram hash.  Equal windows have the same anchor at the same distance.  The
   windows around one anchor form a segment.
2. Segments with an anchor that occurs once hold no repeat.  Where all segments of
   an anchor are equal, all their windows repeat.
3. The other segments, one of each kind, are aligned at their anchors, and the
   column-wise suffix order of the collection shows which windows repeat.  An
   anchor with very many kinds of segments would fill a task; there the windows
   are counted by their fingerprints across tasks, which gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.collection_order import repeated_windows
from shelfwise.llm.id_filter import possibly_among
from shelfwise.llm.storage import stored
from shelfwise.llm.text_hashes import SubstringHashes

LENGTH = 200
GRAM = 64
_GRAMS = LENGTH - GRAM + 1  # k-grams in a window
_PLACE_BITS = np.uint64(28)
_KEY = ["doc_id", "text_key"]
_SLICE = 1 << 21
_SEGMENT = "anchor long, kind long, at long, first long, last long"


def segments(text: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of a text: hash of the anchor (anchor) and of the whole
    segment (kind), place of the anchor (at), and the range of window starts
    (first, last).  A text shorter than a window has none."""
    if len(text) < LENGTH:
        return {name: np.empty(0, np.int64) for name in ("anchor", "kind", "at", "first", "last")}
    hashes = SubstringHashes(text)
    grams = hashes.windows(GRAM)
    grams = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    # Sliding minimum: the rest of one block and the beginning of the next.
    padded = np.pad(grams, (0, -len(grams) % _GRAMS), constant_values=np.iinfo(np.uint64).max).reshape(-1, _GRAMS)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(text) - LENGTH + 1
    smallest = np.minimum(backward[:n], forward[_GRAMS - 1:_GRAMS - 1 + n])
    at = (smallest & (np.uint64(1) << _PLACE_BITS) - np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], n) - 1
    at = at[first]
    return {"anchor": hashes.between(at, at + GRAM).view(np.int64),
            "kind": hashes.between(first, last + LENGTH).view(np.int64), "at": at, "first": first, "last": last}


def _sliced_segments(text: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of a text of any length.  Those at the end of a slice of window
    starts are cut in two, which changes no window."""
    found = []
    for at in range(0, max(1, len(text) - LENGTH + 1), _SLICE):
        part = segments(text[at:at + _SLICE + LENGTH - 1])
        found.append({name: values + at if name in ("at", "first", "last") else values for name, values in part.items()})
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def _all_segments(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part, found = batch.slice(start, 200), []
                for text in part["text"].cast(pa.binary()):
                    found.append(_sliced_segments(np.frombuffer(text.as_py() or b"", np.uint8)))
                rows = np.repeat(np.arange(len(found)), [len(s["at"]) for s in found])
                columns = {name: np.concatenate([s[name] for s in found]) for name in found[0]}
                yield pa.RecordBatch.from_pydict({**{name: part[name].take(pa.array(rows)) for name in _KEY}, **columns})

    return texts.mapInArrow(cut, f"doc_id long, text_key long, {_SEGMENT}")


def _segment_texts(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes of each segment; a document's segments share one read of it."""
    listed = chosen.groupBy(*_KEY).agg(F.collect_list(
        F.struct("anchor", "kind", "at", "first", "last", "busy")).alias("segments"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{**s, "bytes": text[s["first"]:s["last"] + LENGTH], "left": s["at"] - s["first"]}
                    for text, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["segments"].to_pylist())
                    for s in found]
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist([{name: r[name] for name in ("anchor", "kind", "busy", "left", "bytes")}
                                                  for r in rows[at:at + 10_000]])

    one_each = texts.dropDuplicates(_KEY)
    return one_each.join(listed, _KEY).select("text", "segments") \
        .mapInArrow(read, "anchor long, kind long, busy boolean, left long, bytes binary")


def _runs(flags: np.ndarray) -> list[list[int]]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return [[int(a), int(b) - 1] for a, b in zip(edges[::2], edges[1::2])]


def _repeats_by_order(kinds: DataFrame, per_task: int = 20_000) -> DataFrame:
    """(anchor, kind, low, high): the first and last window start in each segment
    that repeats, found by the column-wise suffix order of the segments of many
    anchors at a time.  All starts of a segment lie within one window's length, so
    the bytes between are covered too."""
    tasks = max(1, -(-kinds.count() // per_task))
    width = _GRAMS - 1 + LENGTH

    def order(frame: pd.DataFrame) -> pd.DataFrame:
        columns, inside = np.zeros((width, len(frame)), np.uint8), np.zeros((width, len(frame)), bool)
        for i, (left, text) in enumerate(zip(frame["left"], frame["bytes"])):
            begin = _GRAMS - 1 - left
            columns[begin:begin + len(text), i] = np.frombuffer(text, np.uint8)
            inside[begin:begin + len(text), i] = True
        found = repeated_windows(columns, inside, LENGTH)
        # Columns before a segment's first start hold nothing, so nothing repeats there.
        repeats = found[:_GRAMS]
        low = repeats.argmax(axis=0) + frame["left"].to_numpy() - _GRAMS + 1
        high = frame["left"].to_numpy() - repeats[::-1].argmax(axis=0)
        return pd.DataFrame({"anchor": frame["anchor"], "kind": frame["kind"], "low": low, "high": high})[repeats.any(axis=0)]

    return kinds.withColumn("_task", F.pmod(F.xxhash64("anchor"), F.lit(tasks))).groupBy("_task") \
        .applyInPandas(order, "anchor long, kind long, low long, high long")


def _repeats_by_count(kinds: DataFrame) -> DataFrame:
    """The same for anchors with very many kinds: the windows of an anchor are
    counted by their fingerprints, which Spark sums before it shuffles."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                prints = [SubstringHashes(np.frombuffer(t, np.uint8)).windows(LENGTH).view(np.int64)
                          for t in part["bytes"].to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(prints)), list(map(len, prints))))
                yield pa.RecordBatch.from_pydict({
                    "anchor": part["anchor"].take(rows), "kind": part["kind"].take(rows),
                    "start": np.concatenate([np.arange(len(p)) for p in prints]), "print": np.concatenate(prints)})

    windows = stored(kinds.mapInArrow(fingerprint, "anchor long, kind long, start long, print long"), "window-prints")
    often = stored(windows.groupBy("anchor", "print").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n"), "repeated-prints")
    return windows.join(often, ["anchor", "print"]).groupBy("anchor", "kind").agg(
        F.min("start").alias("low"), F.max("start").alias("high"))


def remove_repeats(docs: DataFrame, busy_anchor: int = 2000) -> DataFrame:
    """Take out every byte that is covered by a string of ``LENGTH`` bytes which
    also starts anywhere else, in the same text or another.

    ``docs`` has doc_id and text.  Returns its columns with ``text_bytes`` (the
    remaining UTF-8 bytes; a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes).  Repeats are judged on
    the input, so all their copies go, and overlapping copies count.  A null text
    is empty.  Repeated rows are texts of their own and so repeat each other.
    Anchors with over ``busy_anchor`` kinds of segments are settled by counting."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"))
    found = stored(_all_segments(texts.select(*_KEY, "text")), "segments")
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("_n"), (F.min("kind") != F.max("kind")).alias("differ"))
                     .where("_n > 1").drop("_n"), "repeated-anchors")
    shared = stored(found.join(anchors, "anchor"), "shared-segments")
    differing = shared.where("differ")
    kinds = stored(differing.groupBy("anchor", "kind").agg(
        F.count("*").alias("n"), F.min(F.struct(*_KEY, "at", "first", "last")).alias("one")), "segment-kinds")
    busy = kinds.groupBy("anchor").agg((F.count("*") > busy_anchor).alias("busy"))
    chosen = kinds.join(stored(busy, "busy-anchors"), "anchor").select("anchor", "kind", "busy", "one.*")
    contents = stored(_segment_texts(chosen, texts), "segment-texts")
    repeats = stored(_repeats_by_order(contents.where("not busy")).unionByName(_repeats_by_count(contents.where("busy"))),
                     "repeated-windows")
    # Stored, so that Spark can deal a very common passage over several tasks.
    partial = stored(kinds.where("n = 1").select("anchor", "kind").join(repeats, ["anchor", "kind"]), "partial-repeats")
    cut = differing.join(partial, ["anchor", "kind"]).select(
        *_KEY, (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last"))
    whole = shared.where("not differ").select(*_KEY, "first", "last").unionByName(
        differing.join(kinds.where("n > 1").select("anchor", "kind"), ["anchor", "kind"]).select(*_KEY, "first", "last"))
    spans = stored(whole.unionByName(cut).groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last")).alias("_spans")), "spans")

    rows = docs.drop("text_bytes", "n_bytes", "n_removed", "n_spans")
    kept = [c for c in rows.columns if c not in ("text_key", "_spans")]
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    possibly = F.coalesce(possibly_among(spans.select("doc_id")), F.lit(False))
    # Other texts stay whole and where they are.  A second Python step would give
    # their tasks two workers each, which an executor has to hold from then on.
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    whole_texts = rows.where(~possibly).select(
        *kept, content.alias("text_bytes"), F.octet_length(content).cast("long").alias("n_bytes"),
        *(F.lit(0).cast("long").alias(c) for c in ("n_removed", "n_spans")))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining, sizes, removed, runs_of = [], [], [], []
            for text, places in zip(batch["text"].cast(pa.binary()), batch["_spans"]):
                text, steps = np.frombuffer(text.as_py() or b"", np.uint8), None
                gone = np.zeros(len(text), bool)
                if places.is_valid:
                    fields = places.values
                    steps = np.zeros(len(text) + 1, np.int32)
                    np.add.at(steps, fields.field("first").to_numpy(), 1)
                    np.add.at(steps, fields.field("last").to_numpy() + LENGTH, -1)
                    gone = np.cumsum(steps[:-1]) > 0
                remaining.append(text[~gone].tobytes())
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                runs_of.append(len(_runs(gone)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(remaining, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs_of))],
                [*kept, "text_bytes", "n_bytes", "n_removed", "n_spans"])

    return rows.where(possibly).join(spans, _KEY, "left").select(*kept, "_spans") \
        .mapInArrow(take_out, whole_texts.schema).unionByName(whole_texts)
