"""Near duplicates by SimHash fingerprints.

1. Every text gets a fingerprint of 64 bits: a bit is set if it is set in over
   half the hashes of the text's word shingles.
2. Fingerprints that differ in three bits differ in three bytes at most, so they
   share at least five of their eight positional bytes.  The inverted index lists
   fingerprints under the bytes at four positions.  Of all choices of four
   positions it uses 14 that hold every pair together at least once.
3. In each list, the positional bytes that two fingerprints share are tallied.
   Pairs with five or more are verified bit by bit.  A list yields a link for each
   member at most, to the smallest document of its group in that list.
4. A list that is too long for one task is settled without looking at pairs: two
   fingerprints three bits apart meet at one that is a bit from the first and two
   bits from the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.storage import stored
from shelfwise.llm.text_hashes import word_slices
from shelfwise.operators.graph import connected_components

WORDS_PER_SHINGLE = 3
SEED = 42
MOST_BITS = 3
LEAST_SHARED_BYTES = 8 - MOST_BITS
#: Sets of four byte positions, so chosen that any five positions contain one of them.
POSITIONS = [four for four in combinations(range(8), 4) if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]


def fingerprint(text: bytes, words: int = WORDS_PER_SHINGLE) -> int:
    """The fingerprint of a UTF-8 text.  A-Z count as lower case and words end at
    ASCII white space.  A text with fewer words is one shingle; without words the
    fingerprint is zero."""
    ones, n = np.zeros(64, np.int64), 0
    for part in word_slices(text.lower(), words - 1):
        joined = map(b" ".join, zip(*(part[i:] for i in range(min(words, len(part))))))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py() or b"") for text in batch["text"].cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, fingerprint long")


def linked(prints: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (member, smallest member) that join the fingerprints of one list
    wherever chains of near ones do; ``firsts`` names them."""
    left = np.argsort(firsts)
    while len(left) > 1:
        hub, left = left[0], left[1:]
        reached = [hub]
        while reached and len(left):
            differing = prints[left] ^ prints[reached.pop()]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            likely = np.flatnonzero(shared >= LEAST_SHARED_BYTES)
            near = likely[np.bitwise_count(differing[likely]) <= MOST_BITS]
            reached += left[near].tolist()
            yield from ((int(firsts[i]), int(firsts[hub])) for i in left[near])
            left = np.delete(left, near)


def _links_in_lists(entries: DataFrame, per_task: int = 100_000) -> DataFrame:
    """(src, dst) from ``entries`` (list, shared, fingerprint, first), many short
    lists in a task at a time."""
    tasks = max(1, -(-entries.count() // per_task))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["list", "shared"])
        prints, firsts = frame["fingerprint"].to_numpy().view(np.uint64), frame["first"].to_numpy()
        new = (np.diff(frame["list"], prepend=-1) != 0) | (np.diff(frame["shared"], prepend=0) != 0)
        edges = np.append(np.flatnonzero(new), len(frame))
        links = {link for a, b in zip(edges, edges[1:]) for link in linked(prints[a:b], firsts[a:b])}
        return pd.DataFrame(sorted(links), columns=["src", "dst"], dtype=np.int64)

    return entries.withColumn("_task", F.pmod(F.xxhash64("list", "shared"), F.lit(tasks))) \
        .groupBy("_task").applyInPandas(link, "src long, dst long")


def _links_by_meeting(members: DataFrame) -> DataFrame:
    """(src, dst) that join ``members`` (fingerprint, first) wherever chains of
    near ones do.  Each visits all fingerprints up to two bits away.  Those that
    visit one place, and of which one is no more than a bit away, are near it."""
    singles = [1 << i for i in range(64)]
    close = np.array([0, *singles], np.uint64)
    further = np.array([a | b for a, b in combinations(singles, 2)], np.uint64)

    def visits(steps: np.ndarray) -> DataFrame:
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    places = part["fingerprint"].to_numpy().view(np.uint64)[:, None] ^ steps
                    yield pa.RecordBatch.from_arrays([pa.array(places.ravel().view(np.int64)), pa.array(
                        np.repeat(part["first"].to_numpy(), len(steps)))], ["place", "first"])

        return members.mapInArrow(visit, "place long, first long")

    hubs = stored(visits(close).groupBy("place").agg(F.min("first").alias("hub")), "meeting-places")
    return visits(np.append(close, further)).join(hubs, "place").where("first != hub") \
        .select(F.col("first").alias("src"), F.col("hub").alias("dst")).distinct()


def fingerprint_groups(docs: DataFrame, longest_list: int = 20_000) -> DataFrame:
    """The fingerprint (long) of every document and its component_id: the smallest
    doc_id that chains of fingerprints with at most ``MOST_BITS`` differing bits
    reach.

    ``docs`` has doc_id and text; other columns are ignored.  Null texts and texts
    without words have fingerprint zero and link like any other.  Rows that share a
    doc_id are one document with several texts.  No documents: no rows.  Lists of
    more than ``longest_list`` fingerprints are settled by meeting places."""
    prints = stored(_fingerprints(docs), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "equal-fingerprints")
    masks = [sum(255 << 8 * position for position in four) for four in POSITIONS]
    shared = [F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(
        F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("shared")) for i, mask in enumerate(masks)]
    entries = firsts.select("fingerprint", "first", F.explode(F.array(*shared)).alias("_entry")) \
        .select("_entry.*", "fingerprint", "first")
    lengths = stored(entries.groupBy("list", "shared").agg(F.count("*").alias("_n")).where("_n > 1"), "list-lengths")
    listed = stored(entries.join(lengths, ["list", "shared"]), "listed-fingerprints")
    links = _links_in_lists(listed.where(F.col("_n") <= longest_list).drop("_n"))
    long_lists = listed.where(F.col("_n") > longest_list).select("fingerprint", "first").distinct()
    if not long_lists.isEmpty():
        links = links.unionByName(_links_by_meeting(stored(long_lists, "members-of-long-lists")))
    labels = connected_components(links)
    groups = stored(firsts.join(labels.toDF("first", "component"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
