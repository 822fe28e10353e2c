"""Near duplicates by MinHash bands, odd sketches and exact confirmation.

1. Every text becomes a set of word shingles, MinHash samples of it, band keys
   of the samples, and an odd sketch: a bitmap that holds the parity of how many
   samples fall on each bit.
2. Texts with equal sets are one class.  Classes that share a band key are
   candidates.  Each links to the smallest class of the bucket, so a bucket
   yields as many pairs as it has members.
3. The number of ones in the XOR of two odd sketches estimates the similarity;
   pairs that are surely below the threshold go.  The others are confirmed on
   the full sets.
4. Connected components group the links.  Buckets that then still hold several
   components have all pairs between these components checked the same way, so
   a link that the smallest class doesn't show is not lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.id_filter import rows_among
from shelfwise.llm.storage import stored
from shelfwise.llm.text_hashes import SubstringHashes, scrambled
from shelfwise.operators.graph import connected_components
from shelfwise.operators.joins import join_totals

WORDS_PER_SHINGLE = 5
ROWS, BANDS = 5, 50
SKETCH_BITS = 512
FINE_SAMPLES = 2048
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def shingles(text: bytes, words: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a UTF-8 text.  A-Z count
    as lower case and words end at ASCII white space.  A text with fewer words
    is one shingle; without words it has none."""
    letters = _LOWER[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    each, n = SubstringHashes(letters).between(starts, ends), max(1, len(starts) - words + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(words, len(starts))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    return np.unique(scrambled(mixed))


class MinHasher:
    """MinHash samples of a set and what is derived from them."""

    def __init__(self, n: int, bits: int, seed: int = 11):
        draws = np.random.default_rng(seed)
        self.bits = bits
        self.masks = draws.integers(0, 1 << 32, (n, 1), dtype=np.uint32)
        self.factors = draws.integers(0, 1 << 32, (n, 1), dtype=np.uint32) | np.uint32(1)
        self.places = np.arange(n, dtype=np.uint64) << np.uint64(32)

    def samples(self, hashes: np.ndarray) -> np.ndarray:
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.masks), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 512):
            part = low[at:at + 512] ^ self.masks
            part *= self.factors
            np.minimum(least, part.min(axis=1), out=least)
        return least

    def bands(self, samples: np.ndarray) -> np.ndarray:
        rows = samples.reshape(BANDS, ROWS).astype(np.uint64)
        keys = np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            keys = scrambled(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
        return keys.view(np.int64)

    def odd_sketch(self, samples: np.ndarray) -> np.ndarray:
        bits = scrambled(self.places | samples) % np.uint64(self.bits)
        return np.packbits((np.bincount(bits.astype(np.int64), minlength=self.bits) & 1).astype(bool)).view(np.int64)


def most_ones(similarity: float, samples: int, bits: int) -> int:
    """The most ones that the XOR of the odd sketches of sets at least this
    similar has: what is expected and five standard errors more, so that the
    filter costs no link."""
    odd = 2 * samples * (1 - similarity)
    expected = bits / 2 * (1 - math.exp(-2 * odd / bits))
    from_samples = 2 * math.exp(-2 * odd / bits) * math.sqrt(samples * similarity * (1 - similarity))
    return math.ceil(expected + 5 * math.hypot(from_samples, math.sqrt(expected / 2)))


def _ones(one: str, other: str, bits: int) -> Column:
    """Ones in the XOR of two sketch columns."""
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(bits // 64)), F.lit(0))


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(ROWS * BANDS, SKETCH_BITS)
        for batch in batches:
            sizes, keys, sketches, bands = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingles(text.as_py() or b"")
                samples = hasher.samples(found)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                sketches.append(hasher.odd_sketch(samples))
                bands.append(hasher.bands(samples))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>")


def _fine_sketches(docs: DataFrame) -> DataFrame:
    """Odd sketches of many more samples, for buckets with many alike texts."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(FINE_SAMPLES, 2 * FINE_SAMPLES)
        for batch in batches:
            fine = [hasher.odd_sketch(hasher.samples(shingles(text.as_py() or b""))) for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fine, pa.list_(pa.int64()))], ["doc_id", "fine"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, fine array<long>")


def _alike_across(members: DataFrame, fine: DataFrame, similarity: float, block: int = 2048) -> DataFrame:
    """Pairs (src, dst) in one bucket but in different components of which the
    fine sketches are close enough.  ``members`` has band, component and doc_id.

    The component with the most members in a bucket hosts it.  Buckets of one
    host are compared together, so a sketch is sent once per host and not once
    per bucket.  Large hosts are compared block by block, and no blocks meet that
    both hold the host's own members."""
    limit = most_ones(similarity, FINE_SAMPLES, 2 * FINE_SAMPLES)
    hosts = members.groupBy("band", "component").agg(F.count("*").alias("_n")) \
        .groupBy("band").agg(F.max(F.struct("_n", "component"))["component"].alias("host"))
    hosted = stored(join_totals(members, hosts, "band").select("host", "component", "doc_id").distinct(), "hosted-members")
    own = F.col("component") == F.col("host")
    sizes = hosted.groupBy("host").agg(F.ceil(F.count_if(own) / block).alias("_own_blocks"),
                                       F.ceil(F.count_if(~own) / block).alias("_other_blocks"))
    turn, all_blocks = F.xxhash64("doc_id"), F.col("_own_blocks") + F.col("_other_blocks")
    visits = hosted.join(sizes, "host") \
        .withColumn("_block", F.when(own, F.pmod(turn, "_own_blocks"))
                    .otherwise(F.col("_own_blocks") + F.pmod(turn, "_other_blocks"))) \
        .where(all_blocks > F.col("_own_blocks")) \
        .withColumn("_met", F.explode(F.sequence(F.when(own, F.col("_own_blocks")).otherwise(0), all_blocks - 1))) \
        .select("host", F.least("_block", "_met").alias("_i"), F.greatest("_block", "_met").alias("_j"), "component", "doc_id")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, component = frame["doc_id"].to_numpy(), frame["component"].to_numpy()
        # Without a view, the bits of a negative number are counted without its sign.
        sketches, others = np.stack(frame["fine"].to_numpy()).view(np.uint64), component != frame["host"].iloc[0]
        found = [np.empty((2, 0), np.int64)]
        for i in np.flatnonzero(others):
            apart = np.flatnonzero((component != component[i]) & (~others | (ids < ids[i])))
            ones = np.bitwise_count(sketches[apart] ^ sketches[i]).sum(axis=1, dtype=np.int32)
            near = ids[apart[ones <= limit]]
            found.append(np.stack([np.maximum(near, ids[i]), np.minimum(near, ids[i])]))
        src, dst = np.concatenate(found, axis=1)
        return pd.DataFrame({"src": src, "dst": dst})

    return visits.join(fine, "doc_id").groupBy("host", "_i", "_j").applyInPandas(compare, "src long, dst long").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """The pairs (src, dst) of which the full shingle sets are alike enough.

    Documents are dealt into blocks of about ``block``.  For each pair of blocks
    one group gets its pairs, and the text of every document in them once, so a
    document with many partners isn't sent along with each of them."""
    pairs = stored(pairs, "candidate-pairs")
    both = pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst")).distinct()
    blocks = max(1, both.count() // block)

    def dealt(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks))

    placed = pairs.select("src", "dst", dealt("src").alias("_i"), dealt("dst").alias("_j"))
    places = placed.select("_i", "_j", F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    texts = places.join(docs.select("doc_id", "text"), "doc_id").toDF("doc_id", "_k", "_l", "text")

    def confirm(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        sets = {doc_id: shingles((text or "").encode()) for doc_id, text in zip(held["doc_id"], held["text"])}
        alike = np.zeros(len(asked), bool)
        for at, (src, dst) in enumerate(zip(asked["src"], asked["dst"])):
            one, two = sorted((sets[src], sets[dst]), key=len)
            if 100 * len(one) >= percent * len(two):
                places = np.searchsorted(two, one)
                common = np.count_nonzero(two[np.minimum(places, len(two) - 1)] == one)
                alike[at] = 100 * common >= percent * (len(one) + len(two) - common)
        return asked.loc[alike, ["src", "dst"]]

    return placed.groupBy("_i", "_j").cogroup(texts.groupBy("_k", "_l")).applyInPandas(confirm, "src long, dst long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least
    ``percent`` of their word-shingle sets: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether that is the document itself).

    ``docs`` has doc_id and text; other columns are ignored.  Null texts and
    texts without words have no shingles and no links.  Rows that share a doc_id
    are one document with several texts.  No documents: no rows.  A pair at the
    threshold shares no band with a probability of about one in a million."""
    alike = percent / 100
    signed = stored(_signatures(docs), "signatures")
    sets = signed.where(F.col("n_shingles") > 0)
    firsts = stored(sets.groupBy("set_key").agg(F.min("doc_id").alias("first")), "equal-sets")
    classes = stored(sets.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
                     .select("doc_id", "sketch", "bands"), "classes")
    buckets = classes.select(F.explode("bands").alias("band"), "doc_id")
    hubs = stored(buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("_n"))
                  .where("_n > 1").drop("_n"), "buckets")
    shared = stored(buckets.join(hubs, "band"), "bucket-members")
    sketches = classes.select("doc_id", "sketch")
    # Only members of shared buckets can have links; later steps read these texts alone.
    candidates = stored(shared.select("doc_id").distinct(), "candidate-ids")
    texts = stored(rows_among(docs.select("doc_id", "text"), candidates), "candidate-texts")

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sketches.toDF("src", "_one"), "src").join(sketches.toDF("dst", "_two"), "dst")
        return both.where(_ones("_one", "_two", SKETCH_BITS) <= most_ones(alike, ROWS * BANDS, SKETCH_BITS)).select("src", "dst")

    stars = likely(shared.where("doc_id != hub").select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct())
    links = stored(_confirmed(stars, texts, percent), "links")
    labels = stored(connected_components(links), "components")

    # Buckets that hold several components: check the pairs between these.
    member = shared.join(labels.toDF("doc_id", "component"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    mixed = stored(member.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
                   .where("_a < _b").select("band"), "mixed-buckets")
    rest = stored(member.where("doc_id != hub").join(mixed, "band").select("band", "doc_id", "component"), "mixed-members")
    fine = stored(_fine_sketches(texts.join(rest.select("doc_id").distinct(), "doc_id", "left_semi")), "fine-sketches")
    across = _alike_across(rest, fine, alike)
    more = stored(_confirmed(across, texts, percent), "more-links")
    if not more.isEmpty():
        joined = more.join(labels.toDF("src", "_a"), "src", "left").join(labels.toDF("dst", "_b"), "dst", "left") \
            .select(F.coalesce("_a", "src").alias("src"), F.coalesce("_b", "dst").alias("dst"))
        merged = connected_components(joined)
        labels = labels.join(merged.toDF("component", "_merged"), "component", "left") \
            .select("node", F.coalesce("_merged", "component").alias("component")) \
            .unionByName(merged).groupBy("node").agg(F.min("component").alias("component"))

    grouped = firsts.join(labels.toDF("first", "_component"), "first", "left") \
        .select("set_key", F.coalesce("_component", "first").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
