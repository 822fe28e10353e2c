"""A trie of conversations: which of them begin alike, and how far.

Each task inserts the conversations of a batch into a Z-fast trie, in which only
nodes with several children or an end are kept, each hashed at one depth.  It then
expands the edges into a row for every distinct beginning in the batch.  Spark adds
up equal beginnings of all batches, so a beginning that many conversations share
reaches the shuffle once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

ROOT = b""
_PARTS = "key binary, parent binary, depth long, chars long, n_convs long, conv_id long, ends array<long>"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """A kept node: its depth, and the keys (one per depth) of a path through it."""

    __slots__ = ("parent", "depth", "path", "chars", "children", "ends")

    def __init__(self, parent: _Node | None, depth: int, path: list[bytes], chars: list[int]):
        self.parent, self.depth, self.path, self.chars = parent, depth, path, chars
        self.children: dict[bytes, _Node] = {}
        self.ends: list[int] = []


class ZFastTrie:
    """Paths are lists of keys: entry d stands for the whole beginning of length d,
    so equal entries mean equal beginnings, and entry 0 is ``ROOT``."""

    def __init__(self):
        self.root = _Node(None, 0, [ROOT], [0])
        self._handles: dict[bytes, _Node] = {}

    def _hang(self, node: _Node, parent: _Node) -> None:
        """Put a node below another and hash it at its handle, the two-fattest depth between them."""
        node.parent = parent
        parent.children[node.path[parent.depth + 1]] = node
        self._handles[node.path[two_fattest(parent.depth, node.depth)]] = node

    def exit_node(self, path: list[bytes]) -> _Node:
        """The node at which a path ends or leaves the trie, by fat binary search."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self._handles.get(path[middle])
            if found is None:
                high = middle - 1
            else:
                node, low = found, found.depth
        if node.depth < len(path) - 1 and path[node.depth] == node.path[node.depth]:
            return node.children.get(path[node.depth + 1], node)
        return node

    def insert(self, path: list[bytes], chars: list[int], conv_id: int) -> None:
        node, length = self.exit_node(path), len(path) - 1
        low, high = node.parent.depth if node.parent else 0, min(node.depth, length)
        while low < high:  # the last depth at which the path still agrees with the node's
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        if low < node.depth:  # the path leaves within the edge: split it
            upper = _Node(None, low, node.path, node.chars)
            del self._handles[node.path[two_fattest(node.parent.depth, node.depth)]]
            self._hang(upper, node.parent)
            self._hang(node, upper)
            node = upper
        if length > node.depth:
            leaf = _Node(None, length, path, chars)
            self._hang(leaf, node)
            node = leaf
        node.ends.append(conv_id)

    def expanded(self) -> Iterator[tuple]:
        """A row for every beginning: key, parent's key, depth, characters of its
        last turn, conversations, smallest conv_id, and those that end there."""
        nodes = [self.root]
        for node in nodes:  # grows while it is read: parents before children
            nodes += node.children.values()
        totals: dict[int, tuple[int, int]] = {}
        for node in reversed(nodes):
            below = [totals.pop(id(child)) for child in node.children.values()]
            n, least = len(node.ends) + sum(n for n, _ in below), min([*node.ends, *(conv for _, conv in below)], default=None)
            totals[id(node)] = n, least
            if node is self.root:
                yield ROOT, None, 0, 0, n, least, node.ends
                return
            for depth in range(node.parent.depth + 1, node.depth + 1):
                yield (node.path[depth], node.path[depth - 1], depth, node.chars[depth], n, least,
                       node.ends if depth == node.depth else [])


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Partial counts of every beginning, per batch of conversations."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # From here on 16 bytes stand for a turn, so no text is shuffled.
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    listed = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("_turn")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    whole = conversations.select("conv_id").where("conv_id is not null").distinct().join(listed, "conv_id", "left") \
        .select("conv_id", F.col("_turns.digest").alias("digests"), F.col("_turns.chars").alias("chars"))

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _PARTS.split(", ")]
        schema = pa.schema(zip(names, [pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64())]))
        for batch in batches:
            trie = ZFastTrie()
            for conv_id, digests, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "digests", "chars"))):
                path = [ROOT]
                for digest in digests or []:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
                trie.insert(path, [0, *(chars or [])], conv_id)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
                    zip(*trie.expanded()), schema)], schema=schema)

    return whole.mapInArrow(insert, _PARTS)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) from ``ends`` (key, conv_id).  Many tasks write the ids of
    a node as text; the one that hashes them, which has to be in order, reads long
    pieces of that text and holds one at a time."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[bytes, list[int]] = {}
            for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
                pieces.setdefault(key, []).append(conv_id)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(pieces, pa.binary()), "first": pa.array((ids[0] for ids in pieces.values()), pa.int64()),
                "ids": pa.array((",".join(map(str, ids)) for ids in pieces.values()), pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for new, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if new == key:
                    sha.update(b",")
                else:
                    if key is not None:
                        done.append((key, sha.hexdigest()))
                    key, sha = new, hashlib.sha256()
                sha.update(ids.encode())
            yield rows(done)
        if key is not None:
            yield rows([(key, sha.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                          ["key", "ends_sha256"])

    pieces = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(write, "key binary, first long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(key, n_leaves, saved_tokens) summed over the nodes below each node and the
    node itself.  A round doubles how far down the sums reach: it adds the sums of
    the nodes that lie just beyond, of which each knows its ancestor there."""
    reach, deepest = 1, nodes.agg(F.max("depth")).first()[0] or 0
    sums = nodes.select("key", F.col("parent").alias("above"), "depth", "n_leaves", "saved_tokens")
    while reach <= deepest:
        beyond = sums.where(F.col("depth") >= reach)
        more = beyond.groupBy("above").agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        # Only nodes with an ancestor at twice the distance still look for it.
        further = beyond.where(F.col("depth") >= 2 * reach).select("key", "above").join(
            sums.select(F.col("key").alias("above"), F.col("above").alias("_above")), "above").select("key", "_above")
        sums = stored(
            sums.join(more.withColumnRenamed("above", "key"), "key", "left").join(further, "key", "left")
            .select("key", F.col("_above").alias("above"), "depth",
                    (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens")), "subtree-sums")
        reach *= 2
    return sums.select("key", "n_leaves", "saved_tokens")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one
    included, with what sharing it would save.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, null
    first; those that tie keep an order that only depends on their content.  Null
    roles and texts are empty, repeated rows are turns of their own, and rows without a
    conv_id are left out.  ``conversations`` lists every conv_id if some have no turns.
    Other columns are ignored.  No conversations: no rows.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (null
    for the empty beginning), n_convs, n_children (beginnings one turn longer),
    n_leaves (beginnings from here on that nothing continues), saved_tokens (over all
    beginnings from here on: characters of the last turn for every conversation but
    one) and ends_sha256 (of the ids that end here, ascending, joined by commas)."""
    parts = stored(_beginnings(turns, turns if conversations is None else conversations), "beginnings")
    nodes = stored(parts.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    children = nodes.where(F.col("parent").isNotNull()).groupBy("parent").agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children.withColumnRenamed("parent", "key"), "key", "left").fillna(0, "n_children"), "trie")
    sums = _subtree_sums(counted.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                         .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")))
    digests = _end_digests(parts.select("key", F.explode("ends").alias("conv_id")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(parents, "parent", "left").join(sums, "key").join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
