"""The trie of conversations against all beginnings, listed one by one."""

import hashlib
from collections import defaultdict

import numpy as np

from shelfwise.llm.prefix_trie import ROOT, ZFastTrie, conversation_trie, two_fattest


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = sum(not any(len(o) > len(b) and o[:len(b)] == b for o in below) for b in below)
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(other) == len(node) + 1 for other in below), leaves,
            sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_matches_all_beginnings(spark):
    # Made-up turns; few different ones, so that many conversations begin alike.
    draws = np.random.default_rng(4)
    turns = {c: [("user" if d % 2 else "", "é" * int(draws.integers(0, 3))) for d in range(draws.integers(0, 9))] for c in range(300)}
    turns[7] = turns[8] = [("user", "x")] * 40
    rows = [(c, d or None, role or None, text or None, "x") for c, said in turns.items() for d, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    everyone = spark.createDataFrame([(c,) for c in turns] * 2, "conv_id long")
    found = conversation_trie(table, everyone).collect()
    assert sorted(map(tuple, found), key=str) == expected(turns)


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
    long_text = "ab " * 1_000_000
    rows = spark.createDataFrame([(1, 0, "user", long_text), (1, 0, "user", long_text), (2, 0, "user", long_text), (None, 0, "user", "a")], schema)
    found = sorted(conversation_trie(rows).collect(), key=lambda r: r.depth)
    assert [(r.conv_id, r.n_convs, r.saved_tokens) for r in found] == [(1, 2, 3_000_000), (1, 2, 3_000_000), (1, 1, 0)]


def test_two_fattest():
    for high in range(1, 40):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_exit_nodes():
    """Every path leaves the trie at the node that a walk from the root finds."""
    draws, trie = np.random.default_rng(6), ZFastTrie()
    for conv_id in range(500):
        symbols = draws.integers(0, 2, draws.integers(0, 20)).astype(np.uint8).tobytes()
        path = [ROOT, *(symbols[:d] for d in range(1, len(symbols) + 1))]
        node, found = trie.root, trie.exit_node(path)
        while len(path) - 1 > node.depth and path[node.depth] == node.path[node.depth] and path[node.depth + 1] in node.children:
            node = node.children[path[node.depth + 1]]
        assert found is node
        trie.insert(path, [0] * len(path), conv_id)
