"""SimHash groups against all pairs of small made-up documents."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfwise.llm.fingerprints import fingerprint, fingerprint_groups
from shelfwise.llm.text_hashes import word_slices


def expected_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    group, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("longest_list", [20_000, 1], ids=["by tally", "by meeting"])
def test_groups_match_all_pairs(spark, docs, texts, longest_list):
    words = [f"w{i}" for i in range(3000)]  # long texts whose fingerprints drift apart word by word
    near = {100 + i: " ".join(words[:-1 - i] + ["x"] * i) for i in range(0, 120, 6)}
    near[90] = near[106]
    everything = docs.select("doc_id", "text").union(spark.createDataFrame(list(near.items()), "doc_id long, text string"))
    prints = {i: expected_fingerprint(text) for i, text in (texts | near).items()}
    rows = fingerprint_groups(everything, longest_list).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    expected = groups(prints)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) > 3 and expected[106] == 90


def test_odd_rows(spark, docs):
    assert fingerprint_groups(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(3, None), (2, " "), (2, " "), (7, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in fingerprint_groups(rows).collect()) == [(2, 2), (2, 2), (3, 2), (7, 7)]


def test_long_texts_are_read_in_slices():
    draws = np.random.default_rng(1).integers(0, 50_000, 600_000)
    text = " ".join(map("v{}".format, draws)).encode()  # some megabytes
    slices = list(word_slices(text, 2))
    assert len(slices) == 6 and slices[0] + [w for part in slices[1:] for w in part[2:]] == text.split()
    assert fingerprint(text) == expected_fingerprint(text.decode())
