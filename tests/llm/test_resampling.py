"""Importance resampling against a direct computation over made-up documents."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from shelfwise.llm.resampling import RunTable, resample


def features(text: str | None) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [" ".join(pair) for pair in zip(words, words[1:])]


def expected(docs: list[tuple[int, str | None]], target: list[str | None], percent: int) -> dict[int, tuple]:
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for text in texts for f in features(text)[1])

    raw, wanted = count(t for _, t in docs), count(target)
    n_raw, n_wanted = raw.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_raw / ((raw[b] + 1) * n_wanted)))
                 for b in (zlib.crc32(f.encode()) % 10_000 for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    drawn = {i: place + 1 for place, i in enumerate(able[:percent * len(able) // 100])}
    return {i: (*row, drawn.get(i)) for i, row in rows.items()}


def test_matches_direct_computation(spark, docs, texts):
    draws = np.random.default_rng(2)
    made_up = [(100 + i, " ".join(f"w{n}" for n in draws.zipf(1.5, int(draws.integers(1, 90))) % 500)) for i in range(300)]
    target = ["word1 word2 word3, W7 w8", None, "w1 w2 w3 w4 " * 30]
    rows = [*((i, texts[i]) for i in texts), *made_up, (900, "Tie-break_me 5G é".replace(" ", "\x00") * 7)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows[len(texts):], "doc_id long, text string"))
    found = resample(both, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows, target, 30)


def test_ties_repeated_rows_and_empty_tables(spark, docs):
    same = spark.createDataFrame([(5, "a " * 30)] * 4, "doc_id long, text string")
    assert sorted(r["rank"] or 9 for r in resample(same, docs, percent=50).collect()) == [1, 2, 9, 9]
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), percent=100).where("rank is not null").count() == 5


def test_long_text_gives_the_weight_of_its_parts(spark):
    # Some megabytes; all runs fall into few buckets whose gains are known to be equal.
    text = "same word " * 400_000
    rows = spark.createDataFrame([(1, text), (2, "same word same")], "doc_id long, text string")
    one, two = sorted(resample(rows, rows).collect())
    assert (one.n_words, one.n_features) == (800_000, 1_599_999) and one.weight == two.weight == 0


def test_runs_with_equal_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(RunTable, "key", staticmethod(lambda run: 7))
    text = b"alpha beta alpha gamma-longer-than-eight gamma-longer-than-eighT"
    edges = [(0, 5), (6, 10), (11, 16), (17, 40), (41, 64)]
    starts, ends = np.array(edges).T
    table = RunTable([text[a:b] for a, b in edges], text, starts, ends, 1000)
    assert table.slots[0] == table.slots[2] and len(set(table.slots.tolist())) == 4
    assert [table.count[s] for s in table.slots] == [2, 1, 2, 1, 1]
    assert [table.bucket[s] for s in table.slots] == [zlib.crc32(text[a:b]) % 1000 for a, b in edges]
