"""Text operators against brute force over a few made-up documents."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.collection_order import repeated_windows
from shelfwise.llm.cutting_stock import cutting_stock
from shelfwise.llm.language import identify_languages, learn_languages
from shelfwise.llm.license_notices import NOTICES
from shelfwise.llm.licenses import NoticeIndex, find_notices
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack, token_pieces
from shelfwise.llm.piece_counts import PieceCounter, piece_counter
from shelfwise.llm.queries import tokenizer_file
from shelfwise.llm.repeated_passages import remove_repeats
from shelfwise.llm.token_files import encode_to_files


def encoded(name: str, text: str, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end], "<u4")


def test_languages(spark):
    # Made-up sentences in two languages.
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the house and the garden of the king", "en"), ("das haus und der garten von dem koenig", "de")] * 5)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the gardens"), (2, "der koenigin"), (3, None), (4, "123 !"), (5, "日本")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert found[5].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in found.values())
    nothing = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(asked, nothing).collect()} == {"und"}


def test_token_files_round_trip(docs, texts):
    start = 0
    for row in encode_to_files(docs, tokenizer_file("byte_bpe_50k.json")).orderBy("doc_id").collect():
        ids = encoded("byte_bpe_50k.json", texts[row.doc_id], 0)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert encode_to_files(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_packing_keeps_every_token_once(docs, texts):
    rows = pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 2, capacity=512), capacity=512).collect()
    for doc_id, text in texts.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert b"".join(ids for _, ids in pieces) == encoded("word_bpe_49k.json", text, 2).tobytes()
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 512


def test_cutting_stock_meets_demand_with_little_waste():
    draws = np.random.default_rng(3).integers(1, 101, 400)
    demand = {int(s): int(n) for s, n in zip(*np.unique(draws, return_counts=True))}
    placed, bins = Counter(), 0
    for pattern, times in cutting_stock(demand, 100):
        assert sum(size * n for size, n in pattern.items()) <= 100
        placed.update({size: n * times for size, n in pattern.items()})
        bins += times
    # No plan can do with fewer bins than there are sizes over one half.
    assert placed == demand and bins <= 1.05 * max(draws.sum() / 100, (draws > 50).sum()) + 1
    assert cutting_stock({}, 100) == []


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("busy_anchor", [2000, 0], ids=["by order", "by count"])
def test_repeats_match_all_windows(docs, texts, busy_anchor):
    doubled = docs.union(docs.where("doc_id = 9"))  # a repeated row repeats its text
    data = [text.encode() for text in texts.values()] + [texts[9].encode()]
    seen = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    rows = {r.doc_id: r for r in remove_repeats(doubled, busy_anchor).collect()}
    for doc_id, text in texts.items():
        text, gone = text.encode(), set()
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        left = bytes(b for i, b in enumerate(text) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        row = rows[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), runs), doc_id
        assert hashlib.sha256(row.text_bytes).digest() == hashlib.sha256(left).digest()
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_windows_with_zero_bytes():
    draws, length = np.random.default_rng(7), 3
    for _ in range(200):
        columns, inside = draws.integers(0, 2, (8, 6), dtype=np.uint8), np.zeros((8, 6), bool)
        for text, (start, end) in enumerate(np.sort(draws.integers(0, 9, (6, 2)), axis=1)):
            inside[start:end, text] = True
        columns[~inside] = 0
        expected = np.zeros((8, 6), bool)
        for c in range(8 - length + 1):
            window = [columns[c:c + length, t].tobytes() if inside[c:c + length, t].all() else None for t in range(6)]
            expected[c] = [w is not None and window.count(w) > 1 for w in window]
        assert (repeated_windows(columns, inside, length) == expected).all()


def test_mix_stays_near_targets(spark):
    # Made-up documents of 1 to 40 words in four sources, one without a name.
    rows = [(i, " ".join("w" * (1 + i % 40)), (None, "a", "b", "c")[i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for row in mix_sources(docs, [5, 2, 1]).collect():
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(sum(1 + i % 40 for i in range(2000)))
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)
    assert mix_sources(docs.limit(0), [5, 2, 1]).count() == 0


def test_rates_equal_a_direct_solution(spark):
    # Made-up sizes; source b has to grow and the others to shrink.
    sizes = {"a": [1, 5, 40, 300] * 20, "b": [2, 2, 9, 30] * 9, "c": [7] * 30}
    rows = [(f"{s}{i}", " ".join("w" * n), s) for s, found in sizes.items() for i, n in enumerate(found)]
    docs = spark.createDataFrame([(i, text, s) for i, (_, text, s) in enumerate(rows)], "doc_id long, text string, source string") \
        .withColumn("size", F.lit("x")).withColumn("target", F.lit(None).cast("string"))
    found = {}
    for r in mix_sources(docs, [1, 6, 1]).collect():
        found.setdefault(r.source, (r.target, {}))[1][r.size] = r.rate
    for source, (target, rates) in found.items():
        low, high = -64.0, float(np.log(3))
        for _ in range(200):  # bisection on the same equation
            tilt = (low + high) / 2
            words = sum(n * min(3.0, float(np.exp(tilt * n))) for n in sizes[source])
            low, high = (tilt, high) if words < target else (low, tilt)
        assert rates == pytest.approx({n: min(3.0, float(np.exp(low * n))) for n in set(sizes[source])}, rel=1e-3)


def test_mix_of_odd_rows(spark, docs):
    rows = {(r.doc_id, r.source, r.size, r.copies) for r in mix_sources(docs.union(docs), [1]).collect()}
    assert len(rows) == docs.count() and {copies for i, _, size, copies in rows if not size} == {1}


def test_notices_are_found_with_their_spans(spark):
    mit, gpl = NOTICES["MIT"][1], NOTICES["GPL-3.0"][0]
    text = f"Made-up start. {gpl} More words. {mit.replace('free of charge', 'at no charge')} End."
    docs = spark.createDataFrame([(1, text), (2, "the license of the software"), (3, None), (4, "")], "doc_id long, text string")
    found = sorted(find_notices(docs, NOTICES).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.license) for r in found] == [(1, "GPL-3.0"), (1, "MIT")]
    assert text[found[0].start:found[0].end] == gpl.rstrip(".") and 0.9 < found[1].coverage < 1


def test_every_license_text_is_told_from_similar_ones():
    index = NoticeIndex(NOTICES)
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "BSD-3-Clause", "Unlicense"} <= NOTICES.keys()
    for name, texts in NOTICES.items():
        for text in texts:
            found = index.scan(f"A made-up start. {text} A made-up end.", 0.8)
            assert [(m.license, m.coverage) for m in found] == [(name, 1)], text[:80]


def test_long_license_with_a_paragraph_left_out_or_put_in():
    words, index = NOTICES["GPL-2.0"][-1].split(), NoticeIndex(NOTICES)
    for changed in (words[:1000] + words[1100:], words[:1000] + ["invented"] * 100 + words[1000:]):
        text = " ".join(changed)
        found, = index.scan(f"Before. {text} After.", 0.8)
        assert found.license == "GPL-2.0" and found.coverage > 0.95
        assert (found.start, found.end) == (8, 8 + len(text.rstrip(".")))


def test_copies_right_after_each_other_are_all_found():
    notice, index = "Licensed under CC BY 4.0.", NoticeIndex(NOTICES)
    found = index.scan(" ".join([notice] * 3), 0.8)
    assert [(m.license, m.start) for m in found] == [("CC-BY-4.0", i * (len(notice) + 1)) for i in range(3)]


def test_piece_counts_match_greedy_pieces():
    first, later = {"a", "ab", "abc", "b", "un"}, {"c", "d", "cd", "a", "able", "ab", "b"}
    counter = PieceCounter(first, later)

    def greedy(word: str) -> int:
        pieces, vocabulary = 0, first
        while word:
            size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
            if not size:
                return 1
            word, vocabulary, pieces = word[size:], later, pieces + 1
        return pieces

    letters = np.random.default_rng(5).choice(list("abcdlen"), (3000, 6))
    for word in ["unable", "abcd", "x", "abcdx", *("".join(row[:1 + i % 6]) for i, row in enumerate(letters))]:
        assert counter[word] == greedy(word), word


def test_piece_counts_of_words_that_begin_with_the_bare_mark():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    vocabulary = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_byte(i))}
    assert "▁" in vocabulary and "▁2" not in vocabulary

    def greedy(word: str) -> int:
        left, pieces = "▁" + word, 0
        while left:
            size = next((n for n in range(len(left), 0, -1) if left[:n] in vocabulary), 0)
            if not size:
                return 1
            left, pieces = left[size:], pieces + 1
        return pieces

    counter = piece_counter(path)
    assert counter["2024"] == 5
    for word in ["7", "2024", "3rd", "élan", "Été", "über", "Ωmega", "λόγος", "жизнь", "house", "unspellable", "日本", "\U0001F9FF"]:
        assert counter[word] == greedy(word), word


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_plain_call(name):
    from tokenizers import Tokenizer

    from shelfwise.llm.tokens import TextEncoder

    encoder, plain, draws = TextEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name)), np.random.default_rng(8)
    parts = ["hello", " ", "  ", "\n", "\t", "World.", "aİ.", "İ,", "<|endoftext|>", "<|im_end|>", "<s>", "é", "é!", "\xa0", "　",
             "don't", "12,5", "ß?", "日本", "...", "a.", ";", "\r\n", "ŉ.", "\U0001F600"]
    for n in draws.integers(1, 12, 1500):
        text = "".join(draws.choice(parts, n))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_skip_the_whole_tokenizer(name, monkeypatch):
    import tokenizers

    from shelfwise.llm.tokens import TextEncoder

    plain, calls = tokenizers.Tokenizer.from_file(tokenizer_file(name)), []

    class Counting:
        def encode(self, text, **options):
            calls.append(text)
            return plain.encode(text, **options)

        def __getattr__(self, attribute):
            return getattr(plain, attribute)

    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_file": lambda path: Counting()}))
    draws = np.random.default_rng(5)
    # Made-up words, also of letters that are composed, lower-cased to two or joined to marks.
    letters = [*"abcdefghijkABC.,'-1", *"éßİŉΣς日\u1100\u1161\u11a8\u0301\u0323\u0345\u212b\ufb01\u0958", "\U0001F600"]
    words = ["".join(draws.choice(letters, n)) for n in draws.integers(1, 9, 5000)]
    for limit in (300_000, 700):
        encoder = TextEncoder(tokenizer_file(name), cache_limit=limit)
        for at in range(0, 5000, 1000):
            text = " ".join(words[at:at + 500]) + "\n" + " ".join(words[at + 500:at + 1000])
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == plain.encode(text, add_special_tokens=False).ids
    plain_words = " ".join("".join(draws.choice([*"abcdefghijkABC"], 9)) for _ in range(1000))
    calls.clear()
    ids = np.frombuffer(encoder.encode("the " + plain_words), "<u4").tolist()
    assert not calls and ids == plain.encode("the " + plain_words, add_special_tokens=False).ids


def test_a_passage_in_thousands_of_near_copies(spark):
    # Made-up texts: one passage with a word changed at another place in each copy, so
    # that its segments are of very many kinds.
    words = [f"w{i:03d}" for i in range(120)]
    texts = {i: f"{i} " + " ".join(words[:i % 110] + [f"x{i}"] + words[i % 110 + 1:]) for i in range(2500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    by_order, by_count = ({r.doc_id: (r.n_removed, r.n_spans, bytes(r.text_bytes)) for r in remove_repeats(docs, busy).collect()}
                          for busy in (10**6, 100))
    assert by_order == by_count
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for doc_id in range(0, 2500, 97):
        text, gone = texts[doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert by_order[doc_id][0] == len(gone)
        assert by_order[doc_id][2].decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_repeats_across_slices_of_a_long_text(spark):
    from shelfwise.llm.repeated_passages import _SLICE

    draws = np.random.default_rng(9).integers(97, 123, 2 * _SLICE + 5000).astype(np.uint8).tobytes().decode()
    passage = draws[_SLICE - 150:_SLICE + 150]  # lies across the end of a slice
    rows = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(
        [(1, draws), (2, "- " + passage + " -")], "doc_id long, text string")).collect()}
    assert (rows[1].n_removed, rows[1].n_spans, rows[2].n_removed) == (300, 1, 300)
    assert bytes(rows[1].text_bytes).decode() == draws[:_SLICE - 150] + draws[_SLICE + 150:]


def test_texts_without_repeats_take_one_python_step(docs, capsys):
    capsys.readouterr()
    remove_repeats(docs).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Union") < plan.index("MapInArrow")


def test_packing_for_any_capacity(spark):
    pieces = spark.createDataFrame([(i, 0, 500 - i % 2 * 3) for i in range(40)], "doc_id long, start long, length long")
    rows = pack(pieces, capacity=500).collect()
    assert len({r.sequence_id for r in rows}) == 40 and pack(pieces.limit(0)).count() == 0


def test_packing_shuffles_token_ids_once(spark, capsys):
    # Made-up pieces, each of them twice, and some without an id.
    rows = [(i // 2 or None, 0, 100 + i // 2, bytes([i // 2]) * 400) for i in range(60)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, start long, length long, ids binary"), capacity=500)
    capsys.readouterr()
    packed.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\bids#", capsys.readouterr().out)) <= 1
    assert Counter((r.doc_id, r.start, r.length, bytes(r.ids)) for r in packed.collect()) == Counter(rows)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_accented_words_with_punctuation_are_put_together(name):
    from tokenizers import Tokenizer

    from shelfwise.llm.tokens import TextEncoder

    encoder, plain, draws = TextEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name)), np.random.default_rng(4)
    whole, asked = encoder._later.encode, []
    for pieces in (encoder._first, encoder._later):
        pieces.encode = lambda text: asked.append(text) or whole(text)
    # Made-up words.
    marks = ["", ",", "!!", "$$$", ").", "..."]
    words = ["".join(draws.choice([*"abcÀÉßéñüÿªµ"], n)) + draws.choice(marks) for n in draws.integers(1, 9, 3000)]
    ids = np.frombuffer(encoder.encode(" ".join(words)), "<u4").tolist()
    assert ids == plain.encode(" ".join(words), add_special_tokens=False).ids
    assert set(asked) <= set(marks)
