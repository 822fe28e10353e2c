"""Finding license notices in texts.

Word n-grams of the notices are fingerprints.  Winnowing keeps the smallest of
every few in a row, and an inverted index leads from a kept fingerprint to its
notice and place.  A text's fingerprints pick candidate places; there the longest
common subsequence of the words measures how much of the notice the text holds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GRAM = 4
WINDOW = 2
BAND = 8
_WORDS = re.compile(r"[^\W_]+")


class Match(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


def _fingerprints(words: np.ndarray) -> np.ndarray:
    """One number per run of ``GRAM`` known words; 0 where a word is unknown."""
    n = len(words) - GRAM + 1
    if n < 1:
        return np.empty(0, np.uint64)
    words = words.astype(np.uint64)
    value, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(GRAM):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
        known &= words[i:i + n] > 0
    value ^= value >> np.uint64(29)
    return np.where(known, value * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1), np.uint64(0))


def _common(notice: list[int], text: list[int]) -> tuple[int, int]:
    """Length of the longest common subsequence, and the place in ``text`` where
    the first of that length ends.  Row by row of the usual table, a number holds
    one bit per word of the text, which is 0 where the length grows."""
    places: dict[int, int] = defaultdict(int)
    for j, word in enumerate(text):
        places[word] |= 1 << j
    everywhere = (1 << len(text)) - 1
    row = everywhere
    for word in notice:
        if word in places:
            matched = row & places[word]
            row = ((row + matched) | (row - matched)) & everywhere
    grows = row ^ everywhere
    return grows.bit_count(), grows.bit_length() - 1


def aligned(notice: np.ndarray, text: np.ndarray, least: float) -> tuple[int, int, int] | None:
    """How many words of the notice ``text`` holds in order, and the first and
    last place of the tightest such match; None for fewer than the share ``least``."""
    if len(text) < least * len(notice):
        return None
    # No alignment matches more words than the two have in common in any order.
    held = np.bincount(text, minlength=int(notice.max()) + 1)[:int(notice.max()) + 1]
    if np.minimum(held, np.bincount(notice))[1:].sum() < least * len(notice):
        return None
    wanted, given = notice.tolist(), text.tolist()
    n, last = _common(wanted, given)
    if n < least * len(wanted):
        return None
    return n, last - _common(wanted[::-1], given[last::-1])[1], last


def _most_frequent(numbers: np.ndarray) -> int:
    values, counts = np.unique(numbers, return_counts=True)
    return int(values[counts.argmax()])


class NoticeIndex:
    """The inverted index of all notices (name -> texts)."""

    def __init__(self, notices: dict[str, list[str]]):
        self.vocabulary: dict[str, int] = {}
        self.notices: list[tuple[str, np.ndarray]] = []
        places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, text in ((name, text) for name, texts in notices.items() for text in texts):
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                              for w in _WORDS.findall(text.lower())], np.int64)
            prints = _fingerprints(words)
            kept = {at + int(prints[at:at + WINDOW].argmin()) for at in range(max(1, len(prints) - WINDOW + 1))}
            for at in kept if len(prints) else ():
                places[int(prints[at])].append((len(self.notices), at))
            self.notices.append((name, words))
        self.places = dict(places)
        # Common phrases of a long text alone don't make it a candidate.
        self.least_pairs = [len(words) // 100 for _, words in self.notices]
        self.keys = np.sort(np.array(list(places), np.uint64))

    @staticmethod
    def _copies(notice: np.ndarray, words: np.ndarray, pairs: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
        """Matches of one notice, given the ``pairs`` of places in the text and in
        the notice that hold the same n-gram.  The shift that most pairs share is
        tried first.  Words of a copy that was found count for no other one."""
        size, words = len(notice), words.copy()
        long = size // 5 > BAND
        while len(pairs):
            shifts = pairs[:, 0] - pairs[:, 1]
            shift = first = last = _most_frequent(shifts)
            close, match = np.abs(shifts - shift) <= max(BAND, size // 5), None
            if np.count_nonzero(close) >= size // 100:
                if long:  # words left out or put in move its two ends apart
                    head, tail = close & (pairs[:, 1] < size // 4), close & (pairs[:, 1] >= size - size // 4)
                    first = _most_frequent(shifts[head]) if head.any() else shift
                    last = _most_frequent(shifts[tail]) if tail.any() else shift
                start = max(0, first - BAND)
                match = aligned(notice, words[start:max(start, last + size + BAND)], least)
            if match is None:
                pairs = pairs[np.abs(shifts - shift) > (size // 10 if long else BAND // 2)]
                continue
            n, begin, end = match[0], start + match[1], start + match[2]
            yield n, begin, end
            words[begin:end + 1] = 0
            pairs = pairs[(pairs[:, 0] < begin) | (pairs[:, 0] > end)]

    def scan(self, text: str, least: float) -> list[Match]:
        """Notices of which ``text`` holds at least the share ``least`` of the
        words.  Of overlapping ones the longest matched text counts, then the
        larger coverage, then the notice that comes first."""
        lowered = text.lower()
        words = np.fromiter(map(self.vocabulary.get, _WORDS.findall(lowered), repeat(0)), np.int64)
        prints = _fingerprints(words)
        hits = np.flatnonzero(prints)
        hits = hits[self.keys[np.searchsorted(self.keys[:-1], prints[hits])] == prints[hits]]
        if not len(hits):
            return []
        near: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at in hits.tolist():
            for notice, place in self.places[int(prints[at])]:
                near[notice].append((at, place))
        found = [(n, n / len(self.notices[notice][1]), -notice, self.notices[notice][0], first, last)
                 for notice, pairs in near.items() if len(pairs) >= self.least_pairs[notice]
                 for n, first, last in self._copies(self.notices[notice][1], words, np.array(pairs), least)]
        if not found:
            return []
        spans = [m.span() for m in _WORDS.finditer(lowered if len(lowered) == len(text) else text)]
        kept: list[tuple] = []
        for match in sorted(found, reverse=True):
            if all(match[5] < other[4] or match[4] > other[5] for other in kept):
                kept.append(match)
        return sorted((Match(name, coverage, spans[first][0], spans[end][1])
                       for _, coverage, _, name, first, end in kept), key=lambda m: m.start)


def find_notices(docs: DataFrame, notices: dict[str, list[str]], least: float = 0.8) -> DataFrame:
    """License notices in whole texts: doc_id, license, coverage (matched share
    of the notice's words), start and end (characters of the text).

    Only doc_id and text of ``docs`` are read.  Every copy of a notice is
    reported, also several in one text.  Null and empty texts hold none;
    repeated rows are each reported."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for match in index.scan(text.as_py() or "", least)]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(
                    ("doc_id", "license", "coverage", "start", "end"), map(list, zip(*rows)))))

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, start long, end long")
