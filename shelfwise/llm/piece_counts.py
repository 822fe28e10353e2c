"""Greedy word-piece counts by an automaton, without building the pieces.

The vocabulary is a trie.  When no edge continues the longest match, a failure
link leads to the state that holds what is left after the longest pieces have
been taken off the front, and a stored number says how many pieces that were.
One pass over a word therefore counts its pieces in linear time.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

_WORDS = re.compile(r"\w+|[^\w\s]")
_START, _INSIDE, _NOWHERE = 0, 1, -1


class PieceCounter(dict):
    """word -> number of its pieces.  ``first`` are the pieces that begin a
    word, ``later`` those that continue one.  An empty piece in ``first`` is a
    word-start mark of its own: it is taken, and counts, where no other piece
    begins the word.  A word that the vocabulary cannot spell counts as one
    unknown piece.  Counts of up to ``limit`` words are kept."""

    def __init__(self, first: Iterable[str], later: Iterable[str], limit: int = 500_000):
        super().__init__()
        self.limit = limit
        self.edges: list[dict[str, int]] = [{}, {}]
        pieces = {self._insert(root, word) for root, words in ((_START, first), (_INSIDE, later)) for word in words}
        self.failure, self.popped = [_NOWHERE] * len(self.edges), [0] * len(self.edges)
        if _START in pieces:
            self.failure[_START], self.popped[_START] = _INSIDE, 1
        todo = deque([_START, _INSIDE])
        while todo:
            parent = todo.popleft()
            for letter, node in self.edges[parent].items():
                todo.append(node)
                if node in pieces:
                    self.failure[node], self.popped[node] = _INSIDE, 1
                    continue
                state, taken = self.failure[parent], self.popped[parent]
                while state != _NOWHERE and letter not in self.edges[state]:
                    state, taken = self.failure[state], taken + self.popped[state]
                if state != _NOWHERE:
                    self.failure[node], self.popped[node] = self.edges[state][letter], taken

    def _insert(self, node: int, word: str) -> int:
        for letter in word:
            if letter not in self.edges[node]:
                self.edges[node][letter] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][letter]
        return node

    def count(self, word: str) -> int:
        state, pieces = _START, 0
        for letter in word:
            while letter not in self.edges[state]:
                pieces += self.popped[state]
                state = self.failure[state]
                if state == _NOWHERE:
                    return 1
            state = self.edges[state][letter]
        while state > _INSIDE:
            pieces += self.popped[state]
            state = self.failure[state]
        return 1 if state == _NOWHERE else pieces

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = n = self.count(word)
        return n


@lru_cache(maxsize=2)
def piece_counter(model_path: str) -> PieceCounter:
    """Counter over the pieces of a SentencePiece model, whose mark for a
    space begins a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return PieceCounter((p[1:] for p in pieces if p[0] == "▁"), (p for p in pieces if "▁" not in p))


def count_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_words and n_pieces over its whole text.  Words are runs of word
    characters, and each other visible character is a word too.  A null or
    empty text has 0 of both; repeated rows are counted each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for batch in batches:
            words, pieces = [], []
            for text in batch["text"]:
                found = _WORDS.findall(text.as_py() or "")
                words.append(len(found))
                pieces.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                                             ["doc_id", "n_words", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
