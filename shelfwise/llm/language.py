"""Language identification by words first, then ever shorter letter groups.

The model counts words and letter n-grams per language.  A text is scored word
by word: a known word adds its log frequency in every language; an unseen word
backs off to its known 4-grams, else its 3-grams, 2-grams or letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORDS = regex.compile(r"\p{L}+")


def _grams(word: str, n: int) -> list[str]:
    """The letter n-grams of a word; its ends count as letters for n > 1."""
    marked = word if n == 1 else f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class _WordScores(dict):
    """word -> row of its log frequencies in ``rows``; every word is scored once."""

    def __init__(self, model: dict, limit: int = 200_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.rows = np.empty((limit, len(model["languages"])), np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        """The rows of at most ``limit`` words."""
        new = {word for word in words if word not in self}
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set(words)
        for size in (0, *range(LONGEST_GRAM, 0, -1)):
            new = self._score(new, size)
        self._add(new, 0)
        return self.rows[[self[word] for word in words]]

    def _add(self, words: Collection[str], rows: np.ndarray | int) -> None:
        start, end = len(self), len(self) + len(words)
        self.rows[start:end] = rows
        self.update(zip(words, range(start, end)))

    def _score(self, words: Collection[str], size: int) -> list[str]:
        """Score the words that are known (size 0) or have known n-grams of this
        size by the mean of these; return the others."""
        places, frequencies = self.model["levels"][size]
        scored, others, found, counts = [], [], [], []
        for word in words:
            known = [at for at in map(places.get, _grams(word, size) if size else [word]) if at is not None]
            if known:
                scored.append(word)
                found += known
                counts.append(len(known))
            else:
                others.append(word)
        if scored:
            ends = np.cumsum(counts)
            sums = np.add.reduceat(frequencies[found], ends - counts)
            self._add(scored, sums / np.array(counts, np.float32)[:, None])
        return others


def _log_frequencies(counts: dict[str, np.ndarray], least: int = 3) -> tuple[dict[str, int], np.ndarray]:
    """Place of everything that occurs ``least`` times, and at that place its
    smoothed log frequency per language."""
    table = np.array(list(counts.values()))
    often = table.sum(axis=1) >= least
    frequencies = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))).astype(np.float32)
    return {key: i for i, key in enumerate(k for k, keep in zip(counts, often) if keep)}, frequencies[often]


def learn_languages(labelled: DataFrame, documents_per_language: int = 500) -> dict:
    """Learn from rows with text and a non-null lang.  The classifier is fitted
    on a bounded sample: per language the ``documents_per_language`` documents
    with the smallest hash of their id, each read whole.  Repeated rows of an
    id count as often as they occur, and columns other than doc_id, text and lang
    are ignored.  Without labelled rows the model knows no language."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)) \
        .where(F.col("_n") <= documents_per_language).select("doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                seen[lang].update(_WORDS.findall(text.lower()))
        for lang, words in seen.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(words), pa.string()),
                                              "word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())})

    # The chosen ids are bounded by the sample, so they fit a broadcast.
    words = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text") \
        .mapInArrow(count, "lang string, word string, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(words["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    counts: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_GRAM + 1)]
    for lang, word, n in zip(*(words[c].to_pylist() for c in ("lang", "word", "n"))):
        counts[0][word][place[lang]] += n
        for size in range(1, LONGEST_GRAM + 1):
            for gram in _grams(word, size):
                counts[size][gram][place[lang]] += n
    return {"languages": languages, "levels": [_log_frequencies(c) for c in counts] if languages else []}


def identify_languages(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of the chosen language
    in the evidence of an average stretch of ten words) to every document.

    Whole texts are read; no other column is, and all are kept but earlier ones
    named ``lang_pred`` and ``score``.  A null text, a text without a letter, and
    any text under a model without languages is ``und`` with score 0.  Equal
    evidence goes to the language that sorts first.  Repeated rows get equal
    answers; no rows give none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    languages = model["languages"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept with the model, so that a worker's next task finds the words it has scored.
        if "words" not in shared.value:
            shared.value["words"] = _WordScores(shared.value)
        scores = shared.value["words"]
        for batch in batches:
            found, sure = [], []
            for text in batch["text"]:
                words = _WORDS.findall((text.as_py() or "").lower()) if languages else []
                if not words:
                    found.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = np.zeros(len(languages))
                for at in range(0, len(words), 10_000):
                    total += scores.of(words[at:at + 10_000]).sum(axis=0, dtype=np.float64)
                odds = np.exp((total - total.max()) * min(10, len(words)) / len(words))
                found.append(languages[int(odds.argmax())])
                sure.append(float(1 / odds.sum()))
            kept = [batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    plain = docs.drop("lang_pred", "score")
    schema = plain.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return plain.mapInArrow(predict, schema)
