"""Fast exact encoding of whole texts with a ``tokenizers`` file.

Byte-pair merges never cross a piece that the tokenizer splits off first, and
the supported tokenizers always split where a run of white space begins.  A
text can therefore be encoded chunk by chunk, and chunks repeat: each distinct
one is encoded once per Python worker and looked up afterwards.  Words of Latin-1
letters are a piece each and go straight to the merges; punctuation after them is
a piece of its own.  Texts with unusual white space are encoded whole.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable

from pyspark.sql import SparkSession

#: White space that tokenizers and Python may class differently or that joins runs.
_UNUSUAL_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000]")
_CHUNKS = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
_JOINED_SPACE = ("  ", "\n\n", "\n ", " \n", "\t", "\r")
#: ASCII punctuation without the apostrophe, which joins endings such as 's.
_MARKS = string.punctuation.replace("'", "")


class _UnusualText(Exception):
    pass


def _is_latin(word: str) -> bool:
    """Whether all characters are Latin-1.  Other letters may lower-case to
    several characters, which a mark can join."""
    try:
        return word.isascii() or bool(word.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _Pieces(dict):
    """chunk -> its ids as little-endian 32-bit integers; fills itself.

    ``inner`` has the ids of what follows a word without a space; by default it
    is this dictionary."""

    def __init__(self, encode, merge, prefix: str, limit: int, inner: _Pieces | None = None):
        super().__init__()
        self.encode, self.merge, self.prefix, self.limit = encode, merge, prefix, limit
        self.inner = self if inner is None else inner

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(_MARKS)
        if word != chunk and word[-1:].isalpha() and _is_latin(word[-1]):
            ids = self[word] + self.inner[chunk[len(word):]]
        elif chunk.isalpha() and _is_latin(chunk):
            ids = self.merge(self.prefix, chunk)
        elif _UNUSUAL_SPACE.search(chunk):
            raise _UnusualText
        else:
            ids = self.encode(self.prefix + chunk)
        if len(self) >= self.limit:
            self.clear()
        self[chunk] = ids
        return ids


class TextEncoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids.

    Ids are those of the tokenizer's own ``encode(text, add_special_tokens=False)``,
    which takes strings such as '<|endoftext|>' inside a text for special tokens;
    with ``specials_as_text`` they are ordinary text.  ``cache_limit`` bounds the
    remembered chunks of one worker.
    """

    def __init__(self, tokenizer_path: str, cache_limit: int = 300_000, specials_as_text: bool = False):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = specials_as_text
        # Tokens that are found before a text is split into pieces.
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        # How the merges see a letter, and a space before a word.
        self._seen = {ord(letter): self._piece(letter) for letter in map(chr, range(256)) if letter.isalpha()}
        self._spaces = {"": "", " ": self._piece(" a")[:-1]}
        spaced = self._whole("a b") != self._whole("a") + self._whole("b")
        self._first = _Pieces(self._whole, self._merged, "", cache_limit)
        self._later = _Pieces(self._whole, self._merged, " ", cache_limit, self._first) if spaced else self._first
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._newline = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, text: str) -> str:
        """The first piece of a text, as the merges see it."""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def _merged(self, prefix: str, word: str) -> bytes:
        """The ids of a word of Latin-1 letters."""
        piece = self._spaces[prefix] + word.translate(self._seen)
        return array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self._added):
            return self._whole(text)
        try:
            if text[0].isspace() or text[-1].isspace() or any(x in text for x in _JOINED_SPACE):
                return b"".join(map(self._first.__getitem__, _CHUNKS.findall(text)))
            lines = []
            for line in text.split("\n"):
                head, *rest = line.split(" ")
                lines.append(self._first[head] + b"".join(map(self._later.__getitem__, rest)))
            return self._newline.join(lines)
        except _UnusualText:
            return self._whole(text)


def encoder_for_tasks(spark: SparkSession, tokenizer_path: str,
                      cache_limit: int = 300_000) -> Callable[[], TextEncoder]:
    """What tasks call to get an encoder.  It is kept with a broadcast value: the
    next task of a Python worker finds the chunks that it has encoded, and Spark
    frees them once the worker does other work."""
    held = spark.sparkContext.broadcast({})

    def encoder() -> TextEncoder:
        if "encoder" not in held.value:
            held.value["encoder"] = TextEncoder(tokenizer_path, cache_limit)
        return held.value["encoder"]

    return encoder
