"""Words of long texts, and hashes of many substrings at once.

A prefix hash of the bytes turns the hash of any substring into one
subtraction and one product modulo 2**64, so whole texts are hashed with a few
array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def series(base: int) -> np.ndarray:
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class SubstringHashes:
    """Equal substrings of any texts have equal hashes."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(16, len(text).bit_length())
        powers, self._inverse = _powers(size)
        self._prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * powers[:len(text)], out=self._prefix[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes."""
        n = max(0, len(self._prefix) - length)
        return scrambled((self._prefix[length:length + n] - self._prefix[:n]) * self._inverse[:n])


def word_slices(text: bytes, overlap: int, size: int = 100_000) -> Iterator[list[bytes]]:
    """The words of a text between ASCII white space, ``size`` at a time, so that a
    very long text never has all its words in memory.  Each slice but the first
    begins with the last ``overlap`` words of the one before."""
    words: list[bytes] = []
    while text:
        carried = words[len(words) - overlap:] if words else []
        words = text.split(None, size)
        text = words.pop() if len(words) > size else b""
        if words:
            yield (words := carried + words)
