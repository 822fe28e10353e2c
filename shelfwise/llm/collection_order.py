"""Suffix order and common prefixes of many texts, built column by column.

All texts of a collection stand in one matrix, aligned so that equal substrings
of interest start in the same column.  Each round inserts one symbol per text in
front of its suffix: a stable sort by the new symbols turns the order of the
suffixes into the order of the longer ones, as in the construction of a
collection's Burrows-Wheeler transform, and the lengths of the common prefixes of
neighbours follow from those of the round before.
"""

from __future__ import annotations

import numpy as np


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of values[first..last], both ends included, for many ranges."""
    levels = [values]
    span = 1
    longest = int((last - first).max(initial=0)) + 1
    while 2 * span <= longest:
        above = levels[-1].copy()
        above[:-span] = np.minimum(levels[-1][:-span], levels[-1][span:])
        levels.append(above)
        span *= 2
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    table = np.stack(levels)
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


def repeated_windows(columns: np.ndarray, inside: np.ndarray, length: int) -> np.ndarray:
    """Where a text has a substring of ``length`` symbols that another text has in
    the same columns.  ``columns`` and ``inside`` have one row per column and one
    column per text; ``inside`` says which cells belong to the texts.  Returns
    booleans of that shape, true at the first symbol of such a substring."""
    n = columns.shape[1]
    order, common = np.arange(n), np.zeros(n, np.int32)  # with the suffix before it in the order
    found = np.zeros(columns.shape, bool)
    for c in range(len(columns) - 1, -1, -1):
        real = inside[c, order]
        # Cells outside their texts have a symbol of their own, apart from a zero byte.
        symbols = np.where(real, columns[c, order].astype(np.uint16) + np.uint16(1), np.uint16(0))
        moved = np.argsort(symbols, kind="stable")
        before, after = moved[:-1], moved[1:]
        same = np.flatnonzero(symbols[before] == symbols[after])
        longer = np.zeros(n, np.int32)
        longer[same + 1] = 1 + _range_minimum(common, before[same] + 1, after[same])
        # A cell outside its text matches nothing, on either side.
        outside = ~real[moved]
        longer[outside] = 0
        longer[1:][outside[:-1]] = 0
        order, common = order[moved], longer
        enough = common >= length
        found[c, order] = enough | np.append(enough[1:], False)
    return found
