"""Exact mean helper.

Means are computed from an exact sum and count with decimal division
(at least 18 decimal places for the sizes a catalogue reaches), so rounding
to the reported scale happens once, as the questions require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of(total: Column, count: Column) -> Column:
    """``total / count`` with about 18 exact decimals; null when count is 0."""
    return F.when(count > 0, total.cast("decimal(20,2)") / count.cast("decimal(20,0)"))
