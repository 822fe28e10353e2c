"""Joins by document id that leave most texts where they are.

A join on ids shuffles whole texts, also those without a partner.  A Bloom
filter of the ids, of a fixed size whatever their number, is sent to all tasks
first; texts that it excludes skip the shuffle, and an exact join settles the
others.  With very many ids the filter excludes less and the join does more of
the work; the rows returned are the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACE_BITS = 27  # a filter of 16 MB


def possibly_among(ids: DataFrame) -> Column:
    """Whether a row's doc_id may be in ``ids``; false only if it isn't."""
    mask, key = (1 << _PLACE_BITS) - 1, F.xxhash64("doc_id")
    places = ids.select(F.explode(F.array(key, F.shiftright(key, _PLACE_BITS))).alias("key")) \
        .select(F.col("key").bitwiseAND(F.lit(mask)).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow()
    marks = np.zeros(1 << (_PLACE_BITS - 6), np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        first, second = keys.to_numpy() & mask, (keys.to_numpy() >> _PLACE_BITS) & mask
        bits = [(shared.value[place >> 6] >> (place & 63)) & 1 for place in (first, second)]
        return pd.Series((bits[0] & bits[1]) == 1)

    return marked(key)


def rows_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id is in ``ids`` (doc_id), a stored table."""
    return rows.where(possibly_among(ids)).join(ids, "doc_id", "left_semi")


def rows_not_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id is null or not in ``ids`` (doc_id), a stored table."""
    possibly = possibly_among(ids)
    return rows.where(~possibly).unionByName(rows.where(possibly).join(ids, "doc_id", "left_anti"))
