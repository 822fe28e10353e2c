"""Versioned tables: replace, ensure and append."""

import pytest


def values(df):
    return sorted(r[0] for r in df.collect())


def test_latest_replacement_wins(spark, store):
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert values(store.read("t")) == [2, 3]


def test_ensure_never_overwrites(spark, store):
    store.ensure("t", spark.createDataFrame([(1,)], "x int"))
    store.ensure("t", spark.createDataFrame([(9,)], "x int"))
    assert values(store.read("t")) == [1]


def test_append_adds_to_the_current_version(spark, store):
    store.append("t", spark.createDataFrame([(1,)], "x int"))
    store.append("t", spark.createDataFrame([(2,)], "x int"))
    assert values(store.read("t")) == [1, 2]
    store.replace("t", spark.createDataFrame([(5,)], "x int"))
    store.append("t", spark.createDataFrame([(6,)], "x int"))
    assert values(store.read("t")) == [5, 6]


def test_missing_table_is_reported(store):
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
