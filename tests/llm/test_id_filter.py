"""Rows picked by id through the filter are those that a plain join picks."""

from shelfwise.llm.id_filter import rows_among, rows_not_among


def test_rows_are_split_by_their_ids(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in [*range(-500, 500), 7, None]], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(-2000, 2000, 3), None]], "doc_id long")
    chosen = set(range(-2000, 2000, 3))
    among = [r.doc_id for r in rows_among(rows, ids).collect()]
    others = [r.doc_id for r in rows_not_among(rows, ids).collect()]
    everything = [r.doc_id for r in rows.collect()]
    assert sorted(among) == sorted(i for i in everything if i in chosen)
    assert sorted(others, key=str) == sorted((i for i in everything if i not in chosen), key=str)


def test_no_ids_pick_nothing(spark):
    rows = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = rows.where("false").select("doc_id")
    assert rows_among(rows, none).count() == 0
    assert rows_not_among(rows, none).count() == 2
