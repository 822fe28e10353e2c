"""Edge cases of the catalogue questions on hand-built tables."""

from decimal import Decimal

from books_factory import make_books
from shelfwise.operators import catalog_stats as cs
from shelfwise.operators import intended as iv
from shelfwise.operators import questions as q
from shelfwise.operators import reports as rp


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publisher_groups_ignore_case_and_accents(spark):
    b = make_books(spark, [{"publisher": p, "book_title": "t"} for p in ["Café", "cafe", "CAFE"] * 4])
    assert rows(q.prolific_publishers(b, 10)) == [("CAFE", 12)]


def test_top_publishers_na_ties(spark):
    pubs = ["A", "A", "B", "B", "NA", "NA"]
    assert rows(q.top_publishers(make_books(spark, [{"publisher": p} for p in pubs]))) == \
        [("A", 2), ("B", 2), ("NA", 2)]
    assert rows(q.top_publishers(make_books(spark, [{"publisher": p} for p in pubs + ["NA"]]))) == \
        [("A", 2), ("B", 2)]
    assert rows(q.top_publishers(make_books(spark, [{"publisher": "NA"}]))) == []


def test_top_rated_only_na_publisher_is_empty(spark):
    b = make_books(spark, [{"publisher": "NA", "averageRating": 5}, {"publisher": "A", "averageRating": 4}])
    assert rows(q.publishers_of_top_rated_books(b)) == []


def test_most_expensive_fills_with_unpriced(spark):
    b = make_books(spark, [{"book_title": f"t{i}", "amount_retailPrice": p}
                           for i, p in enumerate([5, 9, None, None, None, None])])
    got = [tuple(r) for r in q.most_expensive_books(b).collect()]
    assert len(got) == 5 and got[0] == ("t1", Decimal("9.00")) and got[2][1] is None


def test_long_recent_books_thresholds(spark):
    b = make_books(spark, [{"book_title": t, "year": y, "pageCount": p} for t, y, p in
                           [("a", "2010", 500), ("b", "2011", 499), ("c", "2011", 500), ("d", "NA", 900)]])
    assert rows(q.long_recent_books(b)) == [("c", "2011", 500)]


def test_discounted_books_exact(spark):
    b = make_books(spark, [{"book_title": t, "amount_listPrice": lp, "amount_retailPrice": rp}
                           for t, lp, rp in [("a", 100, 80), ("b", 100, 79.99), ("c", 0, 0), ("d", None, 1)]])
    assert rows(q.discounted_books(b)) == [("b",)]


def test_page_rounding_half_up_and_half_even(spark):
    b = make_books(spark, [{"categories": "X", "pageCount": 100, "isEbook": True},
                           {"categories": "X", "pageCount": 101, "isEbook": True}])
    assert rows(q.avg_pages_by_category(b)) == [("X", 101)]
    summary = rp.format_summary(b).first()
    assert summary["ebook_avg_pages"] == 100 and summary["physical_count"] == 0
    assert summary["physical_avg_pages"] is None


def test_comma_count_versus_list_size(spark):
    b = make_books(spark, [{"book_title": "t", "book_authors": "A, B, Lee, Jr.", "authors": ["A", "B", "Lee, Jr."]}])
    assert rows(q.many_author_books(b)) == [("t", "A, B, Lee, Jr.")]
    assert rows(iv.coauthored_books(b)) == []


def test_above_average_ratings_count(spark):
    b = make_books(spark, [{"book_title": str(c), "ratingsCount": c} for c in [1, 2, 3, None]])
    assert rows(q.above_average_ratings_count(b)) == [("3", 3)]


def test_repeated_titles_versus_same_author_year(spark):
    b = make_books(spark, [{"book_title": t, "book_authors": "A", "year": "2001"} for t in ["x", "y", "z"]])
    assert rows(q.repeated_titles(b)) == []
    assert len(rows(iv.same_author_year_books(b))) == 3


def test_search_titles_literal_and_wildcards(spark):
    b = make_books(spark, [{"book_title": "Café"}, {"book_title": "100% Data"}])
    assert rows(q.search_titles(b, "cafe")) == [("Café",)]
    assert rows(q.search_titles(b, "%")) == [("100% Data",)]
    assert rows(q.search_titles_wildcard(b, "cafe")) == []
    assert rows(q.search_titles_wildcard(b, "d_ta")) == [("100% Data",)]
    assert len(rows(q.search_titles(b, None))) == 2


def test_priciest_year_na_can_win(spark):
    b = make_books(spark, [{"year": "NA", "amount_retailPrice": 50}, {"year": "2001", "amount_retailPrice": 10}])
    assert rows(q.priciest_year(b)) == [("NA", Decimal("50.000000"))]


def test_multi_year_versus_consecutive(spark):
    a = make_books(spark, [{"book_authors": "A", "authors": ["A"], "year": y} for y in ["2001", "2005", "2010"]])
    assert rows(q.multi_year_authors(a)) == [("A",)]
    assert rows(iv.consecutive_year_authors(a)) == []
    b = make_books(spark, [{"book_authors": "A", "authors": ["A"], "year": y}
                           for y in ["2001", "2002", "2003", "NA"]])
    assert rows(q.multi_year_authors(b)) == []
    assert rows(iv.consecutive_year_authors(b)) == [("A",)]


def test_multi_publisher_counts_na_publisher(spark):
    b = make_books(spark, [{"book_authors": "A", "year": "2001", "publisher": p} for p in ["P", "NA"]])
    assert rows(q.multi_publisher_authors(b)) == [("A", "2001", 2, 2)]


def test_rating_outliers(spark):
    b = make_books(spark, [{"book_title": f"t{i}", "averageRating": 4} for i in range(9)]
                   + [{"book_title": "low", "averageRating": 1}])
    assert [r[0] for r in q.rating_outliers(b).collect()] == ["low"]
    assert rows(q.rating_outliers(make_books(spark, [{"averageRating": 3}]))) == []


def test_publisher_thresholds(spark):
    b = make_books(spark, [{"publisher": "P10", "book_title": "t", "averageRating": 5}] * 10
                   + [{"publisher": "P11", "book_title": "t", "averageRating": 3}] * 11)
    assert rows(q.prolific_publishers(b)) == [("P11", 11)]
    assert rows(q.best_large_publisher(b)) == [("P11", Decimal("3.000000"), 11)]


def test_top_author_share(spark):
    rows_ = [{"book_authors": a} for a, n in [("A", 5), ("B", 3), ("C", 2), ("D", 1)] for _ in range(n)]
    got = rows(rp.top_author_share(make_books(spark, rows_)))
    assert got == [("A", 5, 50.0), ("B", 3, 30.0), ("C", 2, 20.0)]


def test_ranked_publishers_number_every_row(spark):
    rows_ = [{"publisher": f"P{i}", "book_title": "t"} for i in range(6) for _ in range(11 + i % 3)]
    got = [tuple(r) for r in rp.ranked_prolific_publishers(make_books(spark, rows_)).orderBy("RANK").collect()]
    assert [r[0] for r in got] == list(range(1, 7))
    assert [r[2] for r in got] == sorted([r[2] for r in got], reverse=True)


def test_top_authors_counts_individual_names(spark):
    b = make_books(spark, [{"authors": ["Ann", "Bo"]}, {"authors": ["ann"]}, {"authors": ["Bo", "Bo"]},
                           {"authors": []}, {"authors": None}, {"authors": ["ánn", "ANN", "Cy"]}])
    assert rows(iv.top_authors(b)) == [("ANN", 3), ("Bo", 2), ("Cy", 1)]


def test_category_year_counts_split(spark):
    b = make_books(spark, [{"categories": "A, B", "year": "2001"}, {"categories": "A", "year": "2001"},
                           {"categories": "NA", "year": "2001"}, {"categories": "A", "year": "19??"}])
    assert rows(cs.category_year_counts(b)) == [("A", "2001", 2), ("B", "2001", 1)]


def test_column_missing_profile_counts_na_text_only(spark):
    b = make_books(spark, [{"book_title": ""}, {"pageCount": 3}])
    got = {r["column_name"]: r["missing"] for r in cs.column_missing_profile(b).collect()}
    assert len(got) == 26 and got["book_title"] == 1 and got["pageCount"] == 1 and got["isEbook"] == 0
