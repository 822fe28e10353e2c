"""The parallel JDBC read covers every book id exactly once."""

import random
import string

from shelfwise.sources.jdbc import DEFAULT_BOUNDS, id_range_predicates


def _holds(pred: str, book_id: str, key=lambda x: x) -> bool:
    if pred == "1=1":
        return True
    ok = True
    for part in pred.split(" AND "):
        op, value = ("<", part.split("< ")[1]) if "< " in part else (">=", part.split(">= ")[1])
        value = value.strip("'")
        ok &= (key(book_id) < key(value)) if op == "<" else (key(book_id) >= key(value))
    return ok


def test_ranges_partition_the_ids():
    rnd = random.Random(1)
    alphabet = string.ascii_letters + string.digits + "-_"
    ids = ["".join(rnd.choice(alphabet) for _ in range(12)) for _ in range(2000)] + ["", "~", "0", "z"]
    preds = id_range_predicates(DEFAULT_BOUNDS)
    assert len(preds) == len(DEFAULT_BOUNDS) + 1
    for key in (lambda x: x, str.casefold):
        for book_id in ids:
            assert sum(_holds(p, book_id, key) for p in preds) == 1, book_id


def test_bounds_are_sorted_under_both_orders():
    assert DEFAULT_BOUNDS == sorted(DEFAULT_BOUNDS) == sorted(DEFAULT_BOUNDS, key=str.casefold)
