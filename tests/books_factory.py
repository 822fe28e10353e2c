"""Small hand-built books tables for edge cases."""

from __future__ import annotations

from decimal import Decimal

from shelfwise import schema

_DEFAULTS = {f.name: ("NA" if f.dataType.typeName() == "string" else None) for f in schema.BOOKS.fields}
_DEFAULTS.update({"text_readingModes": False, "image_readingModes": False, "isEbook": False})
_MONEY = {"averageRating", "amount_listPrice", "amount_retailPrice"}


def make_books(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        row = {**_DEFAULTS, "book_id": f"b{i:04d}", **r}
        for k in _MONEY:
            if row[k] is not None:
                row[k] = Decimal(str(row[k]))
        out.append(tuple(row[c] for c in schema.BOOK_COLUMNS))
    return spark.createDataFrame(out, schema.BOOKS)
