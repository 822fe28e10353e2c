"""Helpers shared by several test modules."""

import os
import unicodedata

from books_factory import make_books


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def books_with(spark, **values):
    return make_books(spark, [values])


def fold(text: str) -> str:
    """Case-folded and without accents: 'Café' and 'CAFE' both give 'cafe'."""
    decomposed = unicodedata.normalize("NFKD", text.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))
