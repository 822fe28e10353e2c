"""Reference SQL (DuckDB dialect) stating what some operators return.

Each file is named after the query it describes and reads the landed
tables as views named after them (``catalog_books``, ``search_log``,
``fetch_pages``, ``volume_records``).  The test suite compares the Spark
operators with these statements on the sample tables.
"""

from __future__ import annotations

from importlib import resources


from shelfwise.operators.sql import books


def reference_sql(name: str) -> str:
    """The statement for ``name``: its .sql file, or a composed constant."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if path.is_file():
        return path.read_text()
    return getattr(books, name.upper())
