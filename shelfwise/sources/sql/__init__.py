"""Reference SQL (DuckDB dialect) for the page and search-log sources.

Files are named after the query they describe and read the landed tables
as views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
