"""Readers for the landed tables.

Each table is one Parquet data set named after it inside a folder.  Readers
are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schema

LANDED = {
    "search_log": schema.SEARCH_LOG,
    "fetch_pages": schema.FETCH_PAGES,
    "volume_records": schema.VOLUME_RECORDS,
    "catalog_books": schema.BOOKS,
    "catalog_previous": schema.BOOKS,
    "user_searches": schema.USER_SEARCHES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table.  Known tables are read with their declared
    schema, so a drifting file fails loudly instead of changing types."""
    reader = spark.read
    if name in LANDED:
        reader = reader.schema(LANDED[name])
    return reader.parquet(table_path(tables_dir, name))


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_pages")


def volume_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "volume_records")


def catalog_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_books")


def catalog_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalogue one version earlier."""
    return read_table(spark, tables_dir, "catalog_previous")


def user_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_searches")
