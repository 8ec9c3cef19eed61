"""Catalog tables of delimited text: managed and external.

Rows are stored as comma-delimited text with white space kept.  A value that
holds a comma, a quote or a carriage return is written in double quotes
(quotes doubled), which the reader undoes, so a field reads back exactly as
it was loaded.  Loading appends, as a repeated load of the same file would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Storage options of the delimited-text tables: commas, standard quoting, no trimming.
TEXT_TABLE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "lineSep": "\n",
}


def _text_sql(value: str) -> str:
    """The value as a SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def _options_sql() -> str:
    return ", ".join(f"{_text_sql(k)} {_text_sql(v)}" for k, v in TEXT_TABLE_OPTIONS.items())


def _columns_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def create_text_table(spark: SparkSession, database: str, table: str, columns: Sequence[str],
                      location: str | None = None) -> str:
    """Declare a delimited-text table of string columns; external when ``location`` is given.

    Returns the qualified table name.
    """
    name = f"`{database}`.`{table}`"
    where = f" LOCATION {_text_sql(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns_sql(columns)}) "
              f"USING csv OPTIONS ({_options_sql()}){where}")
    return name


def load_managed_table(spark: SparkSession, rows: DataFrame, database: str, table: str,
                       columns: Sequence[str]) -> DataFrame:
    """Create the database and a managed text table if absent, append ``rows``, read the table back."""
    create_database(spark, database)
    name = create_text_table(spark, database, table, columns)
    rows.select(*columns).write.insertInto(name)
    return spark.table(name)


def load_external_table(spark: SparkSession, rows: DataFrame, database: str, table: str,
                        columns: Sequence[str], location: str) -> DataFrame:
    """Declare an external text table at ``location``, append ``rows``, read the table back.

    Dropping the table later leaves its files at ``location``; the rows'
    source is only read, never moved.
    """
    if not location:
        raise ValueError("an external table needs a location")
    create_database(spark, database)
    name = create_text_table(spark, database, table, columns, location)
    rows.select(*columns).write.insertInto(name)
    return spark.table(name)
