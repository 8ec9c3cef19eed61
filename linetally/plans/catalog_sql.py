"""Catalog tables of title holders and players, and the SQL run over them.

``champions`` (country, wins) and ``squad`` (the 17 player columns) are
delimited-text tables loaded from the landed lines as they are: every
non-blank line is a row, the header line included, no value is checked, and
empty fields are NULL.  The SQL statements join and count them the way an
analyst would in a SQL shell.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import is_blank
from linetally.operators.joins import fits_broadcast
from linetally.plans.champions import champion_lines
from linetally.plans.squads import SQUAD_COLUMNS, squad_lines
from linetally.session import fresh_name
from linetally.sources.catalog import load_external_table, load_managed_table
from linetally.sources.landed import lines_to_columns

CHAMPION_COLUMNS = ["country", "wins"]
PREVIEW_ROWS = 5


def _rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    return lines_to_columns(lines.where(~is_blank("line")), columns)


def load_champions(spark: SparkSession, source_dir: str, database: str, table: str = "champions") -> DataFrame:
    """Append every non-blank champion line to the managed table ``database.table`` and read it back."""
    rows = _rows(champion_lines(spark, source_dir), CHAMPION_COLUMNS)
    return load_managed_table(spark, rows, database, table, CHAMPION_COLUMNS)


def load_squad(spark: SparkSession, source_dir: str, database: str, table: str = "squad") -> DataFrame:
    """Append every non-blank squad line to the managed table ``database.table`` and read it back."""
    rows = _rows(squad_lines(spark, source_dir), SQUAD_COLUMNS)
    return load_managed_table(spark, rows, database, table, SQUAD_COLUMNS)


def champion_table_load(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """``country, wins`` as stored strings: the champions table after one load into a (fresh) database."""
    return load_champions(spark, source_dir, database or fresh_name("linetally"))


def squad_table_load(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The 17 string player columns: the squad table after one load into a (fresh) database."""
    return load_squad(spark, source_dir, database or fresh_name("linetally"))


def squad_external_table_load(spark: SparkSession, source_dir: str, location: str,
                              database: str | None = None, table: str = "squad_external") -> DataFrame:
    """The squad lines loaded into an external table whose files live at ``location``."""
    rows = _rows(squad_lines(spark, source_dir), SQUAD_COLUMNS)
    return load_external_table(spark, rows, database or fresh_name("linetally"), table,
                               SQUAD_COLUMNS, location)


LOADERS = {"champions": load_champions, "squad": load_squad}


def load_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> str:
    """Load champions and squad into a database and return its name, for any number of the statements below.

    Without a name the database is a new one. A table that the database has
    already is left as it is.
    """
    database = database or fresh_name("linetally")
    for table, load in LOADERS.items():
        if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
            load(spark, source_dir, database)
    return database


def _table(spark: SparkSession, source_dir: str, table: str, database: str | None) -> str:
    """The name of one loaded table; it alone is loaded first where no database is given."""
    if not database:
        database = fresh_name("linetally")
        LOADERS[table](spark, source_dir, database)
    return f"`{database}`.`{table}`"


def _tables(spark: SparkSession, source_dir: str, database: str | None) -> tuple[str, str]:
    """The names of both loaded tables; they are loaded first only where no database is given."""
    database = database or load_tables(spark, source_dir)
    return f"`{database}`.`champions`", f"`{database}`.`squad`"


# Pairs of (champion row, squad row) per country.  The squad side is counted
# per nationality before the join, so no join task ever holds the rows of a
# popular nationality; the sum over champion rows is the number of pairs.
CHAMPION_PLAYERS_SQL_TEMPLATE = """
SELECT {hint}c.country, CAST(SUM(p.n) AS BIGINT) AS n
FROM {champions} c
JOIN (SELECT nationality, COUNT(nationality) AS n FROM {squad} GROUP BY nationality) p
  ON c.country = p.nationality
GROUP BY c.country
"""


def champion_players_sql(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """``country, n``: SQL inner join of the loaded tables, matching pairs per country."""
    champions, squad = _tables(spark, source_dir, database)
    return spark.sql(CHAMPION_PLAYERS_SQL_TEMPLATE.format(hint="", champions=champions, squad=squad))


def champion_players_sql_hinted(spark: SparkSession, source_dir: str, replicate: str = "champions",
                                database: str | None = None) -> DataFrame:
    """The same join with a ``BROADCAST`` hint on the table the caller names (``champions`` or ``squad``).

    The named side is replicated only if its rows and bytes are within the
    broadcast limits; otherwise a warning says that the hint is left out, and
    the rows are the same.
    """
    if replicate not in ("champions", "squad"):
        raise ValueError(f"replicate must be 'champions' or 'squad', got {replicate!r}")
    champions, squad = _tables(spark, source_dir, database)
    alias = "c" if replicate == "champions" else "p"
    side = (spark.table(champions) if replicate == "champions"
            else spark.table(squad).select("nationality").distinct())
    fits = fits_broadcast(side)
    if not fits:
        warnings.warn(f"{replicate} is too large to replicate; joined without the hint", stacklevel=2)
    hint = f"/*+ BROADCAST({alias}) */ " if fits else ""
    return spark.sql(CHAMPION_PLAYERS_SQL_TEMPLATE.format(hint=hint, champions=champions, squad=squad))


def champion_player_rows(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """``country, wins, name, club, nationality``: every matching (champion row, squad row) pair.

    The champions are replicated if their size allows it, so a nationality
    with a third of all players is joined where its rows are.
    """
    champions, squad = _tables(spark, source_dir, database)
    hint = "/*+ BROADCAST(c) */ " if fits_broadcast(spark.table(champions)) else ""
    return spark.sql(f"""
        SELECT {hint}c.country, c.wins, p.name, p.club, p.nationality
        FROM {champions} c JOIN {squad} p ON c.country = p.nationality""")


def nationality_counts_sql(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """``nationality, n``: SQL ``count(nationality)`` per value over the loaded squad table, NULL group included."""
    squad = _table(spark, source_dir, "squad", database)
    return spark.sql(f"SELECT nationality, COUNT(nationality) AS n FROM {squad} GROUP BY nationality")


def squad_preview(spark: SparkSession, source_dir: str, n: int = PREVIEW_ROWS,
                  database: str | None = None) -> DataFrame:
    """A first handful of rows of the loaded squad table, in no promised order."""
    squad = _table(spark, source_dir, "squad", database)
    return spark.sql(f"SELECT * FROM {squad} LIMIT {int(n)}")


def loaded_tables_sql_session(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """``statement, item, n``: four SQL statements answered from tables that are loaded once.

    ``rows`` counts each table's rows, ``nationalities`` the squad rows per
    nationality, ``join`` and ``join_hinted`` the matching pairs per country.
    With a database whose tables are loaded already nothing is loaded or
    written.
    """
    database = load_tables(spark, source_dir, database)
    champions, squad = _tables(spark, source_dir, database)
    rows = spark.sql(f"SELECT 'champions' AS item, COUNT(*) AS n FROM {champions} UNION ALL SELECT 'squad', COUNT(*) FROM {squad}")
    answers = {"rows": rows, "nationalities": nationality_counts_sql(spark, source_dir, database),
               "join": champion_players_sql(spark, source_dir, database),
               "join_hinted": champion_players_sql_hinted(spark, source_dir, database=database)}
    named = [answer.toDF("item", "n").select(F.lit(name).alias("statement"), "item", "n") for name, answer in answers.items()]
    return reduce(DataFrame.unionAll, named)


# DuckDB statements of the same results over views named after the landed tables.
_CHAMPION_ROWS_SQL = """
SELECT nullif(f[1], '') AS country, nullif(f[2], '') AS wins
FROM (SELECT string_split(line, ',') AS f FROM champion_files WHERE NOT regexp_full_match(line, '\\s*'))
"""

_SQUAD_ROWS_SQL = "SELECT " + ", ".join(
    f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(SQUAD_COLUMNS)) + """
FROM (SELECT string_split(line, ',') AS f FROM squad_files WHERE NOT regexp_full_match(line, '\\s*'))
"""

CHAMPION_TABLE_LOAD_SQL = _CHAMPION_ROWS_SQL
SQUAD_TABLE_LOAD_SQL = _SQUAD_ROWS_SQL

CHAMPION_PLAYERS_SQL = f"""
SELECT c.country, count(p.nationality) AS n
FROM ({_CHAMPION_ROWS_SQL}) c JOIN ({_SQUAD_ROWS_SQL}) p ON c.country = p.nationality
GROUP BY c.country
"""

CHAMPION_PLAYER_ROWS_SQL = f"""
SELECT c.country, c.wins, p.name, p.club, p.nationality
FROM ({_CHAMPION_ROWS_SQL}) c JOIN ({_SQUAD_ROWS_SQL}) p ON c.country = p.nationality
"""

NATIONALITY_COUNTS_SQL = f"""
SELECT nationality, count(nationality) AS n FROM ({_SQUAD_ROWS_SQL}) GROUP BY nationality
"""

LOADED_TABLES_SQL_SESSION_SQL = f"""
SELECT 'rows' AS statement, 'champions' AS item, count(*) AS n FROM ({_CHAMPION_ROWS_SQL})
UNION ALL SELECT 'rows', 'squad', count(*) FROM ({_SQUAD_ROWS_SQL})
UNION ALL SELECT 'nationalities', nationality, n FROM ({NATIONALITY_COUNTS_SQL})
UNION ALL SELECT 'join', country, n FROM ({CHAMPION_PLAYERS_SQL})
UNION ALL SELECT 'join_hinted', country, n FROM ({CHAMPION_PLAYERS_SQL})
"""
