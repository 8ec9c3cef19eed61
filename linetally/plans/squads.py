"""Player records: facts, rejected lines and counts per field.

A squad line is a 17-field comma-separated player record.  A *fact* is a
line with at least 12 fields whose field 11 (the nationality) starts with an
ASCII capital; its key is field 11 unchanged.  The header line fails that
rule by its lower-case ``nationality``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import field_count, fields, is_blank, is_capitalized
from linetally.operators.aggregates import count_by_field
from linetally.operators.ordering import file_for_initial, number_lines
from linetally.sources.landed import SQUAD_FILES, read_landed
from linetally.sources.sinks import write_by_initial

# The 17 player columns, in file order; the header line names them.
SQUAD_COLUMNS = [
    "name", "club", "age", "position", "position_cat", "market_value", "page_views",
    "fpl_value", "fpl_sel", "fpl_points", "region", "nationality", "new_foreign",
    "age_cat", "club_id", "big_club", "new_signing",
]
SQUAD_HEADER = ",".join(SQUAD_COLUMNS)
NATIONALITY_FIELD = 11
#: The last folder of a path that is named after a season.
SEASON_FOLDER = r"(?s)\A(?:.*/)?season-([0-9]{4})/"


def squad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, line`` of every landed squad line."""
    return read_landed(spark, source_dir, SQUAD_FILES, ["file", "offset", "line"])


def facts_from_lines(lines: DataFrame, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """``keep…, nationality`` for every fact line (see the module doc).

    Lines too short to hold a nationality are dropped; with ``strict`` they
    fail the job instead.  Blank lines are never facts and never fail.
    """
    nationality = F.get(fields("line"), NATIONALITY_FIELD)
    if strict:
        short = (field_count("line") <= NATIONALITY_FIELD) & ~is_blank("line")
        nationality = F.when(~short, nationality).otherwise(
            F.raise_error(F.concat(F.lit("short squad line: "), F.col("line"))).cast("string"))
    # Behind the generator the field is a value: later filters read it instead of splitting the line again.
    return (lines.select(*keep, F.explode(F.array(nationality)).alias("nationality"))
            .where(is_capitalized("nationality")))


def squad_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, nationality`` of every fact."""
    return facts_from_lines(squad_lines(spark, source_dir), ("file", "offset"))


def players_per_nationality(spark: SparkSession, source_dir: str, files: int = 2) -> DataFrame:
    """``nationality, n, file_no``: facts per nationality and the output file of the key.

    With two files, A-K go to file 1 and L-Z to file 0.
    """
    counts = (facts_from_lines(squad_lines(spark, source_dir))
              .groupBy("nationality").agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("file_no", file_for_initial("nationality", files))


def players_per_nationality_files(spark: SparkSession, source_dir: str, files: int = 3) -> DataFrame:
    """``nationality, n, file_no, line_no``: each key's file and 1-based place in it by key bytes."""
    counts = players_per_nationality(spark, source_dir, files)
    return number_lines(counts, ["nationality"], within=["file_no"])


def write_players_per_nationality(counts: DataFrame, path: str, files: int = 2) -> None:
    """Write ``nationality<TAB>n`` lines into ``files`` part files by initial, key-ordered in each."""
    write_by_initial(counts, path, "nationality", ["n"], files)


def players_per_club(spark: SparkSession, source_dir: str) -> DataFrame:
    """``club, n``: lines per field 1 value that starts with an ASCII capital."""
    return count_by_field(squad_lines(spark, source_dir), 1, "club")


def players_per_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """``position, n``: lines per field 3 value that starts with an ASCII capital."""
    return count_by_field(squad_lines(spark, source_dir), 3, "position")


def squad_lines_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, line, reason`` of lines that give no fact, header and blank lines aside.

    ``reason`` is ``short`` below 12 fields, else ``nationality``.
    """
    lines = squad_lines(spark, source_dir)
    nationality = F.get(fields("line"), NATIONALITY_FIELD)
    return (lines
            .where(~is_blank("line") & (F.col("line") != F.lit(SQUAD_HEADER))
                   & ~is_capitalized(nationality))
            .select("file", "offset", "line",
                    F.when(field_count("line") < NATIONALITY_FIELD + 1, F.lit("short"))
                    .otherwise(F.lit("nationality")).alias("reason")))


# DuckDB statements of the same results over views named after the landed tables.
PLAYERS_PER_NATIONALITY_SQL = """
SELECT f[12] AS nationality, count(*) AS n,
       CASE WHEN regexp_matches(f[12], '^[A-K]') THEN 1 ELSE 0 END AS file_no
FROM (SELECT string_split(line, ',') AS f FROM squad_files)
WHERE len(f) >= 12 AND regexp_matches(f[12], '^[A-Z]')
GROUP BY f[12]
"""

PLAYERS_PER_NATIONALITY_FILES_SQL = """
SELECT nationality, n, file_no,
       CAST(row_number() OVER (PARTITION BY file_no ORDER BY nationality) AS INTEGER) AS line_no
FROM (
  SELECT f[12] AS nationality, count(*) AS n,
         CASE WHEN regexp_matches(f[12], '^[A-K]') THEN 1 ELSE 2 END AS file_no
  FROM (SELECT string_split(line, ',') AS f FROM squad_files)
  WHERE len(f) >= 12 AND regexp_matches(f[12], '^[A-Z]')
  GROUP BY f[12])
"""

PLAYERS_PER_CLUB_SQL = """
SELECT f[2] AS club, count(*) AS n
FROM (SELECT string_split(line, ',') AS f FROM squad_files)
WHERE len(f) >= 2 AND regexp_matches(f[2], '^[A-Z]')
GROUP BY f[2]
"""

PLAYERS_PER_POSITION_SQL = """
SELECT f[4] AS position, count(*) AS n
FROM (SELECT string_split(line, ',') AS f FROM squad_files)
WHERE len(f) >= 4 AND regexp_matches(f[4], '^[A-Z]')
GROUP BY f[4]
"""

SQUAD_LINES_REJECTED_SQL = f"""
SELECT file, "offset", line,
       CASE WHEN len(string_split(line, ',')) < 12 THEN 'short' ELSE 'nationality' END AS reason
FROM squad_files
WHERE NOT regexp_full_match(line, '\\s*')
  AND line <> '{SQUAD_HEADER}'
  AND NOT coalesce(regexp_matches(string_split(line, ',')[12], '^[A-Z]'), false)
"""
