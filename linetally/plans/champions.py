"""Title holders (the dimension) joined with the player facts.

A *dimension line* is a champion line with at least two comma-separated
fields whose field 1 is a base-10 integer (white space around it allowed);
country is field 0 unchanged and wins that integer.  Countries are matched
to fact nationalities byte for byte, so case and spaces count.

The same question - players per title-holder country - is answered by a
replicated semi join, a repartition (outer) join, and a join whose facts are
pruned by a saved Bloom filter first; all give the same counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import field_count, fields, parse_int
from linetally.functions.text import CHAMPION_LABEL, format_label
from linetally.operators import bloom as bloom_ops
from linetally.operators.joins import (
    bounded_broadcast,
    broadcast_semi_join_count,
    dimension_keys,
    repartition_join_count,
)
from linetally.operators.ordering import number_lines
from linetally.operators.rows import project_keyed_int
from linetally.operators.sets import tagged_union
from linetally.plans.squads import facts_from_lines, squad_facts, squad_lines
from linetally.sources.landed import CHAMPION_FILES, read_landed
from linetally.sources.sinks import write_key_values, write_lines

# Sizing of the title-holder filter: expected keys and false-positive rate.
BLOOM_EXPECTED_ITEMS = 1000
BLOOM_FPP = 0.01
# Filters compared by default, as expected keys and false-positive rate.
FILTER_SETTINGS = ((20, 0.1), (100, 0.01), (1000, 0.001))


def champion_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, line`` of every landed champion line."""
    return read_landed(spark, source_dir, CHAMPION_FILES, ["file", "offset", "line"])


def dimension_from_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``file, offset, country, wins`` of every dimension line.

    With ``strict`` a line that is not a dimension line raises instead of
    being dropped (checked when the result is computed).
    """
    return project_keyed_int(lines, "country", "wins", strict=strict, keep=("file", "offset"))


def champion_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, country, wins``: one row per valid title-holder line."""
    return dimension_from_lines(champion_lines(spark, source_dir))


def champion_lines_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, line, reason`` of champion lines that are not dimension lines.

    ``reason`` is ``short`` below two fields (an empty line included), else ``wins``.
    """
    lines = champion_lines(spark, source_dir)
    wins = parse_int(F.get(fields("line"), 1))
    return (lines.where(wins.isNull())
            .select("file", "offset", "line",
                    F.when(field_count("line") < 2, F.lit("short"))
                    .otherwise(F.lit("wins")).alias("reason")))


def _facts_and_dimension(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    facts = facts_from_lines(squad_lines(spark, source_dir)).select(
        F.col("nationality").alias("country"))
    dim = champion_dimension(spark, source_dir).select("country", "wins")
    return facts, dim


def champion_players_map_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """``country, n``: facts per title-holder country, only countries with facts."""
    facts, dim = _facts_and_dimension(spark, source_dir)
    return broadcast_semi_join_count(facts, dim, "country")


def write_champion_players_map_side(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write ``country<TAB>n`` lines of the semi join ordered by country bytes; fails if ``path`` exists."""
    write_key_values(champion_players_map_side(spark, source_dir), path, "country", ["n"])


def champion_players_reduce_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """``country, wins, n``: every title-holder country, its largest wins and its fact count, zero included."""
    facts, dim = _facts_and_dimension(spark, source_dir)
    return repartition_join_count(facts, dim, "country", "wins")


def champion_players_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``line_no, line``: the labelled report of the outer join, numbered in country byte order."""
    joined = champion_players_reduce_side(spark, source_dir)
    numbered = number_lines(joined, ["country"])
    return numbered.select("line_no", format_label(CHAMPION_LABEL, "country", "wins", "n").alias("line"))


def write_champion_players_report(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write the labelled report lines ordered by country bytes; fails if ``path`` exists."""
    joined = champion_players_reduce_side(spark, source_dir)
    write_lines(joined, path, format_label(CHAMPION_LABEL, "country", "wins", "n"), ["country"])


def champion_bloom_build(spark: SparkSession, source_dir: str,
                         expected_items: int = BLOOM_EXPECTED_ITEMS, fpp: float = BLOOM_FPP,
                         hash: str = "xxhash64") -> DataFrame:
    """The title-holder filter: keys are field 0 of every champion line."""
    keys = champion_lines(spark, source_dir).select(F.get(fields("line"), 0).alias("country"))
    return bloom_ops.bloom_build(keys, "country", expected_items, fpp, hash)


def save_champion_bloom(spark: SparkSession, source_dir: str, path: str,
                        expected_items: int = BLOOM_EXPECTED_ITEMS, fpp: float = BLOOM_FPP) -> None:
    """Build the title-holder filter for so many keys at that error rate and save it as a one-row table at ``path``."""
    bloom_ops.save_bloom(champion_bloom_build(spark, source_dir, expected_items, fpp), path)


def _filter(spark: SparkSession, source_dir: str, bloom_path: str | None) -> DataFrame:
    if bloom_path:
        return bloom_ops.load_bloom(spark, bloom_path)
    return bloom_ops.materialize(champion_bloom_build(spark, source_dir))


def champion_players_bloom_join(spark: SparkSession, source_dir: str,
                                bloom_path: str | None = None) -> DataFrame:
    """``country, n``: the outer-join counts with facts pruned by the filter before the shuffle.

    Uses the filter saved at ``bloom_path``, or builds it when none is given;
    raises if a dimension country does not pass it.
    """
    facts, dim = _facts_and_dimension(spark, source_dir)
    bloom = _filter(spark, source_dir, bloom_path)
    return bloom_ops.bloom_join_count(facts, dim, "country", bloom)


def write_champion_players_bloom_join(spark: SparkSession, source_dir: str, path: str,
                                      bloom_path: str | None = None) -> None:
    """Write ``country<TAB>n`` lines of the Bloom-pruned join ordered by country bytes."""
    write_key_values(champion_players_bloom_join(spark, source_dir, bloom_path), path, "country", ["n"])


def join_pruning_report(spark: SparkSession, source_dir: str, bloom_path: str | None = None) -> DataFrame:
    """One row of fact and key counts: all, passing the filter, truly matching, false positives."""
    facts, dim = _facts_and_dimension(spark, source_dir)
    bloom = _filter(spark, source_dir, bloom_path)
    return bloom_ops.join_pruning_report(facts, dim, "country", bloom)


def champion_filter_settings(spark: SparkSession, source_dir: str, folder: str,
                             settings: Sequence[tuple[int, float]] = FILTER_SETTINGS) -> DataFrame:
    """Save a title-holder filter for each ``(expected items, false-positive rate)`` and report how well it prunes the facts.

    Filters are saved in ``folder``, the i-th one as ``filter_i``; that fails
    if it exists.  One row per filter: its settings and size; ``member_rows``,
    the facts whose key is a filter key; ``passed_rows``, those that pass; and
    ``false_keys`` and ``false_rows``, the keys and facts that pass without
    being filter keys.  Facts are read and counted once, then every filter is
    tested on the distinct keys.
    """
    sizes = [bloom_ops.bloom_size(items, fpp) for items, fpp in settings]  # refuses bad settings before any is saved
    filters = []
    for i, (items, fpp) in enumerate(settings):
        save_champion_bloom(spark, source_dir, f"{folder}/filter_{i}", items, fpp)
        filters.append(bloom_ops.load_bloom(spark, f"{folder}/filter_{i}"))
    facts = facts_from_lines(squad_lines(spark, source_dir)).groupBy("nationality").agg(F.count(F.lit(1)).alias("n"))
    members = champion_lines(spark, source_dir).select(F.get(fields("line"), 0).alias("nationality")).distinct()
    members, _ = bounded_broadcast(members.withColumn("member", F.lit(True)))
    flagged = facts.join(members, "nationality", "left").select(
        "n", F.coalesce("member", F.lit(False)).alias("member"),
        *[bloom_ops.might_contain("nationality", bloom).alias(f"passed_{i}") for i, bloom in enumerate(filters)])

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    rows = []
    for i, ((items, fpp), (bits, hashes)) in enumerate(zip(settings, sizes)):
        passed = F.col(f"passed_{i}")
        rows.append(F.struct(
            F.lit(items).cast("int").alias("expected_items"), F.lit(float(fpp)).alias("fpp"), F.lit(bits).cast("long").alias("num_bits"),
            F.lit(hashes).cast("int").alias("num_hashes"), total(F.col("member")).alias("member_rows"), total(passed).alias("passed_rows"),
            F.count_if(passed & ~F.col("member")).cast("long").alias("false_keys"), total(passed & ~F.col("member")).alias("false_rows")))
    return flagged.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def nationality_bloom_probe(spark: SparkSession, source_dir: str, bloom_path: str | None = None) -> DataFrame:
    """``file, offset, nationality`` of the facts that pass the title-holder filter."""
    bloom = _filter(spark, source_dir, bloom_path)
    return bloom_ops.bloom_filter_rows(squad_facts(spark, source_dir), "nationality", bloom)


def champion_players_per_club(spark: SparkSession, source_dir: str) -> DataFrame:
    """``club, n, countries``: per club, its facts from title-holder countries and how many such countries.

    ``club`` is field 1 of the fact line, unchanged.  Facts are counted per
    (club, nationality) before the semi join, so a nationality holding a
    large share of all players reaches the join as one row per club; the
    title-holder keys are replicated only behind the size check.
    """
    lines = squad_lines(spark, source_dir).withColumn("club", F.get(fields("line"), 1))
    pairs = (facts_from_lines(lines, ("club",))
             .groupBy("club", F.col("nationality").alias("country")).agg(F.count(F.lit(1)).alias("n")))
    dim = champion_dimension(spark, source_dir)
    keys, _ = bounded_broadcast(dimension_keys(dim, "country"))
    matched = pairs.join(keys, "country", "left_semi")
    return matched.groupBy("club").agg(F.sum("n").cast("long").alias("n"),
                                       F.count(F.lit(1)).cast("long").alias("countries"))


def champion_tagged_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """``source, key, value``: dimension lines (value = wins) and facts (value NULL) in one bag."""
    dim = champion_dimension(spark, source_dir).select(
        F.col("country").alias("key"), F.col("wins").alias("value"))
    facts = squad_facts(spark, source_dir).select(
        F.col("nationality").alias("key"), F.lit(None).cast("int").alias("value"))
    return tagged_union([("dimension", dim), ("fact", facts)])


# DuckDB statements of the same results over views named after the landed tables.
_DIMENSION_SQL = """
SELECT file, "offset", f[1] AS country,
       TRY_CAST(regexp_replace(f[2], '\\s', '', 'g') AS INTEGER) AS wins
FROM (SELECT file, "offset", string_split(line, ',') AS f FROM champion_files)
WHERE len(f) >= 2 AND regexp_full_match(f[2], '\\s*[+-]?[0-9]+\\s*')
  AND TRY_CAST(regexp_replace(f[2], '\\s', '', 'g') AS INTEGER) IS NOT NULL
"""

_FACTS_SQL = """
SELECT file, "offset", f[12] AS nationality
FROM (SELECT file, "offset", string_split(line, ',') AS f FROM squad_files)
WHERE len(f) >= 12 AND regexp_matches(f[12], '^[A-Z]')
"""

CHAMPION_DIMENSION_SQL = _DIMENSION_SQL

CHAMPION_LINES_REJECTED_SQL = f"""
SELECT file, "offset", line,
       CASE WHEN len(string_split(line, ',')) < 2 THEN 'short' ELSE 'wins' END AS reason
FROM champion_files
WHERE ("offset", file) NOT IN (SELECT ("offset", file) FROM ({_DIMENSION_SQL}))
"""

CHAMPION_PLAYERS_MAP_SIDE_SQL = f"""
SELECT nationality AS country, count(*) AS n
FROM ({_FACTS_SQL})
WHERE nationality IN (SELECT country FROM ({_DIMENSION_SQL}))
GROUP BY nationality
"""

CHAMPION_PLAYERS_REDUCE_SIDE_SQL = f"""
SELECT d.country, d.wins, coalesce(c.n, 0) AS n
FROM (SELECT country, max(wins) AS wins FROM ({_DIMENSION_SQL}) GROUP BY country) d
LEFT JOIN (SELECT nationality, count(*) AS n FROM ({_FACTS_SQL}) GROUP BY nationality) c
  ON d.country = c.nationality
"""

CHAMPION_PLAYERS_BLOOM_JOIN_SQL = f"""
SELECT country, n FROM ({CHAMPION_PLAYERS_REDUCE_SIDE_SQL})
"""

CHAMPION_PLAYERS_REPORT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS line_no,
       country || ' win: ' || CAST(wins AS VARCHAR) || ' times, boots count:  ' || chr(9) || CAST(n AS VARCHAR) AS line
FROM ({CHAMPION_PLAYERS_REDUCE_SIDE_SQL})
"""

CHAMPION_TAGGED_UNION_SQL = f"""
SELECT 'dimension' AS source, country AS key, wins AS value FROM ({_DIMENSION_SQL})
UNION ALL
SELECT 'fact' AS source, nationality AS key, CAST(NULL AS INTEGER) AS value FROM ({_FACTS_SQL})
"""

# The title-holder filter holds a few dozen keys in 9585 bits, so another key
# passes it with odds far below one in a billion: the filter keys state the
# probe and the report exactly.
_FILTER_KEYS_SQL = """
SELECT DISTINCT string_split(line, ',')[1] AS k FROM champion_files
"""

NATIONALITY_BLOOM_PROBE_SQL = f"""
SELECT file, "offset", nationality
FROM ({_FACTS_SQL})
WHERE nationality IN ({_FILTER_KEYS_SQL})
"""

JOIN_PRUNING_REPORT_SQL = f"""
WITH per_key AS (SELECT nationality AS k, count(*) AS n FROM ({_FACTS_SQL}) GROUP BY nationality),
flagged AS (
  SELECT n, k IN ({_FILTER_KEYS_SQL}) AS passed,
         k IN (SELECT country FROM ({_DIMENSION_SQL})) AS matched
  FROM per_key)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS fact_rows,
       CAST(count(*) AS BIGINT) AS fact_keys,
       CAST(coalesce(sum(CASE WHEN passed THEN n END), 0) AS BIGINT) AS passed_rows,
       CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_keys,
       CAST(coalesce(sum(CASE WHEN matched THEN n END), 0) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched_keys,
       CAST(coalesce(sum(CASE WHEN passed AND NOT matched THEN n END), 0) AS BIGINT) AS false_rows,
       CAST(count(*) FILTER (WHERE passed AND NOT matched) AS BIGINT) AS false_keys
FROM flagged
"""

CHAMPION_PLAYERS_PER_CLUB_SQL = f"""
SELECT club, CAST(sum(n) AS BIGINT) AS n, count(*) AS countries
FROM (SELECT string_split(line, ',')[2] AS club, f.nationality, count(*) AS n
      FROM ({_FACTS_SQL}) f JOIN squad_files s ON f.file = s.file AND f."offset" = s."offset"
      WHERE f.nationality IN (SELECT country FROM ({_DIMENSION_SQL}))
      GROUP BY 1, 2)
GROUP BY club
"""
