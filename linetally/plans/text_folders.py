"""The keyed counts over plain text files instead of landed tables.

Each job takes any text file or folder of text files, writes ``key<TAB>n`` lines
in key order to a folder of its own, and fails if that folder exists.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.aggregates import word_count
from linetally.operators.joins import repartition_join_count
from linetally.operators.rows import project_keyed_int
from linetally.plans.comments import user_activity_from_lines
from linetally.plans.squads import facts_from_lines
from linetally.sources.landed import scan_lines
from linetally.sources.sinks import write_key_values


def token_counts(lines: DataFrame) -> DataFrame:
    """``key, n``: occurrences of each normalized token in comma-separated tag lines."""
    return word_count(lines, "line").select(F.col("token").alias("key"), "n")


def user_counts(lines: DataFrame) -> DataFrame:
    """``key, n``: comments per user in a comment XML dump."""
    return user_activity_from_lines(lines).select(F.col("user_id").alias("key"), "n")


def nationality_counts(lines: DataFrame) -> DataFrame:
    """``key, n``: player records per capitalized nationality."""
    return facts_from_lines(lines).groupBy(F.col("nationality").alias("key")).agg(F.count(F.lit(1)).alias("n"))


def title_holder_counts(players: DataFrame, champions: DataFrame) -> DataFrame:
    """``key, n``: player records per title-holder country, zero included."""
    facts = facts_from_lines(players).select(F.col("nationality").alias("key"))
    return repartition_join_count(facts, project_keyed_int(champions, "key", "wins"), "key")


# Each job's name, the kinds of input it reads, and what it counts.
JOBS: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "tokens": (("tags",), token_counts),
    "users": (("comments",), user_counts),
    "nationalities": (("players",), nationality_counts),
    "champions": (("players", "champions"), title_holder_counts),
}


def write_text_counts(spark: SparkSession, job: str, inputs: Mapping[str, str], path: str) -> None:
    """Run one job of ``JOBS`` on text files and write its counts to the new folder ``path``.

    ``inputs`` gives a file or folder for each kind of input that the job reads.
    """
    kinds, count = JOBS[job]
    write_key_values(count(*[scan_lines(spark, inputs[kind]) for kind in kinds]), path, "key", ["n"])


def read_text_counts(spark: SparkSession, path: str) -> DataFrame:
    """``key, n`` of a folder of ``key<TAB>n`` lines; a key may hold tabs itself."""
    parts = [F.regexp_extract("line", r"(?s)\A(.*)\t([0-9]+)\z", i) for i in (1, 2)]
    return scan_lines(spark, path).select(parts[0].alias("key"), parts[1].cast("long").alias("n"))


def text_folder_counts(spark: SparkSession, inputs: Mapping[str, str], folder: str) -> DataFrame:
    """``job, key, n``: run every job, write its counts to ``folder/<job>``, and list what was written."""
    for job in JOBS:
        write_text_counts(spark, job, inputs, f"{folder}/{job}")
    return reduce(DataFrame.unionAll, [read_text_counts(spark, f"{folder}/{job}").select(F.lit(job).alias("job"), "key", "n") for job in JOBS])
