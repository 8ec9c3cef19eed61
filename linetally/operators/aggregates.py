"""Keyed aggregations.

Each one is a single ``groupBy``, so Spark aggregates partially on the map
side before the shuffle: a key that holds a third of all rows still moves one
partial row per map task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.fields import is_capitalized, project_field
from linetally.functions.tokens import explode_tokens


def word_count(lines: DataFrame, col: str = "line", sep: str = ",") -> DataFrame:
    """``token, n``: occurrences of each normalized token over all lines."""
    tokens = explode_tokens(lines, col, sep)
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def count_by_field(lines: DataFrame, index: int, name: str, col: str = "line",
                   sep: str = ",") -> DataFrame:
    """``name, n``: lines per value of field ``index``, counting only capitalized values.

    Lines too short to have the field are not counted.
    """
    value = project_field(col, index, sep)
    return (lines.select(value.alias(name))
            .where(is_capitalized(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias("n")))


def min_max_count(df: DataFrame, key: str, ts: str, key_alias: str | None = None) -> DataFrame:
    """``key, min_ts, max_ts, n``: earliest and latest time and row count per key.

    NULL times still count in ``n`` but do not affect ``min_ts``/``max_ts``.
    """
    return df.groupBy(F.col(key).alias(key_alias or key)).agg(
        F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"), F.count(F.lit(1)).alias("n"))


def count_non_null(df: DataFrame, key: str, col: str) -> DataFrame:
    """``key, n`` where ``n`` is SQL ``count(col)``: NULLs are not counted."""
    return df.groupBy(key).agg(F.count(col).alias("n"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    The limit runs first as a distributed top-k (each task keeps its own k
    best), so only k rows ever meet in one partition for the ranking.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])
