"""What players are worth by their age, popularity and points."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import AMOUNT_TEXT, INTEGER_TEXT, fields
from linetally.plans.squads import SQUAD_COLUMNS, squad_lines


def number(value: Column, pattern: str) -> Column:
    """The value as a double if its text matches, else NULL."""
    return F.when(value.rlike(pattern), value.try_cast("double"))


def least_squares(df: DataFrame, target: str, inputs: list[str]) -> tuple[float, list[float]]:
    """Constant and factors of the ordinary least squares fit of ``target`` on ``inputs``.

    One aggregate gives all means and covariances, which Spark merges without
    loss of precision; only that small table is solved on the driver.  Of inputs
    that depend on each other, the factors with the smallest squares are taken.
    """
    names = [*inputs, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    row = df.agg(*[F.avg(name) for name in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    if row[0] is None:
        return 0.0, [0.0] * len(inputs)
    mean, spread = np.array(row[:len(names)]), np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, row[len(names):]):
        spread[i, j] = spread[j, i] = value
    # In units of its own deviation every input weighs alike in the solution.
    scale = np.sqrt(np.diag(spread)[:-1])
    scale[scale == 0] = 1
    factors = np.linalg.lstsq(spread[:-1, :-1] / np.outer(scale, scale), spread[:-1, -1] / scale, rcond=1e-12)[0] / scale
    return float(mean[-1] - factors @ mean[:-1]), factors.tolist()


def values_from_lines(lines: DataFrame) -> DataFrame:
    """``file, offset, name, club, market_value, expected_value`` of a set of squad lines (see :func:`player_value_estimate`)."""
    parts = lines.select("file", "offset", F.explode(F.array(fields("line"))).alias("f")).where(F.size("f") == len(SQUAD_COLUMNS))
    column = lambda name: F.col("f")[SQUAD_COLUMNS.index(name)]
    players = (parts.select("file", "offset", column("name").alias("name"), column("club").alias("club"),
                            *[number(column(name), INTEGER_TEXT).alias(name) for name in ("age", "page_views", "fpl_points")],
                            number(column("market_value"), AMOUNT_TEXT).alias("market_value"))
               .where("market_value > 0 and page_views > 0").dropna(subset=["age", "fpl_points"])
               .withColumns({"log_value": F.log("market_value"), "log_views": F.log("page_views"), "age_squared": F.col("age") ** 2}))
    inputs = ["age", "age_squared", "log_views", "fpl_points"]
    constant, factors = least_squares(players, "log_value", inputs)
    fitted = sum((F.lit(factor) * F.col(name) for factor, name in zip(factors, inputs)), F.lit(constant))
    return players.select("file", "offset", "name", "club", "market_value", F.exp(fitted).alias("expected_value"))


def player_value_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file, offset, name, club, market_value, expected_value``: players next to what others like them are worth.

    The logarithm of the market value is fitted on age, age squared, the
    logarithm of page views, and points, over all 17-field lines where these
    are numbers and value and views are above 0.
    """
    return values_from_lines(squad_lines(spark, source_dir))
