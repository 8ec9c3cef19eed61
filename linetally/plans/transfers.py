"""Players who change clubs between seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.fields import is_capitalized, project_field
from linetally.plans.squads import SEASON_FOLDER, squad_lines


def moves_from_lines(lines: DataFrame) -> DataFrame:
    """``name, season, previous_season, from_club, to_club`` of a set of squad lines (see :func:`player_club_moves`)."""
    listed = (lines.select(project_field("line", 0).alias("name"), project_field("line", 1).alias("club"),
                           F.regexp_extract("file", SEASON_FOLDER, 1).alias("season"))
              .where((F.col("name") != "") & (F.col("season") != "") & is_capitalized("club")))
    # One row per player and season, with the clubs that list the player.
    seasons = listed.groupBy("name", "season").agg(F.collect_set("club").alias("clubs"))
    in_order = Window.partitionBy("name").orderBy("season")
    steps = seasons.select("name", "season", F.lag("season").over(in_order).alias("previous_season"), "clubs", F.lag("clubs").over(in_order).alias("before"))
    left = steps.select("name", "season", "previous_season", "clubs", "before", F.explode(F.array_except("before", "clubs")).alias("from_club"))
    return left.select("name", "season", "previous_season", "from_club", F.explode(F.array_except("clubs", "before")).alias("to_club"))


def player_club_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """``name, season, previous_season, from_club, to_club``: who left which club for which one.

    A player's clubs of a season are compared with those of the latest earlier
    season that lists the name: clubs only there were left, clubs only here
    were joined, and every pair of them is a row.  Seasons are the four digits
    of the file's ``season-NNNN`` folder.
    """
    return moves_from_lines(squad_lines(spark, source_dir))
