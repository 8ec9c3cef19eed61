"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of the links ``a``-``b`` but the smallest.

    Every round ties the larger neighbours of a node to its smallest neighbour,
    then does the same for the smaller ones; links thus turn into stars around
    the smallest node of each component. The number of links never grows, and
    no node's links are gathered in one row.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        tied = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = tied.union(least).distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
