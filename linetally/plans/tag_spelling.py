"""Tags that are probably misspellings of a more common one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.tags import tag_token_count

FACTOR = 10


def suggestions(counts: DataFrame, factor: int = FACTOR) -> DataFrame:
    """``token, n, suggestion, suggestion_n`` from distinct tokens and their counts (see :func:`tag_spelling_suggestions`).

    Each token looks up what it becomes with a character taken out or two
    swapped; a character added is the first of these seen from the other
    side.  Tokens that differ in one character agree in what stands around it;
    of those, the two most frequent are enough, as one of them is another token.
    """
    counts = counts.where("token <> ''").select("token", "n")
    edits = (counts.select("token", "n", F.explode(F.sequence(F.lit(1), F.char_length("token"))).alias("i"))
             .select("token", "n", F.expr("substring(token, 1, i - 1)").alias("head"), F.expr("substring(token, i, 1)").alias("own"),
                     F.expr("substring(token, i + 1)").alias("tail")))
    swapped = F.concat("head", F.substring("tail", 1, 1), "own", F.expr("substring(tail, 2)"))
    other = counts.select(F.col("token").alias("other"), F.col("n").alias("other_n"))
    shorter = edits.select("token", "n", F.concat("head", "tail").alias("other")).join(other, "other")
    turned = edits.where("tail <> ''").select("token", "n", swapped.alias("other")).join(other, "other")
    longer = shorter.select(F.col("other").alias("token"), F.col("other_n").alias("n"), F.col("token").alias("other"), F.col("n").alias("other_n"))
    most = Window.partitionBy("head", "tail").orderBy(F.desc("n"), "token")
    common = (edits.withColumn("place", F.row_number().over(most)).where("place <= 2")
              .select("head", "tail", F.col("token").alias("other"), F.col("n").alias("other_n")))
    replaced = edits.join(common, ["head", "tail"]).select("token", "n", "other", "other_n")
    near = shorter.unionByName(turned).unionByName(longer).unionByName(replaced).where((F.col("other") != F.col("token")) & (F.col("other_n") >= factor * F.col("n")))
    best = Window.partitionBy("token").orderBy(F.desc("other_n"), "other")
    return (near.withColumn("place", F.row_number().over(best)).where("place = 1")
            .select("token", "n", F.col("other").alias("suggestion"), F.col("other_n").alias("suggestion_n")))


def tag_spelling_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``token, n, suggestion, suggestion_n``: rare tags one edit away from a tag at least ten times as frequent.

    An edit adds, removes or replaces one character or swaps two neighbours.
    The most frequent such tag is suggested, the first by bytes among equals.
    """
    return suggestions(tag_token_count(spark, source_dir))
