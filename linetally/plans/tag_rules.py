"""Tags that come together on a line."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.tokens import line_tokens, normalize_token
from linetally.plans.tags import tag_lines

MIN_SUPPORT = 0.005


def rules_from_lines(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``antecedent, consequent, n, confidence, lift`` of a set of tag lines (see :func:`tag_association_rules`)."""
    tokens = F.transform(line_tokens("line"), normalize_token)
    baskets = lines.select(F.array_remove(F.array_distinct(tokens), "").alias("items")).where(F.size("items") > 0)
    every = baskets.count()
    frequent = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    sets = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))
    # Every part of a frequent set is frequent, so the counts of both sides of a rule are among the sets.
    rules = (sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("given"), "consequent", "n"))
    given = sets.select(F.col("items").alias("given"), F.col("n").alias("n_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_given")
    return rules.join(given, "given").join(single, "consequent").select(
        F.array_join("given", ",").alias("antecedent"), "consequent", "n", confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / every)).alias("lift"))


def tag_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """``antecedent, consequent, n, confidence, lift``: which tags come with which others on a line.

    A line's distinct non-empty tokens are one basket.  There is a rule for
    every set of tokens and one more token that at least 0.5 % of all baskets
    hold together.  ``antecedent`` lists the set's tokens in byte order, joined
    by commas; ``n`` counts the baskets that hold all of them.
    """
    return rules_from_lines(tag_lines(spark, source_dir).select("line"))
