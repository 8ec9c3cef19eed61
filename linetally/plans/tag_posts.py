"""The posts whose comments match a tag best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.tokens import words
from linetally.plans.comments import comment_lines
from linetally.plans.tags import tag_token_count
from linetally.plans.threads import post_word_counts
from linetally.session import checkpoint_root

POSTS_PER_TAG = 10
#: How soon further occurrences of a word stop adding to a score, and how much a long post counts against its words.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Bounds give way by this share, as sums of doubles depend on their order.
SLACK = 1 - 1e-9


def word_scores(counts: DataFrame) -> DataFrame:
    """``word, post_id, score``: what each word adds to a post's score, from ``post_id, word, n``."""
    lengths = counts.groupBy("post_id").agg(F.sum("n").alias("length"))
    every, mean = (lengths.agg(value).scalar() for value in (F.count(F.lit(1)), F.avg("length")))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    rarity = F.log(1 + (every - F.col("posts") + 0.5) / (F.col("posts") + 0.5))
    share = (1 + SATURATION) * F.col("n") / (F.col("n") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean))
    return counts.join(holders, "word").join(lengths, "post_id").select("word", "post_id", (rarity * share).alias("score"))


def best_posts(tags: DataFrame, counts: DataFrame, k: int = POSTS_PER_TAG) -> DataFrame:
    """``tag, rank, post_id, score`` for distinct ``tag`` values and the ``post_id, word, n`` of posts (see :func:`tag_post_search`).

    The k-th best score of one word alone is a score that a tag's k best posts
    reach.  A word whose best score, with those of all weaker words of the tag,
    stays below it brings up no posts, nor does a post where the word scores so
    little that the best of all others cannot make up for it.  So words that
    most posts hold are only looked up in posts that rarer words found.
    """
    checkpoint_root(tags.sparkSession)
    searches = tags.select("tag", F.explode(F.array_distinct(words("tag"))).alias("word")).checkpoint()
    scores = word_scores(counts).join(searches.select("word").distinct(), "word", "left_semi").checkpoint()
    by_score = Window.partitionBy("word").orderBy(F.desc("score"))
    leading = (scores.select("word", "score").withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
               .groupBy("word").agg(F.max("score").alias("best"), F.min(F.when(F.col("place") == k, F.col("score"))).alias("kth")))
    whole = Window.partitionBy("tag")
    weaker = whole.orderBy("best", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounded = (searches.join(leading, "word")
               .withColumns({"reached": F.coalesce(F.max("kth").over(whole), F.lit(0.0)) * SLACK, "up_to": F.sum("best").over(weaker), "total": F.sum("best").over(whole)})
               .where("up_to >= reached").select("tag", "word", (F.col("reached") - F.col("total") + F.col("best")).alias("least")))
    found = bounded.join(scores, "word").where("score >= least").select("tag", "post_id").distinct()
    # Added up in order of size, so posts with equal parts get equal sums.
    total = F.aggregate(F.array_sort(F.collect_list("score")), F.lit(0.0), lambda sum_, score: sum_ + score)
    matched = found.join(searches, "tag").join(scores, ["word", "post_id"]).groupBy("tag", "post_id").agg(total.alias("score"))
    place = F.row_number().over(whole.orderBy(F.desc("score"), "post_id"))
    return matched.withColumn("rank", place).where(F.col("rank") <= k).select("tag", "rank", "post_id", "score")


def tag_post_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """``tag, rank, post_id, score``: for every tag, the ten posts whose comments match its words best.

    The score is BM25 over the words of a post's comments: rare words weigh
    more, and so do repeated ones, the less the longer the post.  Equal scores
    go by post_id bytes; a post with none of a tag's words is not listed.
    """
    checkpoint_root(spark)
    tags = tag_token_count(spark, source_dir).where("token <> ''").select(F.col("token").alias("tag"))
    return best_posts(tags, post_word_counts(comment_lines(spark, source_dir)).checkpoint())
