"""Comment threads: who answers whom, and which words set a post apart.

A thread is the comment rows of one post.  See :mod:`linetally.plans.comments`
for what a comment row is and how its attributes are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.times import parse_timestamp
from linetally.functions.tokens import words
from linetally.operators.ordering import number_lines
from linetally.operators.ranking import rank_by_links
from linetally.plans.comments import comment_lines, rows_from_lines
from linetally.session import checkpoint_root

KEYWORDS_PER_POST = 10


def answers_from_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_id`` of everyone who wrote in a thread, and ``source, target, n``: how often one user answered another.

    A thread's rows are ordered by time, then by user bytes; each answers the
    row right before it unless both are by the same user.  Only rows with a
    post, a user and a valid time take part.  Rows are numbered and each is
    joined with its predecessor, so a busy thread is not ordered in one task.
    """
    rows = rows_from_lines(lines, ["PostId", "UserId", "CreationDate"], keep=())
    # Copies of a row, and a user's rows of the same instant, stand next to each other and answer nothing.
    turns = (rows.where((F.col("PostId") != "") & (F.col("UserId") != ""))
             .select(F.col("PostId").alias("post_id"), F.col("UserId").alias("user_id"), parse_timestamp("CreationDate").alias("t"))
             .where(F.col("t").isNotNull()).distinct())
    numbered = number_lines(turns, ["t", "user_id"], within=["post_id"])
    before = numbered.select("post_id", (F.col("line_no") + 1).alias("line_no"), F.col("user_id").alias("target"))
    answers = (numbered.join(before, ["post_id", "line_no"]).where(F.col("user_id") != F.col("target"))
               .groupBy(F.col("user_id").alias("source"), "target").agg(F.count(F.lit(1)).alias("n")))
    return numbered.select("user_id").distinct(), answers


def user_reply_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id, given, received, rank``: users by how much they are answered, answers of high-ranked users weighing more.

    ``given`` and ``received`` count a user's answers to and from others.  The
    ranks sum to 1: a user passes 85 % of the own rank on to those answered, in
    proportion to the answers, or evenly to all users if there are none; the
    rest is shared evenly.
    """
    users, answers = answers_from_lines(comment_lines(spark, source_dir))
    ranked = rank_by_links(users, answers, "user_id")
    return ranked.select("user_id", F.col("sent").alias("given"), "received", "rank")


def keywords_from_lines(lines: DataFrame, k: int = KEYWORDS_PER_POST) -> DataFrame:
    """``post_id, rank, word, n, posts, score`` of a set of dump lines (see :func:`post_keywords`)."""
    # Read three times below; parsing the dump again would cost more than keeping the counts.
    checkpoint_root(lines.sparkSession)
    counts = post_word_counts(lines).checkpoint()
    posts = counts.select("post_id").distinct().agg(F.count(F.lit(1)).alias("every"))
    per_word = counts.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    score = F.col("n") * F.log(posts.scalar() / F.col("posts"))
    place = F.row_number().over(Window.partitionBy("post_id").orderBy(F.desc("score"), "word"))
    return (counts.join(per_word, "word").withColumn("score", score).withColumn("rank", place).where(F.col("rank") <= k)
            .select("post_id", "rank", "word", "n", "posts", "score"))


def post_word_counts(lines: DataFrame) -> DataFrame:
    """``post_id, word, n``: how often each upper-case word occurs in the comments of each post."""
    rows = rows_from_lines(lines, ["PostId", "Text"], keep=()).where(F.col("PostId") != "")
    return (rows.select(F.col("PostId").alias("post_id"), F.explode(words("Text")).alias("word"))
            .groupBy("post_id", "word").agg(F.count(F.lit(1)).alias("n")))


def post_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """``post_id, rank, word, n, posts, score``: the ten words that set each post's comments apart from other posts.

    ``n`` is how often the post's comments use the word and ``posts`` how many
    posts do; the score is ``n ln(N / posts)`` with N posts that have a word.
    Words lie between white space and control characters and compare in upper
    case; equal scores go by word bytes.
    """
    return keywords_from_lines(comment_lines(spark, source_dir))
