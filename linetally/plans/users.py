"""Users over time: cohorts by first month, and sittings without a long pause.

Both read the comment rows that count in a user's activity, as far as their
time is valid; see :mod:`linetally.plans.comments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.times import parse_timestamp, utc_month
from linetally.plans.comments import activity_rows, comment_lines, rows_from_lines

#: The longest time between two comments of a sitting.
PAUSE_MINUTES = 30


def cohorts_from_lines(lines: DataFrame) -> DataFrame:
    """``cohort_month, months_since, users, cohort_users`` of a set of dump lines (see :func:`user_retention_cohorts`)."""
    active = activity_rows(lines, "UserId").select("key", utc_month("created_at").alias("month")).where(F.col("month").isNotNull())
    # A user's distinct months fit in a row, however many comments there are.
    users = active.groupBy("key").agg(F.collect_set("month").alias("months"))
    cohorts = users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("users"))
    size = counts.where("month = cohort_month").select("cohort_month", F.col("users").alias("cohort_users"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    return counts.join(size, "cohort_month").select("cohort_month", (number("month") - number("cohort_month")).alias("months_since"), "users", "cohort_users")


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``cohort_month, months_since, users, cohort_users``: how many users of each first month comment again later.

    A user belongs to the UTC month of the earliest comment.  There is a row
    for each later month in which anyone of the cohort commented, and one with
    ``months_since`` 0 for the cohort's own month.
    """
    return cohorts_from_lines(comment_lines(spark, source_dir))


def sessions_from_lines(lines: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``user_id, start_ts, end_ts, comments, posts`` of a set of dump lines (see :func:`user_comment_sessions`).

    Rows of one slot as long as the pause always belong together.  Sessions are
    therefore told apart among a user's slots, whose number is bounded by the
    time covered, and a busy user's rows are never ordered in one task.
    """
    pause = pause_minutes * 60_000_000
    rows = rows_from_lines(lines, ["Id", "PostId", "UserId", "CreationDate"], keep=()).where(F.col("UserId") != "")
    timed = (rows.select(F.col("UserId").alias("user_id"), F.nullif("Id", F.lit("")).alias("id"), F.nullif("PostId", F.lit("")).alias("post"),
                         parse_timestamp("CreationDate").alias("t")).where(F.col("t").isNotNull())
             .withColumn("slot", F.floor(F.unix_micros("t") / F.lit(pause))))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    slots = timed.groupBy("user_id", "slot").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = slots.withColumn("opened", F.when(waited.isNull() | (waited > pause), F.col("first")))
    starts = opened.select("user_id", "slot", F.last("opened", ignorenulls=True).over(in_order).alias("start_ts"))
    return timed.join(starts, ["user_id", "slot"]).groupBy("user_id", "start_ts").agg(
        F.max("t").alias("end_ts"), F.count_distinct("id").alias("comments"), F.count_distinct("post").alias("posts"))


def user_comment_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id, start_ts, end_ts, comments, posts``: each user's comments split where none follows for over 30 minutes.

    ``comments`` and ``posts`` count distinct non-empty comment and post Ids of
    the sitting.
    """
    return sessions_from_lines(comment_lines(spark, source_dir))
