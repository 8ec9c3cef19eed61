"""Users grouped by how recently, how long and how much they comment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.comments import user_activity_summary
from linetally.session import checkpoint_root

SEGMENTS = 5
#: The grouping depends on where it starts; the best of so many is taken.
STARTS = 5
_MICROS_PER_DAY = 86_400_000_000
_MEASURES = ("idle_days", "active_days", "log_n")


def segments_from_activity(activity: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``user_id, idle_days, active_days, n, segment`` from ``user_id, min_ts, max_ts, n`` (see :func:`user_segments`)."""
    checkpoint_root(activity.sparkSession)
    known = activity.where(F.col("max_ts").isNotNull()).select("user_id", "n", F.unix_micros("min_ts").alias("first"), F.unix_micros("max_ts").alias("last")).checkpoint()
    latest = known.agg(F.max("last")).first()[0]
    users = known.select("user_id", ((F.lit(latest) - F.col("last")) / _MICROS_PER_DAY).alias("idle_days"),
                         ((F.col("last") - F.col("first")) / _MICROS_PER_DAY).alias("active_days"), "n", F.log("n").alias("log_n"))
    if latest is None:
        return users.drop("log_n").withColumn("segment", F.lit(1))
    scale = users.agg(*[measure(name) for name in _MEASURES for measure in (F.avg, F.stddev_pop)]).first()
    scaled = [(F.col(name) - scale[2 * i]) / (scale[2 * i + 1] or 1.0) for i, name in enumerate(_MEASURES)]
    # Users that measure the same are one point with their number as its weight, so that random starts differ.
    points = users.groupBy(*_MEASURES).agg(F.count(F.lit(1)).alias("weight")).withColumn("features", array_to_vector(F.array(*scaled))).checkpoint()
    distinct = points.count()
    if distinct < 2:
        return users.drop("log_n").withColumn("segment", F.lit(1))
    start = "k-means||" if distinct > 100 * segments else "random"
    fits = [KMeans(k=min(segments, distinct), weightCol="weight", initMode=start, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(starts)]
    grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(users.withColumn("features", array_to_vector(F.array(*scaled))))
    order = grouped.groupBy("prediction").agg(F.avg("log_n").alias("mean")).orderBy(F.desc("mean"), "prediction").collect()  # a row per segment
    number = F.element_at(F.create_map(*[F.lit(value) for i, row in enumerate(order, 1) for value in (row["prediction"], i)]), F.col("prediction"))
    return grouped.select("user_id", "idle_days", "active_days", "n", number.alias("segment"))


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id, idle_days, active_days, n, segment``: users in five groups, the busiest first.

    ``idle_days`` is the time from a user's last comment to the last one of
    all, ``active_days`` from the first to the last.  Both and the logarithm of
    ``n``, each scaled to mean 0 and variance 1, are grouped by k-means.  Users
    without a valid time are left out.
    """
    return segments_from_activity(user_activity_summary(spark, source_dir))
