"""User segments against plain k-means from many starts."""

import numpy as np

from linetally.plans import comments, user_segments

DAY = 86_400


def cost(points, label):
    return sum(((points[label == own] - points[label == own].mean(0)) ** 2).sum() for own in np.unique(label))


def plain_cost(points, k, starts=40):
    """The least cost found from random starts."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centre = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            label = ((points[:, None] - centre) ** 2).sum(2).argmin(1)
            centre = np.array([points[label == i].mean(0) if (label == i).any() else centre[i] for i in range(k)])
        best = min(best, cost(points, label))
    return best


def test_segments_on_a_table(spark, sf001):
    activity = {row["user_id"]: row for row in comments.user_activity_summary(spark, sf001).collect() if row["max_ts"]}
    latest = max(row["max_ts"] for row in activity.values())
    found = user_segments.user_segments(spark, sf001).collect()
    assert {row["user_id"] for row in found} == set(activity) and len(found) == len(activity)
    for row in found:
        own = activity[row["user_id"]]
        assert row["n"] == own["n"]
        assert np.isclose(row["idle_days"], (latest - own["max_ts"]).total_seconds() / DAY)
        assert np.isclose(row["active_days"], (own["max_ts"] - own["min_ts"]).total_seconds() / DAY)
    points = np.array([(row["idle_days"], row["active_days"], np.log(row["n"])) for row in found])
    points = (points - points.mean(0)) / points.std(0)
    label = np.array([row["segment"] for row in found])
    assert set(label) == {1, 2, 3, 4, 5}
    assert cost(points, label) <= 1.1 * plain_cost(points, 5)
    means = [points[label == i, 2].mean() for i in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_few_users(spark):
    rows = spark.sql("SELECT 'a' AS user_id, TIMESTAMP '2020-01-01' AS min_ts, TIMESTAMP '2020-01-02' AS max_ts, 2L AS n UNION ALL SELECT 'b', NULL, NULL, 1L")
    assert [tuple(row) for row in user_segments.segments_from_activity(rows).collect()] == [("a", 0.0, 1.0, 2, 1)]
    assert user_segments.segments_from_activity(rows.where("n = 1")).count() == 0


def test_more_segments_than_kinds_of_users(spark):
    rows = spark.sql("SELECT string(id) AS user_id, TIMESTAMP '2020-01-01' AS min_ts, TIMESTAMP '2020-01-02' AS max_ts, 1 + id % 3 AS n FROM range(9)")
    assert {(row["n"], row["segment"]) for row in user_segments.segments_from_activity(rows).collect()} == {(3, 1), (2, 2), (1, 3)}
