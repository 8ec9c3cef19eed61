"""Rank the nodes of a weighted graph by the rank of those that link to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import checkpoint_root

#: Share of a node's rank that follows its links.
DAMPING = 0.85
#: Ranks are settled once a step changes none of them by more than this share.
TOLERANCE = 1e-5
#: Steps planned together; each such run ends in a checkpoint, so plans don't grow with the number of steps.
STEPS_PER_RUN = 4


def rank_by_links(nodes: DataFrame, links: DataFrame, key: str, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``key, sent, received, rank`` for every distinct node.

    ``links`` has ``source, target, n`` once per pair, ``n`` above 0.  With N
    nodes, the ranks sum to 1 and solve ``rank(v) = (1 - d)/N + d (S(v) + D/N)``:
    S(v) sums ``rank(u) n(u, v) / sent(u)`` over the links to v, and D is the
    rank of the nodes that link to nothing.

    What all nodes get alike only scales the solution, D included.  So the
    steps solve ``y(v) = 1 + d S(v)``, where a node without links to it stays
    at 1 and needs no row, and the ranks are y over its sum.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    sent = links.groupBy(F.col("source").alias(key)).agg(F.sum("n").alias("sent"))
    received = links.groupBy(F.col("target").alias(key)).agg(F.sum("n").alias("received"))
    shares = (links.join(sent.withColumnRenamed(key, "source"), "source")
              .select("source", "target", (F.col("n") / F.col("sent")).alias("share")).checkpoint())

    def step(y: DataFrame) -> DataFrame:
        passed = shares.join(y, F.col("source") == F.col("node"), "left")
        return (passed.groupBy("target").agg(F.sum(F.col("share") * F.coalesce("y", F.lit(1.0))).alias("s"))
                .select(F.col("target").alias("node"), (1 + damping * F.col("s")).alias("y")))

    y = shares.select(F.col("target").alias("node"), F.lit(1.0).alias("y")).distinct()
    change = 1.0
    while change > tolerance:
        for _ in range(STEPS_PER_RUN - 1):
            y = step(y)
        # The last step keeps what it started from, to see how far it went.
        before = y.select("node", F.col("y").alias("before"))
        y = step(y).join(before, "node").checkpoint()
        change = y.agg(F.max(F.abs(F.col("y") - F.col("before")) / F.col("y"))).first()[0] or 0.0
        y = y.select("node", "y")
    ranked = (nodes.select(key).distinct().join(sent, key, "left").join(received, key, "left")
              .join(y.withColumnRenamed("node", key), key, "left")
              .select(key, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("sent", "received")), F.coalesce("y", F.lit(1.0)).alias("y")).checkpoint())
    return ranked.select(key, "sent", "received", (F.col("y") / ranked.agg(F.sum("y")).scalar()).alias("rank"))
