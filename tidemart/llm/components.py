"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the least node of its component.

    Each round gives a node the least label among its neighbours and then the
    label of the node its label names, so chains shorten by half. Labels only
    fall, so the rounds end when none moves. Every round is checkpointed; both
    sides of its joins come from written rows, which lets Spark split a hub.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        near = checkpointed(
            both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        lower = checkpointed(
            labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        )
        via = lower.select(F.col("node").alias("root"), F.col("root").alias("via"))
        labels = checkpointed(lower.join(via, "root").select("node", "old", F.least("root", "via").alias("root")))
        if labels.where("root < old").isEmpty():
            return labels.select("node", "root")
