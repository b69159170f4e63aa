"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (``a``, ``b``): ``node`` and ``component``, one of its nodes.

    In each round, every node joins the smallest of itself and its neighbours, and the
    links are drawn anew between what their ends joined, until none is left. Nodes should
    be hashes: then the number of links falls by a constant factor a round on average,
    for long chains too. Rounds end in a checkpoint; only the count of links reaches the
    driver.
    """
    links = links.where("a != b").distinct().checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while links.count():
        both = links.union(links.select("b", "a"))
        joined = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        left = joined.select("a", F.col("to").alias("new_a"))
        right = joined.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        moved = links.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        labels = (
            labels.join(joined.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component"))
            .checkpoint()
        )
        links = moved.where("a != b").distinct().checkpoint()
    return labels
