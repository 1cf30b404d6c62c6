"""Connected components of a graph of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that can be reached, for every node in ``links`` (a, b).

    Every node takes the smallest label among its neighbours, then the label of that label, until
    nothing changes: the steps grow with the logarithm of the longest path in most graphs.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        labels = written(labels, "labels")
        nearby = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("nearest"))
        )
        lower = labels.join(nearby, labels["node"] == nearby["a"]).select(
            "node", "component", F.least("component", "nearest").alias("next")
        )
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        stepped = written(
            lower.join(onward, "next").select("node", "component", F.least("next", "further").alias("lowest")), "labels"
        )
        if stepped.filter("component != lowest").isEmpty():
            return labels
        labels = stepped.select("node", F.col("lowest").alias("component"))
