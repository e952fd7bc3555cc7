"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named for its smallest node.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, so labels cross a component in about as many
    rounds as the logarithm of its width. Rounds go on until nothing changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                    "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("seen"))
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "seen").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("jump"))
        new = stored(step.join(further, "via").select(
            "node", F.least("via", "jump").alias("component"), (F.least("via", "jump") < F.col("old")).alias("moved")),
            "components")
        labels = new.select("node", "component")
        if new.filter("moved").isEmpty():
            return labels
