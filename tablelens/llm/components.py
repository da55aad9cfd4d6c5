"""Connected components of a link table by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablelens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: `links(a, b)` gives `(node, component)`.

    Nodes are longs. Each pass takes the smallest label among a node's neighbours and then that
    label's own label, so labels travel in steps that double. Labels are written to the shared
    checkpoint folder after each pass; an empty table gives an empty result.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        new = materialize(labels.join(near, "node").join(hop, "component")
                          .select("node", F.col("component").alias("old"), F.least("near", "hop").alias("component")))
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels
