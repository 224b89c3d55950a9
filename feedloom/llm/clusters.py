"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every end ``a`` or ``b`` of a link.

    Each round, every node takes the least label of its neighbours, then that
    node's own label. Labels are written to the shared checkpoint folder after
    every round, so a lost executor costs one round at most.
    """
    links = links.where("a <> b")
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        offers = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("at")).agg(F.min("component").alias("offer"))
        stepped = labels.join(offers, F.col("node") == F.col("at")).select("node", F.col("component").alias("before"), F.least("component", "offer").alias("label"))
        ahead = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        labels = cut_lineage(stepped.join(ahead, F.col("label") == F.col("at"), "left").select("node", "before", F.least("label", "beyond").alias("component")))
        if labels.where("before <> component").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
