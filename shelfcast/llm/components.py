"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges a, b.

    Each round gives a node the smallest label among its neighbours and then
    follows labels one step further, so long chains shrink quickly. Labels are
    written after every round, and minima are combined before they are shuffled.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("hooked"))
        further = labels.select(F.col("node").alias("hooked"), F.col("component").alias("next"))
        after = saved(
            hooked.join(further, "hooked").select("node", F.least("hooked", "next").alias("component"), F.col("component").alias("before")),
            "labels",
        )
        labels = after.drop("before")
        if after.where("component < before").isEmpty():
            return labels
