"""Connected components of a table of links, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``. Each round points every node at the
    smallest label next to it and then at that label's own label, so the rounds
    grow with the logarithm of the longest chain. Minima combine before the
    shuffle; a node with very many links is never gathered. Links that are null
    on a side are ignored; no links give an empty result.
    """
    both = links.where("a is not null and b is not null and a <> b").select("a", "b")
    both = workspace.save(both.union(both.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("component"))
    labels = workspace.save(labels, "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("near", "component").alias("component"))
        # A label that sits next to a smaller one passes that on to all its nodes.
        passed = hooked.groupBy(F.col("old").alias("label")).agg(F.min("component").alias("lower"))
        stepped = hooked.join(passed, F.col("component") == F.col("label"), "left").join(
            passed.select(F.col("label").alias("own"), F.col("lower").alias("own_lower")),
            F.col("old") == F.col("own"), "left")
        stepped = workspace.save(
            stepped.select(
                "node", "old",
                F.least("component", "lower", "own_lower").alias("component")), "labels")
        labels = stepped.select("node", "component")
        if stepped.where("old <> component").isEmpty():
            return labels
