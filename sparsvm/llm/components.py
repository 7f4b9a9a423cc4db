"""Connected components of a large graph by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm.llm.common import stored


def _relabelled(edges: DataFrame, hooks: DataFrame) -> DataFrame:
    """Edges between the components that their ends have joined, each once, larger label first."""
    for end in ("high", "low"):
        to = hooks.select(F.col("label").alias(end), F.col("to").alias(f"{end}_to"))
        edges = edges.join(to, end, "left").withColumn(end, F.coalesce(f"{end}_to", end)).drop(f"{end}_to")
    ends = edges.where(F.col("high") != F.col("low"))
    return ends.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of a graph with the smallest node of their component.

    links has columns a and b (long), one row per link in any direction and order.
    Returns id and component for every node that a link names; a graph without links
    gives no rows. Each turn hooks every component to its smallest neighbour, follows
    hooks a few steps and contracts the graph, so turns are few and edges get fewer.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = stored(nodes.withColumn("component", F.col("id")), "components")
    ends = links.where(F.col("a") != F.col("b"))
    edges = stored(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    while not edges.isEmpty():
        hooks = stored(edges.groupBy(F.col("high").alias("label")).agg(F.min("low").alias("to")), "hooks")
        for _ in range(3):
            further = hooks.select(F.col("label").alias("to"), F.col("to").alias("further"))
            hooks = hooks.join(further, "to", "left").select("label", F.coalesce("further", "to").alias("to"))
        hooks = stored(hooks, "hooks")
        moved = hooks.select(F.col("label").alias("component"), "to")
        labels = labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        labels = stored(labels, "components")
        edges = stored(_relabelled(edges, hooks), "links")
    return labels
