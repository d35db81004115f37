"""Connected components by contracting the graph.

Every node hangs on its smallest neighbour if that is smaller than itself.  The
chains that arise are shortened by jumping from parent to grandparent, which
halves their length each time, and each tree is then contracted to its root.
What is left is a graph of roots, much smaller, that is treated the same way
until no link remains.  A chain of n links takes about log2(n) jumps, and there
is no limit on rounds.

All steps are aggregates and equi-joins on node ids: no node's neighbours are
ever gathered, so hubs are harmless.  Intermediate tables are checkpointed into
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _roots(links: DataFrame) -> DataFrame:
    """(node, root) for all nodes with a smaller neighbour."""
    either_way = links.select("a", "b").union(links.select("b", "a"))
    trees = (
        either_way.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).where("root < node").checkpoint()
    )
    while True:
        above = trees.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = trees.join(above, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")
        ).checkpoint()
        trees = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return trees


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label all nodes of undirected ``links`` with the smallest node they can reach.

    Returns (node, component).  Repeated links and links of a node with itself
    are allowed; links with a null end are ignored.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        roots = _roots(links)

        def at_root(frame: DataFrame, column: str) -> DataFrame:
            lookup = roots.select(F.col("node").alias(column), F.col("root").alias("new_root"))
            return frame.join(lookup, column, "left").withColumn(column, F.coalesce("new_root", column)).drop("new_root")

        labels = at_root(labels, "component").checkpoint()
        links = at_root(at_root(links, "a"), "b").where("a <> b").distinct().checkpoint()
    return labels.select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` holds the node ids (one column ``node``); ``edges`` holds
    (node, key) rows, and nodes that share a key are linked.  Returns
    (node, component).
    """
    hubs = edges.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(node).alias("hub"))
    found = linked_components(edges.join(hubs, key).where(F.col(node) != F.col("hub")), node, "hub")
    found = found.withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )
