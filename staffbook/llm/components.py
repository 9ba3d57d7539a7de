"""Connected components of a large graph, without gathering it anywhere.

Every node takes the smallest node among itself and its neighbours as its
label, and the graph shrinks to the links that remain between different labels.
This repeats until no link is left; a star shrinks away in one step. A node's
smallest neighbour is a partial aggregate, so a node with very many neighbours
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.workspace import materialize


def relabel(table: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by its label, if it has one."""
    named = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    new = F.coalesce("_label", column)
    return table.join(named, F.col(column) == F.col("_node"), "left").withColumn(column, new).drop("_node", "_label")


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Label the nodes so that two have equal labels exactly if links connect them.

    ``links`` has two long columns ``a`` and ``b``. ``known`` holds the labels
    from earlier links, to which these are added. Returns ``node`` and
    ``label``; a node without a row is its own label. Self links and repeated
    links change nothing; no links give an empty table.
    """
    if known is not None:
        links = relabel(relabel(links, "a", known), "b", known)
    links = materialize(links.where("a <> b").distinct(), "components")
    labels = known
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("label"))
        lowest = materialize(lowest, "components")
        links = materialize(relabel(relabel(links, "a", lowest), "b", lowest).where("a <> b").distinct(), "components")
        if labels is None:
            labels = lowest
        else:
            new = lowest.join(labels.select("node"), "node", "left_anti")
            labels = materialize(relabel(labels, "label", lowest).unionByName(new), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")) if labels is None else labels
