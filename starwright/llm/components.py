"""Connected components of links between documents, by contraction.

Each round, every node points to its smallest neighbour, pointers are followed a few
steps, and links are redrawn between what the nodes point to. Links inside a component vanish, so
each round has a fraction of the links of the one before. Rounds are written as tables whose size Spark
knows, so it joins small ones without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import kept

HOPS = 2  # steps that pointers are followed per round, besides their own


def _followed(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``rows`` with the value of ``column`` replaced by what it points to, if anything."""
    step = pointers.select(F.col("node").alias("from_node"), F.col("to").alias("to_node"))
    return (rows.join(step, rows[column] == step["from_node"], "left")
            .withColumn(column, F.coalesce("to_node", column)).drop("from_node", "to_node"))


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (src, dst)``; a component is named by its smallest node.

    Repeated links, links in both directions and links of a node to itself are allowed, NULLs are not.
    """
    labels, open_links = None, links.select("src", "dst")
    while True:
        both = open_links.union(open_links.select("dst", "src"))
        nearest = kept(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("to"))
                       .withColumn("to", F.least("node", "to")), "pointers")
        pointers = nearest
        for _ in range(HOPS):
            pointers = _followed(pointers, "to", nearest)
        pointers = kept(pointers, "pointers")
        labels = pointers.select("node", F.col("to").alias("component")) if labels is None else kept(
            _followed(labels, "component", pointers), "labels")
        # What a node points to may itself point on; that link must stay.
        onward = _followed(pointers.select(F.col("to").alias("src"), F.col("to").alias("dst")), "dst", pointers)
        open_links = kept(_followed(_followed(open_links, "src", pointers), "dst", pointers).union(onward)
                          .where("src != dst").distinct(), "open-links")
        if open_links.isEmpty():
            return labels
