"""Connected components of a graph of any size, by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainline.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Map the nodes of ``links`` (columns ``a``, ``b``) to the least node of their component.

    Returns ``node, component`` for every node but each component's least.  Nodes are
    numbers; links may repeat, go either way and join a node with itself.

    Every round hangs each node's neighbours on the least node among them, first the
    greater neighbours, then the lesser ones, until all hang on their component's
    least node.  The number of rounds grows with the logarithm of a component's size,
    and no step gathers a node's neighbours in one place.
    """
    edges = store(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                  .where("node > to").distinct(), "components")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("_least")).withColumn("_least", F.least("node", "_least"))
        greater = (both.join(least, "node").where("to > node")
                   .select(F.col("to").alias("node"), F.col("_least").alias("to")).distinct())
        lowest = greater.groupBy("node").agg(F.min("to").alias("_least"))
        lesser = (greater.join(lowest, "node").where("to > _least")
                  .select(F.col("to").alias("node"), F.col("_least").alias("to")))
        edges = store(lesser.unionByName(lowest.withColumnRenamed("_least", "to")).distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            return edges.withColumnRenamed("to", "component")


def _state(edges: DataFrame) -> tuple:
    """A checksum of the edges, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
