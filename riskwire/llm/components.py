"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step points nodes at the smallest neighbour they know. Only minima per node are
aggregated, so a node with very many links never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwire.llm.stores import checkpointed


def component_ids(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links may come in either direction and more than once; links of a node to itself or
    with a null end say nothing. No links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges, before = checkpointed(edges.distinct()), None
    while (now := _mark(edges)) != before:
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        edges = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = edges.groupBy("node").agg(F.min("near").alias("least"))
        edges = (edges.join(least, "node").where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .union(least).distinct())
        edges, before = checkpointed(edges), now
    nodes = edges.select("node", F.col("near").alias("component"))
    return nodes.union(edges.select("near", "near").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and fingerprint of the links: equal marks mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near")), F.sum(F.xxhash64("near", "node").cast("decimal(38,0)"))).first())
