"""Connected components of an undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import Workspace


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours (larger ones if ``large``, else smaller ones and itself) at its smallest neighbour."""
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    around = edges.unionByName(turned) if large else edges
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    moved = around.join(least, "u")
    if large:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            least.select("u", F.col("low").alias("v")))
    return out.where("u > v").distinct()


def connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u``, ``v``), the component being its smallest node.

    Each round writes the contracted edges, whose number never exceeds that of
    the input; a graph of n nodes needs about log n rounds. Self loops, repeated
    and turned edges are fine. A node without an edge to another node is not
    returned.
    """
    edges = work.save(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        edges = work.save(_star(_star(edges, large=True), large=False))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
