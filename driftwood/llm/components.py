"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.sources.work_tables import written


def _starred(edges: DataFrame, label: str) -> DataFrame:
    """Each edge ``u, v`` with ``least``, the smallest ``v`` of its ``u``.

    The minima are read back from files, so both sides of the join are shuffled
    and a node with very many edges can be split over tasks.
    """
    return edges.join(written(edges.groupBy("u").agg(F.min("v").alias("least")), label), "u")


def _is_settled(edges: DataFrame) -> bool:
    """Whether each component is a star: every node has one edge down, or edges up only."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")),
                                          F.struct(F.col("v").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))))
    nodes = ends.groupBy("col.id").agg(F.sum("col.down").alias("down"), F.sum("col.up").alias("up"))
    return nodes.where("down > 1 or (down = 1 and up > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (``a, b``), named by its smallest node.

    Returns ``id, component``, without the rows where both are the same: the
    smallest node of a component, and nodes without a link, are not listed.

    Links are redirected to ever smaller nodes, first those to larger neighbours
    and then those to smaller ones, until each component is a star. The number of
    rounds grows with the logarithm of the graph's size.
    """
    edges = written(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_starred(both, "larger-neighbours").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        small = _starred(written(large, "larger-links"), "smaller-neighbours")
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = written(small.where(F.col("u") != F.col("v")).distinct(), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
