"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.storage import Workspace


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: long) to the smallest node it is connected with.

    Returns ``node, root`` without the roots themselves.  Edges are rewired in
    turns: each node's larger neighbours are tied to its smallest neighbour
    (large star), then its smaller ones are (small star), until every component
    is a star round its smallest node.  The number of turns grows with the
    logarithm of the longest path.  Each step is a partial minimum and a join,
    so a node with very many neighbours is never gathered in one place.
    Null ends and loops are ignored; an empty table gives an empty result.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = work.store(edges, "edges")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
        both = edges.union(edges.select("b", "a"))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        least = _least_neighbour(large)
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = work.store(small.union(least).distinct(), "edges")
