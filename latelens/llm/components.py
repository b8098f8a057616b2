"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.session import materialize


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest of node and neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _distinct(both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                                 F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    tied = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _distinct(tied.unionByName(least.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (u, v); the component is its
    smallest node.

    Alternates two star operations until every node points at the smallest one
    of its component, in a number of rounds that grows with the logarithm of
    the nodes. Edges stay distributed, each round is stored in the shared
    folder, and a node with very many edges is summed before it is shuffled.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                               ).first())

    edges, before = materialize(_distinct(edges), "edges"), None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        now = state(edges)
        if now == before or now[0] == 0:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
