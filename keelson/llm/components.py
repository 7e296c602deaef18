"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _step(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Move neighbours of every node to its smallest neighbour.

    ``edges`` point from ``node`` to a smaller ``other``.  With ``to_larger``, each node's larger
    neighbours move, else its smaller ones and the node itself.
    """
    ends = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    sides = ends if to_larger else edges
    least = sides.groupBy(F.col("node").alias("at")).agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "at"))
    joined = sides.join(least, F.col("node") == F.col("at"))
    if to_larger:
        moved = joined.where("other > node").select(F.col("other").alias("node"),
                                                    F.col("least").alias("other"))
    else:
        moved = joined.select(F.explode(F.array("other", "node")).alias("node"),
                              F.col("least").alias("other"))
    return moved.where("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for edges of two long columns.

    Returns ``node`` and ``component`` for every node that is not the smallest itself.  Edges are
    moved towards the smallest node until they form stars, in a number of rounds that grows with
    the logarithm of the component's size.  Each round is checkpointed.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where("node != other").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                          ).first()
        if state == before:
            return edges.withColumnRenamed("other", "component")
        before = state
        edges = _step(_step(edges, True), False).checkpoint()
