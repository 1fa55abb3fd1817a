"""Connected components of a graph given as an edge table, without gathering the graph anywhere.

Edges are rewired towards each node's smallest neighbour, alternately for
larger and for smaller neighbours, until every edge joins a node to the
smallest node of its component.  The number of passes grows with the logarithm
of the longest path.  Each pass is written to the shared scratch folder, so a
lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _rewire(edges: DataFrame) -> DataFrame:
    """One pass: larger neighbours, then smaller ones, are joined to the smallest neighbour."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    larger = larger.where("a <> b").distinct()
    down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b") \
        .union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node it can reach, for each node of ``edges`` (long columns ``a``, ``b``).

    Self-links and repeated or reversed edges change nothing.  Nodes that are
    only in self-links are left out.
    """
    seen, edges = None, materialize(edges.where("a <> b").distinct(), "links")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, edges = state, materialize(_rewire(edges), "links")
