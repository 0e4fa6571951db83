"""Connected components of large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each linked node with the smallest node it reaches.

    ``edges`` has two columns of one type that can be ordered (numbers, text or
    structs of them), in any order; self-links and repeats are ignored, and nodes without an edge are not listed. Every round links
    each node's larger neighbours to its smallest one, then its smaller
    neighbours to the smallest of them, so paths shorten fast and the number
    of edges never grows. Neighbour lists are only reduced to their minimum,
    never gathered. Each round is checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter("u > v").distinct().checkpoint())
    while True:
        # Done when every node has one link at most, to a node without any.
        ends = links.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
            links.select("v", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        if ends.filter("out > 1 OR out = 1 AND into = 1").isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.join(low, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").filter("v > low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = small.union(low).distinct().checkpoint()
