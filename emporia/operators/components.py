"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type.  The
    alternating large-star / small-star rounds of Kiveris et al. (2014,
    "Connected Components in MapReduce and Beyond") converge in O(log^2 n)
    rounds whatever the length of the chains, and each round is two grouped
    minima and two joins.  Edges only ever point from a node to a smaller
    one, so no round emits all pairs of a group.  Lineage is cut every round,
    and the rounds end when one leaves the edges as they were.

    Returns ``node``, ``component``.
    """
    e = (edges.select(F.least("src", "dst").alias("v"), F.greatest("src", "dst").alias("u"))
         .filter(F.col("u") != F.col("v")).distinct())
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    # Edges are stored as (u, v) with v < u: v is the current parent candidate of u.
    e = cut_lineage(e.select("u", "v"))
    size, unchanged = e.count(), False
    while not unchanged:
        # Large star: each node links its larger neighbours to its smallest neighbour (or itself).
        both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter(F.col("u") != F.col("v")).distinct()
        # Small star: each node links itself and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(m2.select("u", F.col("m").alias("v"))))
        small = cut_lineage(small.filter(F.col("u") != F.col("v")).distinct())
        # Both edge sets are distinct, so equal sizes and one inclusion mean equality.
        new_size = small.count()
        unchanged = new_size == size and small.join(e, ["u", "v"], "left_anti").isEmpty()
        e, size = small, new_size
    parents = e.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(parents.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
