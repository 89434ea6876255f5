"""Connected components of a table of links, by alternating stars.

Each round links every node to the smallest node it knows of (Kiveris et al., 2014). The
number of rounds grows with the logarithm of the nodes, and no task holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``
    (columns ``a`` and ``b``, longs). Links of a node to itself and repeated links are fine."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = edges
    edges = edges.where("a != b")
    while True:
        # Smallest neighbours are stored, so that joining them splits nodes with very many links.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "stars")
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "stars")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "stars")
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        # Done when every node has one link and no node linked to has another.
        linked = edges.select(F.col("b").alias("a")).distinct().withColumn("end", F.lit(1))
        ends = edges.groupBy("a").agg(F.count("*").alias("n")).join(linked, "a", "left")
        if ends.where("n > 1 OR end = 1").isEmpty():
            break
    every = nodes.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return every.join(edges, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
