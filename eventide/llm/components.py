"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node of ``links``; ``root`` is the smallest node it is connected to.

    Each step hangs nodes below the smallest node they touch, first larger neighbours
    and then smaller ones, until every node hangs below its root directly. Nodes only
    meet their links in joins and minima, so no component is gathered in one place. The
    number of steps grows with the logarithm of the longest chain.
    """
    pair = lambda u, v: F.struct(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    edges = stored(links.where(F.col(a) != F.col(b)).select(pair(F.col(a), F.col(b)).alias("e")).select("e.*").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u != v").distinct(), "links")
        ends = edges.select("u").unionByName(edges.select(F.col("v").alias("u")).distinct())
        if ends.groupBy("u").count().where("count > 1").isEmpty():  # no node has two roots, and no root hangs below a node
            break
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
