"""Connected components over a table of links, by alternating large and small stars.

Each round points every node at the smallest node it can see, first over its
larger neighbours, then over its smaller ones.  A node with many links is only
ever aggregated (map-side first) and joined, never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``) with the least node they reach.

    Returns ``node`` and ``root`` for every node that has a link to another
    one; nodes without links are not listed.  Links with a null end, links of
    a node to itself and repeated links change nothing.  No links give an
    empty table.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component-edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = (large.join(_least_neighbour(large), "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("m").alias("v")).distinct())
        edges = stored(small, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
